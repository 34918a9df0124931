"""Queries over record lines: key parsing, cleaning reports, hot keys and merges."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.functions.keys import WHITE_SPACE_CLASS, key_text, parse_int64
from landfall.operators import cleaning, merge, sketches
from landfall.plans import sql_parts as sql
from landfall.sources import scratch, tables, text


def parse_record_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Every record line with its key text and 64-bit key (null when invalid)."""
    return cleaning.parse_record_keys(tables.record_lines(spark, folder))


def classify_record_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Every record line flagged by the 32-bit, 64-bit and unbounded key rules."""
    return cleaning.classify_keys(tables.record_lines(spark, folder))


def key_rule_disagreements(spark: SparkSession, folder: str) -> DataFrame:
    """Lines per combination of the three key rules, showing where the cleaners disagree."""
    return cleaning.key_rule_disagreements(tables.record_lines(spark, folder))


def cleaning_report_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """Per record file: lines read, kept, dropped, blank and header lines."""
    return cleaning.cleaning_report_by_file(tables.record_lines(spark, folder))


def cleaning_rule_changes_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """Per record file: lines each key rule keeps, and the lines a wider rule gains."""
    return cleaning.rule_changes_by_file(tables.record_lines(spark, folder))


def split_record_fields(spark: SparkSession, folder: str) -> DataFrame:
    """One row per comma-separated field of every record line."""
    return cleaning.split_record_fields(tables.record_lines(spark, folder))


def dedup_clean_records(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct kept record line once, with copies and its first position."""
    return cleaning.dedup_kept_lines(tables.record_lines(spark, folder))


def top_record_keys(spark: SparkSession, folder: str, top: int = 20) -> DataFrame:
    """The ``top`` most frequent valid keys (ties to the smaller key) and their share.

    Counting is a partial + final aggregation, so a key on a tenth of all
    lines is pre-aggregated in every map task; ``orderBy().limit()`` becomes
    a per-partition top-k, never a global sort.
    """
    keys = cleaning.valid_keys(tables.record_lines(spark, folder))
    counts = scratch.written(keys.groupBy("record_key").agg(F.count(F.lit(1)).alias("lines")), "key-counts")
    leaders = counts.orderBy(F.col("lines").desc(), F.col("record_key")).limit(top)
    total = counts.agg(F.sum("lines")).first()[0] or 0
    from pyspark.sql import Window

    # at most ``top`` rows reach the window
    w = Window.orderBy(F.col("lines").desc(), F.col("record_key"))
    return leaders.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "record_key",
        "lines",
        (F.col("lines") / F.lit(max(total, 1))).alias("share"),
    )


def approx_distinct_record_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Exact valid-key line count and an HLL++ estimate of distinct keys."""
    keys = cleaning.valid_keys(tables.record_lines(spark, folder))
    return sketches.approx_distinct(keys, "record_key", rsd=0.01)


def distinct_keys_for_day_ranges(spark: SparkSession, folder: str, sketches_path: str | None = None) -> DataFrame:
    """How many different valid keys arrived between any two landing days, from stored sketches of the files.

    ``sketches_path`` keeps the sketches.  A later run over a folder of new or replaced files
    reads only those and answers for all files.
    """
    keys = _with_key(tables.record_lines(spark, folder)).select("path", "record_key")
    stored = sketches.store_file_sketches(spark, keys, sketches_path or scratch.new_folder(spark, "key-sketches"))
    return sketches.distinct_by_day_range(stored)


def approx_heavy_record_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Every valid key on at least 1% of valid-key lines, with its share."""
    keys = cleaning.valid_keys(tables.record_lines(spark, folder))
    return sketches.heavy_hitters(keys, "record_key", share=0.01)


def count_lines_per_file(spark: SparkSession, folder: str) -> DataFrame:
    """Lines and characters of every file of both text areas, next to its listed size."""
    recs = tables.record_lines(spark, folder).withColumn("area", F.lit("records"))
    locs = tables.location_lines(spark, folder).withColumn("area", F.lit("locations"))
    per_file = (
        recs.unionByName(locs)
        .select("area", "path", F.char_length("value").alias("n"))
        .groupBy("area", "path")
        .agg(F.count(F.lit(1)).alias("lines"), F.sum("n").cast("bigint").alias("chars"),
             F.max("n").cast("int").alias("max_line_chars"))
    )
    listing = tables.landing_files(spark, folder).select("path", F.col("size_bytes").alias("listed_size"))
    return per_file.join(listing, "path", "left").select(
        "area", "path", "lines", "chars", "max_line_chars", "listed_size"
    )


def _with_key(lines: DataFrame) -> DataFrame:
    return lines.withColumn("record_key", parse_int64(key_text("value")))


def clean_records_with_quarantine(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Every record line with ``kept`` and a rejection ``reason``.

    Kept lines are written unchanged as text to ``<out>/clean``, and rejected
    lines, with path, line_no and reason, as Parquet to ``<out>/quarantine``.
    """
    out = out or scratch.new_folder(spark, "quarantine-run")
    tagged = scratch.written(cleaning.with_quarantine_reason(tables.record_lines(spark, folder)), "tagged-records")
    text.write_lines(tagged.where("kept"), f"{out}/clean")
    tagged.where("not kept").select("path", "line_no", "value", "reason").write.parquet(f"{out}/quarantine")
    return tagged.select("path", "line_no", "value", "kept", "reason")


def clean_records_to_table(spark: SparkSession, folder: str, table_path: str | None = None) -> DataFrame:
    """Kept record lines with file, position and parsed key, written to a table.

    A rerun over the same files replaces their rows instead of adding copies.
    """
    table_path = table_path or scratch.new_folder(spark, "clean-records-table")
    write_clean_table(tables.record_lines(spark, folder), table_path)
    return read_clean_table(spark, table_path)


CLEAN_TABLE_SCHEMA = "path string, line_no bigint, record_key bigint, value string, run string"


def write_clean_table(lines: DataFrame, table_path: str) -> None:
    """Clean ``lines`` into the table at ``table_path``, in place of what earlier runs kept of the same files.

    A run appends its kept rows, without a shuffle, and then the list of files it
    read.  That list makes the run count, so a stopped one leaves no trace in
    the table, and a file that now keeps nothing loses its earlier rows.
    """
    run = F.lit(f"{dt.datetime.now(dt.UTC):%Y%m%dT%H%M%S.%fZ}-{uuid.uuid4().hex[:8]}").alias("run")
    kept = _with_key(lines).where(F.col("record_key").isNotNull())
    kept.select("path", "line_no", "record_key", "value", run).write.mode("append").parquet(f"{table_path}/rows")
    lines.select("path").distinct().select("path", run).write.mode("append").parquet(f"{table_path}/files")


def read_clean_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The rows that the latest run over each file kept."""
    latest = (spark.read.schema("path string, run string").parquet(f"{table_path}/files")
              .groupBy("path").agg(F.max("run").alias("run")))
    rows = spark.read.schema(CLEAN_TABLE_SCHEMA).parquet(f"{table_path}/rows")
    return rows.join(latest, ["path", "run"]).select("path", "line_no", "record_key", "value")


def merge_clean_records_by_key(spark: SparkSession, folder: str, table_path: str | None = None) -> DataFrame:
    """One current line per integer key: the line of the most recently modified file.

    Kept lines carry their file's modification time from the listing (a path
    listed twice counts once); ties go to the greater path, then line_no.
    Lines of files that are not listed lose to those of listed ones.  The lines
    are merged into a keyed table in two batches of files; how files are
    spread over batches does not matter.
    """
    table_path = table_path or scratch.new_folder(spark, "records-by-key")
    listing = tables.landing_files(spark, folder).select("path", "modified_at")
    kept = _with_key(tables.record_lines(spark, folder)).where(F.col("record_key").isNotNull())
    dated = kept.join(listing, "path", "left").select("record_key", "modified_at", "path", "line_no", "value")
    for batch in range(2):
        part = dated.where(F.pmod(F.xxhash64("path"), F.lit(2)) == batch)
        merged = merge.upsert(spark, part, table_path, "record_key", ["modified_at", "path", "line_no"], ["value"])
    return merged.select("record_key", "path", "line_no", "value")


def list_input_files(spark: SparkSession, folder: str) -> DataFrame:
    """Files a text read of each landing area opens, numbered in path order within the area.

    Hidden names (``.``), marker names (``_``) and empty objects are left out.
    """
    listing = tables.landing_files(spark, folder).where(
        tables.is_readable_name("path") & (F.col("size_bytes") > 0))
    ranked = merge.positions(listing, ["area", "path"], "position")
    firsts = ranked.groupBy("area").agg(F.min("position").alias("_first"))
    return ranked.join(firsts, "area").select(
        "area", "path", "size_bytes", "modified_at", "codec",
        (F.col("position") - F.col("_first") + 1).cast("int").alias("rank"))


REJECT_REASONS = ("empty_line", "empty_key", "header", "whitespace", "overflow", "not_integer")


def cleaning_report_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Per landing day (the path's dt= folder): lines read, kept, and rejected by reason.

    A daily data-quality trend of the 64-bit cleaner; the rejection columns
    and ``lines_kept`` add up to ``lines_read``.
    """
    from landfall.functions.locations import day_of_path

    tagged = cleaning.with_quarantine_reason(tables.record_lines(spark, folder)).select(
        day_of_path("path").alias("day"), "reason")
    return tagged.groupBy("day").agg(
        F.count(F.lit(1)).alias("lines_read"),
        F.count(F.when(F.col("reason").isNull(), 1)).alias("lines_kept"),
        *[F.count(F.when(F.col("reason") == r, 1)).alias(r) for r in REJECT_REASONS],
    )


def rejected_line_examples(spark: SparkSession, folder: str, per_reason: int = 5) -> DataFrame:
    """Per rejection reason of the 64-bit cleaner: its line count and its first lines.

    Shows what the cleaner drops and where: ``lines`` is every line rejected
    for ``reason``; ``rank`` 1..``per_reason`` are the first such lines in
    (path, line_no) order.  The rank filter is applied per map task before
    the shuffle, so a reason holding most lines never meets in one task.
    """
    from pyspark.sql import Window

    rejected = cleaning.with_quarantine_reason(tables.record_lines(spark, folder)).where(
        F.col("reason").isNotNull()).select("reason", "path", "line_no", "value")
    w = Window.partitionBy("reason").orderBy("path", "line_no", "value")
    firsts = rejected.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= per_reason)
    # at most one row per rejection reason
    totals = rejected.groupBy("reason").agg(F.count(F.lit(1)).alias("lines"))
    return firsts.join(F.broadcast(totals), "reason").select(
        "reason", "lines", F.col("rank").cast("int").alias("rank"), "path", "line_no", "value")


def rejected_lines_by_source_and_day(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected lines of the 64-bit cleaner per landing folder, day and reason.

    ``source`` is the path before its dt= folder (else the file's folder) and
    ``day`` the dt= date; each row gives one rejection reason seen there, its
    line count, the lines read from that folder and day, and the rejected
    share of them, so a source that starts sending bad keys stands out.
    Counts are combined map-side before the single shuffle on (source, day).
    """
    from landfall.functions.locations import day_of_path, source_of_path

    tagged = cleaning.with_quarantine_reason(tables.record_lines(spark, folder)).select(
        source_of_path("path").alias("source"), day_of_path("path").alias("day"), "reason")
    per_day = tagged.groupBy("source", "day").agg(
        F.count(F.lit(1)).alias("lines_read"),
        *[F.count(F.when(F.col("reason") == r, 1)).alias(r) for r in REJECT_REASONS],
    )
    by_reason = F.explode(F.array(*[
        F.struct(F.lit(r).alias("reason"), F.col(r).alias("lines")) for r in REJECT_REASONS
    ])).alias("_r")
    return (
        per_day.select("source", "day", "lines_read", by_reason)
        .where(F.col("_r.lines") > 0)
        .select("source", "day", F.col("_r.reason").alias("reason"), F.col("_r.lines").alias("lines"),
                "lines_read", F.round(F.col("_r.lines") / F.col("lines_read"), 6).alias("share"))
    )


def daily_record_amounts(spark: SparkSession, folder: str, quarantine: str | None = None) -> DataFrame:
    """Records and their amounts per day, currency and status; a line that was sent again counts once.

    Lines with a valid key whose time or amount cannot be read are written to a
    quarantine folder.
    """
    f = F.col("fields")
    time = F.get(f, 1)
    iso = F.when(time.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?Z\z"), F.substring(time, 1, 19))
    slashed = F.when(time.rlike(r"\A[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}\z"), F.concat(
        F.substring(time, 7, 4), F.lit("-"), F.substring(time, 4, 2), F.lit("-"), F.substring(time, 1, 2),
        F.lit("T"), F.substring(time, 12, 5), F.lit(":00")))
    amount = F.when(F.get(f, 4).rlike(r"\A-?[0-9]{1,15}\.[0-9]{2}\z"), F.get(f, 4).try_cast("decimal(17,2)"))
    parsed = F.struct(F.coalesce(iso, slashed).alias("time"), F.upper(F.trim(F.get(f, 5))).alias("currency"),
                      F.lower(F.trim(F.get(f, 3))).alias("status"), amount.alias("amount"))
    lines = cleaning.keep_lines(tables.record_lines(spark, folder), "int64")
    # Inlined, so that filters on the parsed values do not parse every line again.
    read = lines.select("path", "line_no", "value", F.split("value", ",", -1).alias("fields")).select(
        "path", "line_no", "value", F.inline(F.array(parsed))).select(
        "*", F.when(F.col("time").try_cast("timestamp").isNotNull(), F.substring("time", 1, 10)).try_cast("date").alias("day"))
    usable = F.col("day").isNotNull() & F.col("amount").isNotNull() & F.col("currency").isNotNull()
    read.where(~usable).select("path", "line_no", "value").write.parquet(
        quarantine or scratch.new_folder(spark, "unusable-records"))
    once = read.where(usable).select("value", "day", "currency", "status", "amount").distinct()
    return once.groupBy("day", "currency", "status").agg(
        F.count("*").alias("records"), F.sum("amount").cast("decimal(38,2)").alias("amount"))


def record_arrival_delays(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC day of event time: lines, and the whole hours after which 90 % and 99 % of them had arrived.

    A line arrives when its file was last modified.  The figures are exact: lines are counted per day and
    hour of delay first, and only those counts are put in order.  Lines without a readable time, and files
    that are not listed, are left out.
    """
    from pyspark.sql import Window

    from landfall.functions.locations import parse_reported_at

    text_time = F.get(F.split("value", ",", 3), 1)
    slashed = F.regexp_extract(text_time, r"\A([0-9]{2})/([0-9]{2})/([0-9]{4}) ([0-9]{2}:[0-9]{2})\z", 0)
    iso = F.concat(F.substring(slashed, 7, 4), F.lit("-"), F.substring(slashed, 4, 2), F.lit("-"),
                   F.substring(slashed, 1, 2), F.lit("T"), F.substring(slashed, 12, 5), F.lit(":00Z"))
    event = F.unix_micros(parse_reported_at(F.when(slashed != "", iso).otherwise(text_time)))
    # Inlined, so that the filter does not parse every line again.
    lines = tables.record_lines(spark, folder).select("path", F.inline(F.array(F.struct(event.alias("event")))))
    listed = tables.landing_files(spark, folder).select("path", F.unix_micros("modified_at").alias("arrival"))
    late = F.greatest(F.col("arrival") - F.col("event"), F.lit(0))
    hour, day = F.lit(3_600_000_000), F.lit(86_400_000_000)  # microseconds; multiples of them divide exactly
    counts = (lines.where("event IS NOT NULL").join(listed.where("arrival IS NOT NULL"), "path")
              .select(F.date_from_unix_date(((F.col("event") - F.pmod("event", day)) / day).cast("int")).alias("day"),
                      ((late + F.pmod(-late, hour)) / hour).cast("bigint").alias("hours"))
              .groupBy("day", "hours").agg(F.count("*").alias("n")))
    by_day = Window.partitionBy("day")
    ranked = counts.select("day", "hours", F.sum("n").over(by_day).alias("lines"),
                           F.sum("n").over(by_day.orderBy("hours")).alias("arrived"))
    return ranked.groupBy("day").agg(
        F.first("lines").alias("lines"),
        *[F.min(F.when(F.col("arrived") * 100 >= F.col("lines") * share, F.col("hours"))).alias(f"hours_to_{share}")
          for share in (90, 99)])


# --- Reference SQL (DuckDB, tables registered as views under their names) ---

PARSE_RECORD_KEYS_SQL = f"""
SELECT path, line_no, {sql.KEY} AS key_text, {sql.RECORD_KEY} AS record_key FROM record_lines
"""

CLASSIFY_RECORD_KEYS_SQL = f"""
SELECT path, line_no, {sql.KEEP_INT32} AS keep_int32, {sql.KEEP_INT64} AS keep_int64,
       {sql.KEEP_UNBOUNDED} AS keep_unbounded
FROM record_lines
"""

KEY_RULE_DISAGREEMENTS_SQL = f"""
SELECT keep_int32, keep_int64, keep_unbounded, count(*) AS lines, count(DISTINCT key) AS distinct_keys,
       min(key) AS example_key
FROM (SELECT {sql.KEY} AS key, {sql.KEEP_INT32} AS keep_int32, {sql.KEEP_INT64} AS keep_int64,
             {sql.KEEP_UNBOUNDED} AS keep_unbounded FROM record_lines)
GROUP BY ALL
"""

CLEANING_RULE_CHANGES_BY_FILE_SQL = f"""
SELECT path, count(*) AS lines_read, count(*) FILTER (WHERE i32) AS kept_int32,
       count(*) FILTER (WHERE i64) AS kept_int64, count(*) FILTER (WHERE unb) AS kept_unbounded,
       count(*) FILTER (WHERE i64 AND NOT i32) AS gained_by_int64,
       count(*) FILTER (WHERE unb AND NOT i64) AS gained_by_unbounded,
       min(key) FILTER (WHERE i64 AND NOT i32) AS example_int64_key,
       min(key) FILTER (WHERE unb AND NOT i64) AS example_unbounded_key
FROM (SELECT path, {sql.KEY} AS key, {sql.KEEP_INT32} AS i32, {sql.KEEP_INT64} AS i64,
             {sql.KEEP_UNBOUNDED} AS unb FROM record_lines)
GROUP BY path
"""

CLEANING_REPORT_BY_FILE_SQL = f"""
SELECT path, count(*) AS lines_read, count(*) FILTER (WHERE {sql.KEEP_INT64}) AS lines_kept,
       count(*) FILTER (WHERE NOT {sql.KEEP_INT64}) AS lines_dropped,
       count(*) FILTER (WHERE value = '') AS blank_lines,
       count(*) FILTER (WHERE {sql.KEY} = 'record_id') AS header_lines
FROM record_lines GROUP BY path
"""

SPLIT_RECORD_FIELDS_SQL = """
WITH f AS (
  SELECT path, line_no, string_split(value, ',') AS fields,
         CASE WHEN regexp_replace(value, ',+$', '') = '' THEN 0
              ELSE len(string_split(regexp_replace(value, ',+$', ''), ',')) END AS kept
  FROM record_lines
)
SELECT path, line_no, CAST(i - 1 AS INTEGER) AS pos, fields[i] AS field, (i - 1) >= kept AS trailing
FROM f, range(1, len(fields) + 1) AS r(i)
"""

DEDUP_CLEAN_RECORDS_SQL = f"""
SELECT value, count(*) AS copies, min((path, line_no))[1] AS first_path, min((path, line_no))[2] AS first_line_no
FROM record_lines WHERE {sql.KEEP_INT64} GROUP BY value
"""

TOP_RECORD_KEYS_SQL = f"""
WITH k AS (SELECT {sql.RECORD_KEY} AS record_key FROM record_lines),
     v AS (SELECT record_key FROM k WHERE record_key IS NOT NULL),
     c AS (SELECT record_key, count(*) AS lines FROM v GROUP BY record_key)
SELECT CAST(row_number() OVER (ORDER BY lines DESC, record_key) AS INTEGER) AS rank, record_key, lines,
       lines / (SELECT count(*) FROM v) AS share
FROM c ORDER BY lines DESC, record_key LIMIT 20
"""

COUNT_LINES_PER_FILE_SQL = """
WITH l AS (
  SELECT 'records' AS area, path, value FROM record_lines
  UNION ALL SELECT 'locations' AS area, path, value FROM location_lines
), listed AS (SELECT DISTINCT path, size_bytes FROM landing_files)
SELECT area, path, count(*) AS lines, sum(length(value)) AS chars, CAST(max(length(value)) AS INTEGER) AS max_line_chars,
       (SELECT any_value(size_bytes) FROM listed WHERE listed.path = l.path) AS listed_size
FROM l GROUP BY area, path
"""

CLEAN_RECORDS_WITH_QUARANTINE_SQL = f"""
WITH r AS (
  SELECT path, line_no, value, {sql.KEY} AS k, {sql.DIGITS} AS d FROM record_lines
), t AS (
  SELECT path, line_no, value,
         CASE WHEN value = '' THEN 'empty_line'
              WHEN k = '' THEN 'empty_key'
              WHEN lower(k) = 'record_id' THEN 'header'
              WHEN regexp_matches(k, '^{WHITE_SPACE_CLASS}|{WHITE_SPACE_CLASS}$') THEN 'whitespace'
              WHEN regexp_full_match(d, '[+-]?[0-9]+') AND TRY_CAST(d AS BIGINT) IS NULL THEN 'overflow'
              WHEN NOT regexp_full_match(d, '[+-]?[0-9]+') THEN 'not_integer'
         END AS reason
  FROM r
)
SELECT path, line_no, value, reason IS NULL AS kept, reason FROM t
"""

CLEAN_RECORDS_TO_TABLE_SQL = f"""
SELECT path, line_no, {sql.RECORD_KEY} AS record_key, value FROM record_lines WHERE {sql.KEEP_INT64}
"""

MERGE_CLEAN_RECORDS_BY_KEY_SQL = f"""
WITH listed AS (SELECT path, any_value(modified_at) AS modified_at FROM landing_files GROUP BY path),
k AS (
  SELECT {sql.RECORD_KEY} AS record_key, r.path, r.line_no, r.value, l.modified_at
  FROM record_lines r LEFT JOIN listed l USING (path)
)
SELECT record_key, arg_max(path, (modified_at, path, line_no)) AS path,
       arg_max(line_no, (modified_at, path, line_no)) AS line_no,
       arg_max(value, (modified_at, path, line_no)) AS value
FROM k WHERE record_key IS NOT NULL GROUP BY record_key
"""

LIST_INPUT_FILES_SQL = """
WITH f AS (
  SELECT DISTINCT path, area, size_bytes, modified_at, codec FROM landing_files
  WHERE size_bytes > 0 AND NOT starts_with(split_part(path, '/', -1), '_')
    AND NOT starts_with(split_part(path, '/', -1), '.')
)
SELECT area, path, size_bytes, modified_at, codec,
       CAST(row_number() OVER (PARTITION BY area ORDER BY path) AS INTEGER) AS rank
FROM f
"""

# What the 64-bit, 32-bit and unbounded cleaners write, and the kept rows of a
# restartable, incremental or streaming cleaning run.
CLEAN_RECORDS_INT64_SQL = f"SELECT value FROM record_lines WHERE {sql.KEEP_INT64}"
CLEAN_RECORDS_INT32_SQL = f"SELECT value FROM record_lines WHERE {sql.KEEP_INT32}"
CLEAN_RECORDS_UNBOUNDED_SQL = f"SELECT value FROM record_lines WHERE {sql.KEEP_UNBOUNDED}"
KEPT_RECORD_ROWS_SQL = f"SELECT path, line_no, value FROM record_lines WHERE {sql.KEEP_INT64}"

CLEANING_REPORT_BY_DAY_SQL = f"""
SELECT TRY_CAST(regexp_extract(path, '(^|/)dt=([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})(/|$)', 2) AS DATE) AS day,
       count(*) AS lines_read, count(*) FILTER (WHERE kept) AS lines_kept,
       count(*) FILTER (WHERE reason = 'empty_line') AS empty_line,
       count(*) FILTER (WHERE reason = 'empty_key') AS empty_key,
       count(*) FILTER (WHERE reason = 'header') AS header,
       count(*) FILTER (WHERE reason = 'whitespace') AS whitespace,
       count(*) FILTER (WHERE reason = 'overflow') AS overflow,
       count(*) FILTER (WHERE reason = 'not_integer') AS not_integer
FROM ({CLEAN_RECORDS_WITH_QUARANTINE_SQL}) GROUP BY ALL
"""

REJECTED_LINE_EXAMPLES_SQL = f"""
SELECT reason, lines, rank, path, line_no, value FROM (
  SELECT reason, count(*) OVER (PARTITION BY reason) AS lines,
         CAST(row_number() OVER (PARTITION BY reason ORDER BY path, line_no, value) AS INT) AS rank,
         path, line_no, value
  FROM ({CLEAN_RECORDS_WITH_QUARANTINE_SQL}) WHERE reason IS NOT NULL
) WHERE rank <= 5
"""

REJECTED_LINES_BY_SOURCE_AND_DAY_SQL = f"""
WITH t AS (
  SELECT coalesce(nullif(regexp_extract(path, '^(.*?)/dt=[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}(/|$)', 1), ''),
                  regexp_extract(path, '^(.*)/[^/]*$', 1)) AS source,
         TRY_CAST(regexp_extract(path, '(^|/)dt=([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})(/|$)', 2) AS DATE) AS day, reason
  FROM ({CLEAN_RECORDS_WITH_QUARANTINE_SQL})
), r AS (SELECT source, day, count(*) AS lines_read FROM t GROUP BY ALL)
SELECT t.source, t.day, t.reason, count(*) AS lines, r.lines_read, round(count(*) / r.lines_read, 6) AS share
FROM t JOIN r ON t.source IS NOT DISTINCT FROM r.source AND t.day IS NOT DISTINCT FROM r.day
WHERE t.reason IS NOT NULL GROUP BY t.source, t.day, t.reason, r.lines_read
"""

RECORD_ARRIVAL_DELAYS_SQL = f"""
WITH t AS (
  SELECT path, coalesce(epoch_us({sql.REPORTED_AT}), CASE
           WHEN regexp_full_match(string_split(value, ',')[2], '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}} [0-9]{{2}}:[0-9]{{2}}')
           THEN epoch_us(try_strptime(string_split(value, ',')[2], '%d/%m/%Y %H:%M')) END) AS event
  FROM record_lines),
delays AS (
  SELECT event // 86400000000 AS day, (greatest(epoch_us(modified_at) - event, 0) + 3599999999) // 3600000000 AS hours
  FROM t JOIN (SELECT DISTINCT path, modified_at FROM landing_files) USING (path)
  WHERE event IS NOT NULL AND modified_at IS NOT NULL)
SELECT DATE '1970-01-01' + CAST(day AS INTEGER) AS day, count(*) AS lines,
       quantile_disc(hours, 0.9) AS hours_to_90, quantile_disc(hours, 0.99) AS hours_to_99
FROM delays GROUP BY ALL
"""

DAILY_RECORD_AMOUNTS_SQL = f"""
WITH f AS (
  SELECT DISTINCT value, string_split(value, ',') AS f FROM record_lines
  WHERE {sql.KEEP_INT64} AND len(string_split(value, ',')) >= 6),
t AS (
  SELECT f, CASE WHEN regexp_full_match(f[2], '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}([.][0-9]+)?Z')
                 THEN TRY_CAST(f[2][:19] AS TIMESTAMP)
                 WHEN regexp_full_match(f[2], '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}} [0-9]{{2}}:[0-9]{{2}}')
                 THEN try_strptime(f[2], '%d/%m/%Y %H:%M') END AS recorded
  FROM f WHERE regexp_full_match(f[5], '-?[0-9]{{1,15}}[.][0-9]{{2}}'))
SELECT CAST(recorded AS DATE) AS day, upper(trim(f[6])) AS currency, lower(trim(f[4])) AS status, count(*) AS records,
       CAST(sum(CAST(f[5] AS DECIMAL(17,2))) AS DECIMAL(38,2)) AS amount
FROM t WHERE recorded IS NOT NULL GROUP BY ALL
"""
