"""DuckDB spellings of the line rules, used by the reference SQL of the queries.

Each query module keeps, beside its code, a SQL statement over the same
tables (registered as views under their names) that states what the query
returns.  Tests run those statements in DuckDB and compare.  The fragments
below spell the key, field and number rules once, from the same constants
the Spark expressions use.
"""

from __future__ import annotations

from landfall.functions.keys import DIGITS_FROM, DIGITS_TO, WHITE_SPACE_CLASS
from landfall.functions.numbers import DECIMAL_NUMBER

KEY = "split_part(value, ',', 1)"
DIGITS = f"translate({KEY}, '{DIGITS_FROM}', '{DIGITS_TO}')"
RECORD_KEY = f"(CASE WHEN regexp_full_match({DIGITS}, '[+-]?[0-9]+') THEN TRY_CAST({DIGITS} AS BIGINT) END)"
KEEP_INT64 = f"coalesce({RECORD_KEY} IS NOT NULL, false)"
KEEP_INT32 = f"coalesce(regexp_full_match({DIGITS}, '[+-]?[0-9]+') AND TRY_CAST({DIGITS} AS INTEGER) IS NOT NULL, false)"
KEEP_UNBOUNDED = f"coalesce(regexp_full_match({DIGITS}, '{WHITE_SPACE_CLASS}*[+-]?[0-9]+{WHITE_SPACE_CLASS}*'), false)"

N_FIELDS = "(length(value) - length(replace(value, ',', '')) + 1)"
NUMBER_RE = DECIMAL_NUMBER.replace(r"\A", "").replace(r"\z", "")


def field(i: int) -> str:
    """Field ``i`` (0-based) as text, null when the line has too few fields."""
    return f"(CASE WHEN {N_FIELDS} > {i} THEN split_part(value, ',', {i + 1}) END)"


def trimmed(expr: str) -> str:
    return f"regexp_replace({expr}, '^{WHITE_SPACE_CLASS}+|{WHITE_SPACE_CLASS}+$', '', 'g')"


def is_number(expr: str) -> str:
    return f"coalesce(regexp_full_match({trimmed(expr)}, '{NUMBER_RE}'), false)"


def number(expr: str) -> str:
    return (f"(CASE WHEN {is_number(expr)} THEN TRY_CAST(regexp_replace({trimmed(expr)}, '[dDfF]$', '') "
            f"AS DOUBLE) END)")


LAT = number(field(16))
LON = number(field(17))
IN_RANGE = f"coalesce({LAT} BETWEEN -90 AND 90 AND {LON} BETWEEN -180 AND 180, false)"
ASCII_ID_0 = f"(CASE WHEN regexp_full_match({field(0)}, '[0-9]+') THEN TRY_CAST({field(0)} AS BIGINT) END)"
REPORTED_AT = (f"(CASE WHEN regexp_full_match({field(1)}, "
               r"'[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?Z') "
               f"THEN TRY_CAST(replace({field(1)}, 'Z', '') AS TIMESTAMP) END)")

# Valid location points with parsed fields, over location_lines.
POINTS = f"""
SELECT path, line_no, value, {LAT} AS lat, {LON} AS lon, {ASCII_ID_0} AS report_id,
       {REPORTED_AT} AS reported_at, lower(trim({field(4)})) AS status, {field(18)} AS segment
FROM location_lines
WHERE {IN_RANGE}
"""

# The chosen header: line 0 of the smallest path.
HEADER = "(SELECT arg_min(value, path) FROM location_lines WHERE line_no = 0)"


def status(header_test: str) -> str:
    """The validation status of a location line, given a SQL test for header lines."""
    return f"""CASE WHEN coalesce({header_test}, false) THEN 'header'
            WHEN value = '' THEN 'blank'
            WHEN {N_FIELDS} < 18 THEN 'short'
            WHEN NOT ({is_number(field(16))} AND {is_number(field(17))}) THEN 'bad_number'
            WHEN NOT {IN_RANGE} THEN 'out_of_range'
            ELSE 'point' END"""


def nearest(points: str, centers: str, extra: str = "") -> str:
    """Per point and model, the nearest center (ties to the lower cluster_idx).

    ``points`` must have (path, line_no, lat, lon ...) and ``centers`` the
    saved_centers layout.
    """
    return f"""
SELECT p.*, c.model_id,
       arg_min(c.cluster_idx, [(p.lat - c.center[1]) * (p.lat - c.center[1])
                               + (p.lon - c.center[2]) * (p.lon - c.center[2]), c.cluster_idx]) AS cluster_idx,
       min((p.lat - c.center[1]) * (p.lat - c.center[1]) + (p.lon - c.center[2]) * (p.lon - c.center[2])) AS sq_dist
FROM ({points}) p CROSS JOIN ({centers}) c
{extra}
GROUP BY ALL
"""
