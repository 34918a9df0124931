"""Field positions and coordinate parsing."""

import pytest
from pyspark.sql import functions as F

from landfall.functions import fields, numbers
from landfall.operators import cleaning, points
from tests.conftest import lines_df

DOUBLES = [("1.5", 1.5), (" 1.5 ", 1.5), ("1.5d", 1.5), ("1.5f", 1.5), ("15e-1", 1.5), (".5", 0.5),
           ("-9.6e+01", -96.0), ("41.2D", 41.2), ("5.", 5.0),
           ("", None), ("abc", None), ('"1.5"', None), ("1_0", None), ("NaN", None), ("n/a", None),
           ("0x1p3", None), ("Infinity", None)]


def test_decimal_tokens(spark):
    df = spark.createDataFrame([(t,) for t, _ in DOUBLES], "t string")
    got = [r[0] for r in df.select(numbers.parse_decimal("t")).collect()]
    assert got == [v for _, v in DOUBLES]


def test_strict_parse_fails(spark):
    df = spark.createDataFrame([("abc",)], "t string")
    with pytest.raises(Exception, match="malformed latitude"):
        df.select(numbers.parse_decimal_strict(F.col("t"), "latitude")).collect()


def test_field_positions(spark):
    line19 = ",".join(f"f{i}" for i in range(19))
    df = lines_df(spark, ["", "a,b", line19, ",".join([""] * 18)])
    got = [tuple(r)[2:] for r in points.field_positions(df).orderBy("line_no").collect()]
    assert got == [("", None, None), ("a", None, None), ("f0", "f16", "f17"), ("", "", "")]


def test_split_fields_trailing(spark):
    df = lines_df(spark, ["a,b,,", ",,,", "", ",a", "a"])
    rows = cleaning.split_record_fields(df).orderBy("line_no", "pos").collect()
    by_line = {}
    for r in rows:
        by_line.setdefault(r.line_no, []).append((r.pos, r.field, r.trailing))
    assert by_line[0] == [(0, "a", False), (1, "b", False), (2, "", True), (3, "", True)]
    assert by_line[1] == [(i, "", True) for i in range(4)]
    assert by_line[2] == [(0, "", True)]
    assert by_line[3] == [(0, "", False), (1, "a", False)]
    assert by_line[4] == [(0, "a", False)]


def test_split_fields_of_odd_lines(spark):
    """Null lines have no field; repeated lines are repeated; line ends and letters of several bytes are text."""
    df = lines_df(spark, [None, "é,\n", "é,\n", "東,,\n,,"]).drop("line_no").withColumn("line_no", F.lit(0))
    rows = sorted(tuple(r)[2:] for r in cleaning.split_record_fields(df).collect())
    assert rows == sorted([(0, "é", False), (1, "\n", False)] * 2
                          + [(0, "東", False), (1, "", False), (2, "\n", False), (3, "", True), (4, "", True)])


def test_split_fields_counts_once_per_line(spark):
    """Above the step that makes a row of each field, nothing works on the text of the line."""
    plan = cleaning.split_record_fields(lines_df(spark, ["a,b,,"]))._jdf.queryExecution().optimizedPlan().toString()
    above, below = plan.split("Generate posexplode")
    assert "value#" not in above and "value#" in below


def test_kept_field_count(spark):
    df = spark.createDataFrame([("a,b,,",), (",,,",), ("",), ("a",)], "value string")
    assert [r[0] for r in df.select(fields.kept_field_count("value")).collect()] == [2, 0, 0, 1]


def _loc(lat, lon, seg="residential", rid="7", ts="2026-10-01T00:00:00Z"):
    f = [rid, ts] + ["x"] * 14 + [lat, lon, seg]
    return ",".join(f)


def test_validation_statuses(spark):
    header = "report_id,reported_at," + ",".join(["c"] * 14) + ",latitude,longitude,segment"
    values = [header, "", "1,2,3", _loc("NaN", "1"), _loc("95", "1"), _loc(" 41.2 ", "-9.6e+01"), header,
              _loc("1", "200"), _loc("0", "0")]
    df = lines_df(spark, values)
    got = [r.status for r in points.validate(df, points.exact_header(header)).orderBy("line_no").collect()]
    assert got == ["header", "blank", "short", "bad_number", "out_of_range", "point", "header", "out_of_range",
                   "point"]
    pts = points.points(df).orderBy("line_no").collect()
    assert [(r.lat, r.lon) for r in pts] == [(41.2, -96.0), (0.0, 0.0)]
    viol = points.range_violations(df).orderBy("line_no").collect()
    assert [r.problem for r in viol] == ["lat_range", "lon_range", "zero_zero"]


def test_point_records(spark):
    df = lines_df(spark, [_loc("41.2", "-96", rid="0012", ts="2026-10-01T05:06:07.5Z"),
                          _loc("41.2", "-96", rid="-3", ts="2026-10-01 05:06:07"),
                          _loc("41.2", "-96").rsplit(",", 1)[0]])
    rows = points.point_records(df).orderBy("line_no").collect()
    assert rows[0].report_id == 12 and str(rows[0].reported_at) == "2026-10-01 05:06:07.500000"
    assert rows[1].report_id is None and rows[1].reported_at is None
    assert rows[2].segment is None


def test_landing_source_and_day_of_path(spark):
    from landfall.functions.locations import day_of_path, source_of_path

    paths = [
        ("s3a://zone/records/dt=2026-09-13/part-0.csv", "s3a://zone/records", "2026-09-13"),
        ("s3a://zone/records/dt=2026-09-13", "s3a://zone/records", "2026-09-13"),
        ("s3a://zone/a/dt=2026-01-02/dt=2026-01-03/f.csv", "s3a://zone/a", "2026-01-02"),
        ("s3a://zone/records/day=2026-09-13/f.csv", "s3a://zone/records/day=2026-09-13", None),
        ("s3a://zone/records/dt=2026-9-13/f.csv", "s3a://zone/records/dt=2026-9-13", None),
        ("s3a://zone/records/xdt=2026-09-13/f.csv", "s3a://zone/records/xdt=2026-09-13", None),
        ("file.csv", "", None),
        (None, None, None),
    ]
    df = spark.createDataFrame([(p,) for p, _, _ in paths], "path string")
    got = df.select("path", source_of_path("path").alias("source"),
                    day_of_path("path").cast("string").alias("day")).collect()
    assert {(r.path, r.source, r.day) for r in got} == set(paths)
