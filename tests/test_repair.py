"""Repair of location lines, against a plain reading of each line."""

import re

from landfall.functions.locations import quoted_fields
from landfall.operators import points
from landfall.plans import locations
from landfall.sources import tables
from tests.conftest import lines_df

NUMBER = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?")


def plain_fields(line):
    """Fields one by one; a quoted one ends at the first quote before a comma or the end."""
    fields, at = [], 0
    while at <= len(line):
        end = next((i for i in range(at + 1, len(line)) if line[i] == '"' and line[i + 1:i + 2] in ("", ",")),
                   None) if line[at:at + 1] == '"' else None
        stop = end + 1 if end is not None else (line.find(",", at) if "," in line[at:] else len(line))
        fields.append(line[at:stop])
        at = stop + 1
    return fields


def point(fields, a=16, b=17):
    if len(fields) < 18 or not all(NUMBER.fullmatch(fields[i].strip()) for i in (a, b)):
        return None
    lat, lon = (float(fields[i].strip().rstrip("dDfF")) for i in (a, b))
    return (lat, lon) if abs(lat) <= 90 and abs(lon) <= 180 else None


def test_fields_with_quotes(spark):
    lines = ["", ",", "a,b", '"a,b",c', '"a"b,c",d', '"a,b', '"', '"",x', 'x,"y, z"', '"a" ,b', 'a"b,c"d', '"a,b"c,d"',
             "x," * 3000, '"' + "q,\"r" * 3000 + '",end']
    found = lines_df(spark, lines).select("value", quoted_fields("value").alias("fields")).collect()
    for row in found:
        assert row.fields == plain_fields(row.value), row.value[:50]


def test_repairs_match_a_plain_reading(spark, sf01, workdir):
    expected, beyond = {}, 0
    for row in tables.location_lines(spark, sf01).collect():
        if point(row.value.split(",")) is None:
            fields = plain_fields(row.value)
            if found := point(fields):
                expected[row.path, row.line_no] = ("quoted_comma", *found)
            elif found := point(fields, 17, 16):
                expected[row.path, row.line_no] = ("swapped", *found)
            else:
                beyond += 1
    found = locations.repair_location_lines(spark, sf01, f"{workdir}/beyond").collect()
    assert {(r.path, r.line_no): (r.repair, r.latitude, r.longitude) for r in found} == expected
    assert {kind for kind, *_ in expected.values()} == {"quoted_comma", "swapped"}
    assert spark.read.parquet(f"{workdir}/beyond").count() == beyond


def test_points_need_no_repair(spark):
    assert points.repair(lines_df(spark, [",".join(["x"] * 16 + ["1.5", "2"])])).count() == 0
