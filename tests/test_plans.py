"""Physical plans: what the optimizer must produce for the scale properties to hold."""

import contextlib
import io

import pytest
from landfall.plans import locations, models, records


def plan(df, mode="formatted"):
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode)
    return buf.getvalue()


QUERIES = [records.classify_record_keys, records.cleaning_report_by_file, records.dedup_clean_records,
           locations.validate_location_lines, locations.location_quality_by_file,
           locations.extract_location_points, models.compare_saved_models, models.cluster_counts_by_day]


@pytest.mark.parametrize("query", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_no_python_and_no_cartesian(spark, sf001, query):
    p = plan(query(spark, sf001))
    for bad in ("EvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in p


def test_farthest_points_limit_before_shuffle(spark, sf001):
    p = plan(models.farthest_points_from_centers(spark, sf001))
    assert "WindowGroupLimit" in p


def test_report_aggregates_partially_before_shuffle(spark, sf001):
    p = plan(records.cleaning_report_by_file(spark, sf001))
    assert p.count("HashAggregate") >= 2


def test_scan_prunes_columns(spark, sf001):
    from landfall.sources import tables

    p = plan(tables.read_table(spark, sf001, "landing_files").select("path").where("size_bytes > 0"))
    assert "ReadSchema: struct<path:string,size_bytes:bigint>" in p
    assert "PushedFilters: [IsNotNull(size_bytes), GreaterThan(size_bytes,0)]" in p
