"""Table writes that must be safe to rerun, and incremental cleaning by cutoff."""

import datetime as dt

import pytest

from landfall.plans import records
from landfall.sources import tables
from tests.conftest import lines_df


def test_clean_table_rerun_replaces_rows(spark, sf001, workdir):
    path = f"{workdir}/clean"
    first = records.clean_records_to_table(spark, sf001, path).count()
    again = records.clean_records_to_table(spark, sf001, path)
    assert again.count() == first
    assert again.groupBy("path", "line_no").count().where("count > 1").count() == 0


def test_clean_table_forgets_files_that_keep_nothing_any_more(spark, workdir):
    path = f"{workdir}/clean"
    records.write_clean_table(lines_df(spark, ["1,a", "2,b"], "a").union(lines_df(spark, ["3,c"], "b")), path)
    records.write_clean_table(lines_df(spark, ["x,a"], "a"), path)
    assert [tuple(r) for r in records.read_clean_table(spark, path).collect()] == [("b", 0, 3, "3,c")]


def test_merge_keeps_lines_of_unlisted_files(spark, sf001, workdir):
    lines_df(spark, ["1,a", "2,b", "1,c", "x"], "s3a://zone/new.csv").write.parquet(f"{workdir}/record_lines.parquet")
    spark.read.parquet(f"{sf001}/landing_files.parquet").write.parquet(f"{workdir}/landing_files.parquet")
    found = records.merge_clean_records_by_key(spark, workdir).collect()
    assert {r.record_key: r.value for r in found} == {1: "1,c", 2: "2,b"}
