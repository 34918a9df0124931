"""Reading corpus tables and keeping intermediate ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from landfall.sources.scratch import written


def read_corpus(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stored(docs: DataFrame) -> DataFrame:
    """``docs`` itself if it reads Parquet files, which give every row a fixed place, else a written copy."""
    try:
        docs.select(docs.metadataColumn("_metadata").getField("row_index"))
        return docs
    except AnalysisException:
        return written(docs, "documents")


def placed(docs: DataFrame, *columns: Column | str) -> DataFrame:
    """``columns`` with the content locator: the ``file`` and the ``row`` in it that hold the document."""
    meta = docs.metadataColumn("_metadata")
    return docs.select(meta.getField("file_path").alias("file"), meta.getField("row_index").alias("row"), *columns)


def first_row() -> Column:
    """The row that stays: smallest id, nulls last; repeated ids by where the row is stored."""
    return F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", "file", "row")).alias("first")


def without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` less the rows stored at the places (file, row) in ``dropped``; all columns stay as they are."""
    meta = docs.metadataColumn("_metadata")
    same = (meta.getField("file_path") == dropped["file"]) & (meta.getField("row_index") == dropped["row"])
    return docs.join(dropped, same, "left_anti")
