"""Shared scratch locations.

Jobs that cut lineage or stage intermediate tables write under the folder the
cluster names in ``spark.checkpoint.dir``, which every executor can reach.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    On a cluster the folder must be named by ``spark.checkpoint.dir``.  A
    local-mode session that names none gets a fresh folder of its own, which
    is then set as the session's checkpoint folder.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
            )
        root = tempfile.mkdtemp(prefix="landfall-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_folder(spark: SparkSession, label: str) -> str:
    """A fresh, not yet existing path under the shared root."""
    return f"{shared_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def written(df: DataFrame, label: str, rows_per_file: int = 0) -> DataFrame:
    """``df`` written once to a new table in the shared folder and read back.

    Later steps then read files instead of repeating the work, also when
    executors are lost.  The explicit schema keeps an empty table readable.
    Writers and readers hold at least 100 rows in memory; for rows of megabytes,
    ``rows_per_file`` keeps it to fewer.
    """
    path = new_folder(df.sparkSession, label)
    df.write.option("compression", "zstd").option("maxRecordsPerFile", rows_per_file).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, asked through the Hadoop file system of the session."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(conf).exists(hpath)


def write_marker(spark: SparkSession, path: str, text: str = "") -> None:
    """Create a small file through the Hadoop file system (used for completion markers)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    out = hpath.getFileSystem(conf).create(hpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def publish(spark: SparkSession, path: str, text: str) -> None:
    """Create a small file that readers see either whole or not at all; fails if it exists."""
    hidden = f"{path.rsplit('/', 1)[0]}/.{uuid.uuid4().hex}"
    write_marker(spark, hidden, text)
    new_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    files = new_path(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if files.exists(new_path(path)) or not files.rename(new_path(hidden), new_path(path)):
        raise FileExistsError(f"{path} exists already")


def read_marker(spark: SparkSession, path: str) -> str:
    """Text of a small file written by :func:`write_marker`."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    stream = hpath.getFileSystem(conf).open(hpath)
    try:
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def file_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in a folder."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return [s.getPath().getName() for s in
            hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(hpath)]


def move_files(spark: SparkSession, source: str, target: str, prefix: str) -> None:
    """Move the files whose name starts with ``prefix`` from one folder to another; none is replaced."""
    new_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    files = new_path(source).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    for name in file_names(spark, source):
        if name.startswith(prefix) and not files.rename(new_path(source, name), new_path(target, name)):
            raise FileExistsError(f"{target}/{name} is in the way")
