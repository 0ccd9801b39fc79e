"""Filesystem helpers built on the Hadoop API, so they work with any path Spark can read."""

import time
from contextlib import closing
from zlib import crc32

from pyspark.sql import SparkSession


def get_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def list_directory(spark: SparkSession, directory: str) -> list[str]:
    """Return the entry names in ``directory``, or an empty list if it does not exist."""
    fs, hadoop_path = get_hadoop_path(spark, directory)
    entries = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    return [entry.getPath().getName() for entry in entries]


def is_write_complete(spark: SparkSession, directory: str) -> bool:
    """Return whether ``directory`` contains Spark's ``_SUCCESS`` marker."""
    fs, marker = get_hadoop_path(spark, f"{directory}/_SUCCESS")
    return fs.exists(marker)


def read_parquet_row_count(spark: SparkSession, uri: str) -> int:
    """Read the number of rows from the footer of one Parquet file."""
    jvm = spark._jvm
    hadoop_conf = spark._jsc.hadoopConfiguration()
    hadoop_path = getattr(jvm, "org.apache.hadoop.fs.Path")(
        getattr(jvm, "java.net.URI")(uri)
    )
    reader = getattr(jvm, "org.apache.parquet.hadoop.ParquetFileReader").open(
        hadoop_conf, hadoop_path
    )
    with closing(reader):
        return reader.getRecordCount()


def claim_directory(spark: SparkSession, directory: str, settings: str) -> bool:
    """Write a marker file for ``settings``; return False if one exists for different settings."""
    fs, marker = get_hadoop_path(
        spark, f"{directory}/_settings-{crc32(settings.encode()):08x}"
    )
    if fs.globStatus(get_hadoop_path(spark, f"{directory}/_settings-*")[1]):
        return fs.exists(marker)
    return fs.createNewFile(marker)


def set_sequential_mtimes(spark: SparkSession, directory: str) -> None:
    """Set increasing modification times on a directory's part files, in file name order."""
    fs, pattern = get_hadoop_path(spark, f"{directory}/part-*")
    part_files = fs.globStatus(pattern)
    for mtime_seconds, part_file in enumerate(
        part_files, int(time.time()) - len(part_files)
    ):
        fs.setTimes(part_file.getPath(), 1000 * mtime_seconds, -1)
