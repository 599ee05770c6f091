"""Folders of CSV files as tables of lines, each line with its file and its number there."""

from __future__ import annotations

import re

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F


def _name(path: Column, base: str) -> Column:
    """A file's path below ``base``; Spark gives paths with special characters as %XX."""
    plain = F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))
    start = re.sub(r"^[A-Za-z][\w+.-]*:(//[^/]*)?", "", base).rstrip("/") + "/"
    return F.substring(plain, F.locate(start, plain) + len(start), F.length(plain))


def files_in(spark: SparkSession, folder: str, base: str | None = None, pattern: str = "*.csv") -> DataFrame:
    """``(file_name, path, length)`` of the files in ``folder`` and the folders below it.

    ``file_name`` is the path below ``base`` (by default ``folder``). No file is
    opened. A folder that does not exist yet has no files, and Spark leaves out empty files.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", pattern)
    try:
        found = reader.load(folder)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], "file_name string, path string, length long")
    return found.select(_name(F.col("_metadata.file_path"), base or folder).alias("file_name"), "path", "length")


def lines_of(spark: SparkSession, paths: list[str], base: str, written: str) -> DataFrame:
    """``(file_name, line_no, line)`` of some files, by way of a copy in the folder ``written``.

    Large files are read in blocks by several tasks. The copy keeps for each line
    its block and its place among the lines read by the same task; the sizes of the
    blocks before it then give its number. The text itself is never shuffled.
    """
    exact = [re.sub(r"([\\*?\[\]{}])", r"\\\1", path) for path in paths]
    spark.read.text(exact).select(
        _name(F.col("_metadata.file_path"), base).alias("file_name"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("at"), F.col("value").alias("line")).write.parquet(written)
    copied = spark.read.parquet(written)
    earlier = Window.partitionBy("file_name").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = copied.groupBy("file_name", "block").agg(F.min("at").alias("first"), F.count("*").alias("n")).select(
        "file_name", "block", "first", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    return copied.join(offsets, ["file_name", "block"]).select(
        "file_name", (F.col("before") + F.col("at") - F.col("first") + 1).cast("int").alias("line_no"), "line")
