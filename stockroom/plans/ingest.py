"""Incremental loading of landing files into bronze, each file exactly once.

Every run writes its good rows and its quarantined lines into folders of
its own, then records the files it loaded in a manifest; that one small
write is the commit. Readers see only committed runs, so a run stopped at
any point (even in the middle of a file) leaves nothing visible, and the
next run loads those files again in full. Files already in the manifest are
never loaded again.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, functions as F

from stockroom.session import remove_dir
from stockroom.sources.csv_folders import files_in, lines_of
from stockroom.sources.landing import FEED_TYPES, FeedSpec, parse_lines

FEEDS = ("customers", "products", "suppliers", "sales")
MANIFEST_SCHEMA = "file_name string, run_id string, rows_loaded bigint, rows_quarantined bigint"


class LandingLoader:
    """Bronze, quarantine and manifest folders under one root."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _dir(self, kind: str, feed: str, run_id: str = "*") -> str:
        return f"{self.root}/{kind}/{feed}/{run_id}"

    def _read_runs(self, kind: str, feed: str, run_ids=None) -> DataFrame | None:
        paths = [self._dir(kind, feed, r) for r in run_ids] if run_ids is not None else [self._dir(kind, feed)]
        if not paths:
            return None
        try:
            return self.spark.read.option("mergeSchema", "true").parquet(*paths)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    def manifest(self, feed: str) -> DataFrame:
        """Files loaded so far, with the run that committed them."""
        m = self._read_runs("_manifest", feed)
        return m if m is not None else self.spark.createDataFrame([], MANIFEST_SCHEMA)

    def _committed_runs(self, feed: str) -> list[str]:
        return sorted(r["run_id"] for r in self.manifest(feed).select("run_id").distinct().collect())

    def _table(self, kind: str, feed: str, columns: list[str]) -> DataFrame:
        df = self._read_runs(kind, feed, self._committed_runs(feed))
        if df is None:
            return self.spark.createDataFrame([], ", ".join(f"{c} string" for c in columns))
        for c in columns:
            if c not in df.columns:
                df = df.withColumn(c, F.lit(None).cast("string"))
        return df

    def bronze(self, feed: str) -> DataFrame:
        """The bronze rows of every committed run (columns added by later headers included)."""
        spec = FeedSpec.of(feed)
        declared = [n for n, _ in spec.columns]
        df = self._table("bronze", feed, declared + ["file_name", "line_no"])
        extra = sorted(c for c in df.columns if c not in declared + ["file_name", "line_no"])
        types = dict(spec.columns)
        return df.select(*[F.col(c).cast(types[c]) for c in declared], *extra,
                         F.col("file_name").cast("string"), F.col("line_no").cast("int"))

    def quarantine(self, feed: str) -> DataFrame:
        return self._table("quarantine", feed, ["file_name", "line_no", "line", "reason"]).select(
            "file_name", F.col("line_no").cast("int"), "line", "reason")

    def load(self, lines: DataFrame, feed: str, max_files: int | None = None,
             commit: bool = True) -> str:
        """Load the feed's files not yet loaded, in ``file_name`` order.

        ``max_files`` stops after that many files. With ``commit=False`` the
        run writes its folders but records nothing, as a run stopped before
        its commit would. Returns the run id.
        """
        run_id = uuid.uuid4().hex
        lines = lines.where(F.col("feed") == feed)
        pending = (lines.select("file_name").distinct()
                   .join(self.manifest(feed).select("file_name"), "file_name", "left_anti"))
        if max_files is not None:
            pending = pending.orderBy("file_name").limit(max_files)
        pending = pending.persist(StorageLevel.MEMORY_AND_DISK)
        self._store(lines.join(pending, "file_name", "left_semi"), pending, feed, run_id, commit)
        pending.unpersist()
        return run_id

    def load_folder(self, folder: str, feed: str, base: str | None = None) -> str | None:
        """Load the CSV files of a folder that were not there, or not loaded, before.

        Each file has its own header; a file is known by its path below ``base``
        (by default ``folder``). Only the new files are opened; one without a byte
        counts as new until it is filled. Their names come to
        the driver, which lists the folder for Spark anyway. Returns the run id, or
        None if there was nothing to load.
        """
        base = base or folder
        new = files_in(self.spark, folder, base).join(
            self.manifest(feed).select("file_name"), "file_name", "left_anti").select("file_name", "path").collect()
        if not new:
            return None
        run_id = uuid.uuid4().hex
        copy = self._dir("_copied", feed, run_id)
        lines = lines_of(self.spark, [r.path for r in new], base, copy).withColumn("feed", F.lit(feed))
        self._store(lines, self.spark.createDataFrame([(r.file_name,) for r in new], "file_name string"), feed, run_id)
        remove_dir(self.spark, copy)
        return run_id

    def _store(self, lines: DataFrame, files: DataFrame, feed: str, run_id: str, commit: bool = True) -> None:
        """Write the good and the bad ``lines``, then record the ``files`` they came from."""
        good, bad = parse_lines(lines, FeedSpec.of(feed))
        good.write.parquet(self._dir("bronze", feed, run_id))
        bad.write.parquet(self._dir("quarantine", feed, run_id))
        if commit:
            self._file_counts(files, feed, run_id).write.parquet(self._dir("_manifest", feed, run_id))

    def _file_counts(self, files: DataFrame, feed: str, run_id: str) -> DataFrame:
        """The manifest rows of a written run, counted by many tasks and then brought to one file."""
        counts = files
        for kind, name in (("bronze", "rows_loaded"), ("quarantine", "rows_quarantined")):
            written = self.spark.read.parquet(self._dir(kind, feed, run_id))
            counts = counts.join(written.groupBy("file_name").agg(F.count(F.lit(1)).alias(name)), "file_name", "left")
        return counts.select(
            "file_name", F.lit(run_id).alias("run_id"),
            *[F.coalesce(name, F.lit(0)).cast("bigint").alias(name) for name in ("rows_loaded", "rows_quarantined")]
        ).repartition(1)

    def all_rows(self, feeds=FEEDS) -> DataFrame:
        """The bronze rows of all feeds in one table; columns that a feed lacks are NULL."""
        types = {name: kind for feed in feeds for name, kind in FEED_TYPES[feed]}
        out = None
        for feed in feeds:
            own = self.bronze(feed)
            rows = own.select(F.lit(feed).alias("feed"), "file_name", *[
                (F.col(name) if name in own.columns else F.lit(None)).cast(kind).alias(name) for name, kind in types.items()])
            out = rows if out is None else out.unionByName(rows)
        return out

    def file_report(self, feeds=FEEDS) -> DataFrame:
        """Per loaded file: rows in bronze from it and lines quarantined from it."""
        parts = []
        for feed in feeds:
            loaded = self.bronze(feed).groupBy("file_name").agg(F.count(F.lit(1)).alias("rows_loaded"))
            held = self.quarantine(feed).groupBy("file_name").agg(F.count(F.lit(1)).alias("rows_quarantined"))
            parts.append(self.manifest(feed).select("file_name").distinct()
                         .join(loaded, "file_name", "left").join(held, "file_name", "left")
                         .select(F.lit(feed).alias("feed"), "file_name",
                                 F.coalesce("rows_loaded", F.lit(0)).cast("bigint").alias("rows_loaded"),
                                 F.coalesce("rows_quarantined", F.lit(0)).cast("bigint").alias("rows_quarantined")))
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out
