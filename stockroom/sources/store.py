"""Publishing tables so readers see either the whole old or the whole new state.

Parquet has no ``MERGE`` and overwriting a path that a plan still reads
deletes its input. So every write goes to a fresh folder, and the catalog
name is then repointed with one ``CREATE OR REPLACE VIEW``: a reader resolves
the name to exactly one complete folder. Comments and tags are part of that
statement, so each rewrite carries them along.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType

from stockroom.session import remove_dir

PART = "_part"


def quoted(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


class TableStore:
    """Named tables in databases ``<env>_<layer>``, backed by Parquet folders."""

    def __init__(self, spark: SparkSession, root: str, env: str = "dev"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.env = env or "dev"
        self.history: list[tuple[str, str, dict[str, str]]] = []
        self.written: list[tuple[str, str, str]] = []

    def database(self, layer: str) -> str:
        return f"{self.env}_{layer}"

    def name(self, layer: str, table: str) -> str:
        return f"{self.database(layer)}.{table}"

    def exists(self, layer: str, table: str) -> bool:
        return self.spark.catalog.tableExists(self.name(layer, table))

    def read(self, layer: str, table: str) -> DataFrame:
        return self.spark.table(self.name(layer, table))

    def publish(self, layer: str, table: str, df: DataFrame, comment: str | None = None,
                properties: Mapping[str, str] | None = None) -> DataFrame:
        """Write ``df`` to a new folder and point the name at it.

        Returns the new state read straight from its folder with the known
        schema, which spares the next step a schema inference.
        """
        path = self.new_folder(layer, table)
        df.write.mode("errorifexists").parquet(path)
        self.written.append((layer, table, path))
        self._point(layer, table, path, comment, properties)
        return self.spark.read.schema(df.schema).parquet(path)

    def publish_parts(self, layer: str, table: str, df: DataFrame, part: Column, touched: Iterable[int],
                      whole: bool = False, comment: str | None = None,
                      properties: Mapping[str, str] | None = None, tasks: int = 1) -> DataFrame:
        """Write ``df``, all rows of the ``touched`` parts, and keep the table's other parts where they are.

        ``part`` gives the part that a row belongs to; with ``whole`` there are no
        others. The name then stands for the newest folder of each part, so a small
        change writes little and readers still see one whole state. Up to ``tasks``
        tasks write each of several parts; a single one is written by those that hold its rows.
        """
        folders = {} if whole else self.parts(layer, table)
        new = self.new_folder(layer, table)
        touched = list(touched)
        if len(touched) == 1:
            # All rows belong to it, so they are written where they are.
            df.write.parquet(f"{new}/{PART}={touched[0]}")
        elif touched:
            dealt = F.spark_partition_id() % tasks
            df.withColumn(PART, part).repartition(PART, dealt).write.partitionBy(PART).parquet(new)
        for number in touched:
            folders[number] = f"{new.rsplit('/', 1)[1]}/{PART}={number}"
            self.written.append((layer, table, f"{new}/{PART}={number}"))
        folders = {n: f for n, f in sorted(folders.items()) if self._exists(f"{new.rsplit('/', 1)[0]}/{f}")}
        if not folders:
            return self.publish(layer, table, df, comment, properties)
        place = f"{new.rsplit('/', 1)[0]}/{{{','.join(folders.values())}}}"
        self._point(layer, table, place, comment, properties)
        return self.spark.read.schema(df.schema).parquet(place)

    def _exists(self, path: str) -> bool:
        place = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        return place.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(place)

    def parts(self, layer: str, table: str) -> dict[int, str]:
        """The folder of each part of a table that :meth:`publish_parts` wrote last; else none."""
        return {int(number): folder for folder, number in
                re.findall(rf"([0-9a-f]+/{PART}=(\d+))", self._view_text(layer, table))}

    def _view_text(self, layer: str, table: str) -> str:
        if not self.exists(layer, table):
            return ""
        described = {r["col_name"]: r["data_type"] for r in
                     self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.name(layer, table)}").collect()}
        return described.get("View Text", "")

    def drop_old_states(self) -> None:
        """Delete what this object has written and the tables no longer use.

        A DataFrame that was read from an older state cannot be used afterwards.
        Folders written by others, such as earlier runs, stay.
        """
        used = {(layer, table): re.findall(rf"[0-9a-f]{{32}}(?:/{PART}=\d+)?", self._view_text(layer, table))
                for layer, table in {written[:2] for written in self.written}}
        old = [(layer, table, path) for layer, table, path in self.written
               if path.removeprefix(f"{self.root}/{self.database(layer)}/{table}/") not in used[layer, table]]
        for state in old:
            remove_dir(self.spark, state[2])
            self.written.remove(state)

    def read_parts(self, layer: str, table: str, numbers: list[int], schema: StructType) -> DataFrame:
        """The rows of some parts; no other part is opened."""
        folders = self.parts(layer, table)
        paths = [f"{self.root}/{self.database(layer)}/{table}/{folders[n]}" for n in numbers if n in folders]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def new_folder(self, layer: str, table: str) -> str:
        """A folder that does not exist yet, beside the states of a table."""
        return f"{self.root}/{self.database(layer)}/{table}/{uuid.uuid4().hex}"

    def _point(self, layer: str, table: str, path: str, comment: str | None,
               properties: Mapping[str, str] | None) -> None:
        """Make the table's name stand for the files at ``path``, in one statement."""
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database(layer)}")
        clauses = []
        if comment:
            clauses.append(f"COMMENT {quoted(comment)}")
        if properties:
            props = ", ".join(f"{quoted(k)} = {quoted(v)}" for k, v in sorted(properties.items()))
            clauses.append(f"TBLPROPERTIES ({props})")
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.name(layer, table)} {' '.join(clauses)} "
            f"AS SELECT * FROM parquet.`{path}`")
        self.history.append((self.name(layer, table), path, dict(properties or {})))

    def history_last(self, name: str) -> str | None:
        """The folder a qualified name resolves to after this store's last publish."""
        paths = [p for n, p, _ in self.history if n == name]
        return paths[-1] if paths else None

    def create_if_absent(self, layer: str, table: str, df: DataFrame, **annotations) -> DataFrame:
        """Create-table-as-select that leaves an existing table untouched."""
        if self.exists(layer, table):
            return self.read(layer, table)
        return self.publish(layer, table, df, **annotations)

    def publish_sql(self, layer: str, view: str, sql: str, comment: str | None = None,
                    properties: Mapping[str, str] | None = None) -> DataFrame:
        """A view defined by SQL text over stored tables; it follows them on every read."""
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database(layer)}")
        clauses = []
        if comment:
            clauses.append(f"COMMENT {quoted(comment)}")
        if properties:
            props = ", ".join(f"{quoted(k)} = {quoted(v)}" for k, v in sorted(properties.items()))
            clauses.append(f"TBLPROPERTIES ({props})")
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.name(layer, view)} {' '.join(clauses)} AS {sql}")
        return self.read(layer, view)

    def properties(self, layer: str, table: str) -> dict[str, str]:
        rows = self.spark.sql(f"SHOW TBLPROPERTIES {self.name(layer, table)}").collect()
        return {r["key"]: r["value"] for r in rows}

    def comment(self, layer: str, table: str) -> str | None:
        rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.name(layer, table)}").collect()
        for r in rows:
            if r["col_name"] == "Comment":
                return r["data_type"]
        return None
