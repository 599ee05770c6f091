"""Helpers shared by the text operators: written intermediate tables and raw text access."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from stockroom.session import run_dir


def settle(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the cluster's shared folder and read back.

    This cuts the lineage: later work reads the written table, so a lost
    executor costs only its own tasks. It also gives the planner true sizes.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def utf8_rows(column: pa.Array) -> Iterator[bytes | None]:
    """The UTF-8 bytes of each text of an Arrow column, None for null."""
    for value in column.cast(pa.binary()):
        yield value.as_py()
