"""Near-duplicate vectors: an exact range join over cells around pivots."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockroom.llm.components import connected_components
from stockroom.llm.tables import settle

BLOCK = 1024


def _unit(vectors: pd.Series) -> np.ndarray:
    matrix = np.array(vectors.tolist(), dtype=float)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _cells(distinct: DataFrame, pivots: dict[tuple[int, int], np.ndarray], radius: float) -> DataFrame:
    """Each vector in its home cell, that of the nearest pivot, and copied to all cells near it.

    A vector x with home pivot p is at least (d(x,q)^2 - d(x,p)^2) / (2 d(p,q))
    from any vector whose home is q, by the triangle inequality on the
    boundary between p and q. Where that is at most ``radius``, x is copied to q.
    Pivots are those of the vector's own label and length; without any, all such
    vectors share one cell.
    """
    shared = distinct.sparkSession.sparkContext.broadcast(pivots)

    def placed(frames):
        for frame in frames:
            for own, rows in frame.groupby([frame["label"], frame["embedding"].map(len)]):
                centres = shared.value.get(own)
                if centres is None:
                    yield rows.assign(cell=np.int32(0), home=True)
                    continue
                between = np.sqrt(np.maximum(2 - 2 * centres @ centres.T, 0))
                for start in range(0, len(rows), BLOCK):
                    part = rows.iloc[start:start + BLOCK]
                    apart = 2 - 2 * _unit(part["embedding"]) @ centres.T
                    home = apart.argmin(axis=1)
                    margin = apart - apart[np.arange(len(part)), home][:, None]
                    near = margin <= 2 * radius * between[home] + 1e-9
                    near[np.arange(len(part)), home] = True
                    row, cell = np.nonzero(near)
                    yield part.iloc[row].assign(cell=cell.astype("int32"), home=home[row] == cell)

    label = distinct.schema["label"].dataType.simpleString()
    return distinct.mapInPandas(placed, f"label {label}, embedding array<double>, first long, copies long, "
                                        "cell int, home boolean")


def _linked(cosine: float):
    """Compares the vectors at home in one group with all in it; of two parts, across them only."""
    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        units = _unit(rows["embedding"])
        part, copies = rows["part"].to_numpy(), rows["copies"].to_numpy()
        across = part.min() != part.max()
        number = np.zeros(len(rows), np.int64)
        every = np.arange(len(rows))
        group = every.copy()
        at_home = np.flatnonzero(rows["home"])
        for start in range(0, len(at_home), BLOCK):
            asked = at_home[start:start + BLOCK]
            near = units[asked] @ units.T >= cosine
            near[np.arange(len(asked)), asked] = False
            if across:
                near &= part[asked, None] != part
            linked = np.flatnonzero(near.any(axis=1))
            number[asked[linked]] = near[linked] @ copies
            for i in linked:
                met = np.unique(np.append(group[near[i]], group[asked[i]]))
                if len(met) > 1:
                    group[np.isin(group, met)] = met[0]
        first = rows["first"].to_numpy()
        found = (number > 0) | (group != every)
        return pd.DataFrame({"first": first[found], "near": first[group[found]], "links": number[found]})
    return compare


def near_vectors(vectors: DataFrame, cosine: float = 0.93, per_cell: int = 4096, most_pivots: int = 1024,
                 most_rows: int = 8192) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for every row of ``vectors``.

    Needs ``vec_id, embedding, label``. Vectors of one label and length link
    at ``cosine`` or more, in double precision. Null labels and vectors that
    are null, empty, zero or not finite throughout link with nothing. Labels
    may be numbers or texts. Rows that repeat a ``vec_id`` count as vectors of
    their own.

    Equal vectors are compared once and counted. A hash draws about one pivot
    per ``per_cell`` distinct vectors, or ``most_pivots`` in all. Each cell is
    compared on its own: a vector's links are counted in its home cell, where
    copies of all its possible partners are. A cell of over ``most_rows``
    vectors is split into parts, and each pair of parts is one group, so no
    task grows with the data and no pair is left out. Groups return one row
    per linked vector, never their pairs.
    """
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"),
                          "label")
    sound = F.col("label").isNotNull() & F.coalesce(
        F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists("embedding", lambda x: x != 0), F.lit(False))
    usable = rows.where(sound)
    distinct = settle(usable.groupBy("label", "embedding").agg(
        F.min("vec_id").alias("first"), F.count("*").alias("copies")), "distinct-vectors")

    one_of = max(per_cell, -(-distinct.count() // most_pivots))
    drawn = distinct.where(F.pmod(F.xxhash64("first"), F.lit(one_of)) == 0).select("label", "embedding").toPandas()
    pivots = {own: _unit(rows["embedding"]) for own, rows in drawn.groupby(
        [drawn["label"], drawn["embedding"].map(len)])}
    cells = settle(_cells(distinct, pivots, float(np.sqrt(2 - 2 * cosine))).withColumn(
        "dims", F.size("embedding")), "vector-cells")

    cell = ["label", "dims", "cell"]
    parts = settle(cells.groupBy(*cell).agg(F.ceil(F.count("*") / most_rows).cast("int").alias("parts")),
                   "cell-parts")
    dealt = cells.join(parts, cell).withColumn(
        "part", F.pmod(F.xxhash64("first"), F.col("parts")).cast("int")).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    pairs = dealt.withColumns({"low": F.least("part", "other"), "high": F.greatest("part", "other")})
    found = settle(pairs.groupBy(*cell, "low", "high").applyInPandas(
        _linked(cosine), "first long, near long, links long"), "vector-links")

    numbers = found.groupBy("first").agg(F.sum("links").alias("links"))
    groups = connected_components(found, "first", "near").withColumnRenamed("node", "first")
    judged = settle(distinct.join(numbers, "first", "left").join(groups, "first", "left").select(
        F.col("label").alias("of_label"), F.col("embedding").alias("of_vector"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "first").alias("component_id")), "judged-vectors")
    return rows.select("vec_id", "label", F.when(sound, F.col("embedding")).alias("embedding")).join(
        judged, (F.col("label") == F.col("of_label")) & (F.col("embedding") == F.col("of_vector")), "left"
    ).select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
             F.coalesce("component_id", "vec_id").alias("component_id")).withColumn(
        "kept", F.col("vec_id") == F.col("component_id"))
