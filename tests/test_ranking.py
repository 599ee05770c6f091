"""Ranks within groups equal a window's, ties across the borders of parts included."""

from pyspark.sql import Window as W, functions as F

from stockroom.operators.ranking import with_rank


def test_equals_a_window_per_group(spark):
    df = spark.range(3000).select("id", F.when(F.col("id") % 10 < 7, "big").when(F.col("id") % 10 < 9, "small").alias("g"), F.expr(
        "cast(case when id % 3 = 0 then 0 when id % 3 = 1 then id % 50 - 5 else pow(1.01, id % 900) end as decimal(20,2))").alias("v"))
    own = W.partitionBy("g").orderBy(F.col("v").desc())
    want = df.select("id", F.rank().over(own).alias("r"), F.percent_rank().over(own).alias("p"))
    found = with_rank(df, "g", "v", "r", "p").select("id", "r", "p")
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, want.collect()))
    assert with_rank(df.limit(1), "g", "v", "r", "p").first().p == 0.0
