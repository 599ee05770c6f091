"""Allow or block URLs: by rules where one fits, else by boosted trees on lexical features."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockroom.llm.tables import settle

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
FEATURES = ["length", "depth", "digit_ratio", "entropy", "parameters", "suffix_share", "suffix_blocked"]
SUFFIX_LABELS = (1, 2, 3)
HELD_OUT = 5


class Rule(NamedTuple):
    """Applies to ``host`` and its subdomains where the path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


def url_host(url: Column) -> Column:
    """From the first ``://`` to the next ``/``, ``?`` or ``#``, ASCII lower case; else empty."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), "://([^/?#]*)", 1)
    return F.translate(host, UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), "://[^/?#]*([^?#]*)", 1)


def fitting_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """``(rule, verdict)`` of the longest rule that fits, null if none does.

    The rules become one expression, which suits hand-kept lists.
    """
    longest_first = sorted(rules, key=lambda r: len(r.host) + len(r.path), reverse=True)
    return F.coalesce(F.lit(None).cast("struct<rule:string,verdict:string>"), *[
        F.when(((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path),
               F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict")))
        for r in longest_first])


def _entropy(text: Column) -> Column:
    """Bits per character of the text's own character frequencies."""
    size = F.length(text).cast("double")
    of_char = F.transform(F.array_distinct(F.split(text, "")), lambda c: size - F.length(
        F.replace(text, c, F.lit(""))))
    return F.when(size > 0, -F.aggregate(F.filter(of_char, lambda n: n > 0), F.lit(0.0),
                                         lambda bits, n: bits + n / size * F.log2(n / size))).otherwise(0.0)


def _with_features(rows: DataFrame, suffixes: DataFrame) -> DataFrame:
    url = F.coalesce("url", F.lit(""))
    length = F.length(url)
    measured = rows.withColumns({
        "length": length.cast("double"),
        "depth": F.regexp_count("path", F.lit("/[^/]+")).cast("double"),
        "digit_ratio": F.regexp_count(url, F.lit("[0-9]")) / F.greatest(length, F.lit(1)),
        "entropy": _entropy(url),
        "parameters": F.regexp_count(url, F.lit("[?&][^?&=#]+=")).cast("double")})
    for labels in SUFFIX_LABELS:
        own = suffixes.select(F.col("suffix").alias(f"suffix{labels}"), F.col("share").alias(f"share{labels}"),
                              F.col("of_blocked").alias(f"of_blocked{labels}"))
        measured = measured.withColumn(f"suffix{labels}", F.substring_index("host", ".", -labels)).join(
            own, f"suffix{labels}", "left")
    longest_first = SUFFIX_LABELS[::-1]
    found = measured.withColumns({
        "suffix_share": F.coalesce(*[f"share{n}" for n in longest_first], F.lit(0.0)),
        "suffix_blocked": F.coalesce(*[f"of_blocked{n}" for n in longest_first], F.lit(0.5))})
    return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(found)


def _suffix_statistics(labelled: DataFrame) -> DataFrame:
    """Per host suffix of one to three labels, its share of the labelled URLs and the smoothed share blocked."""
    total = max(1, labelled.count())
    ends = F.array_distinct(F.array(*[F.substring_index("host", ".", -n) for n in SUFFIX_LABELS]))
    return settle(labelled.select(F.explode(ends).alias("suffix"), "blocked").groupBy("suffix").agg(
        (F.count("*") / F.lit(float(total))).alias("share"),
        ((F.sum("blocked") + 1) / (F.count("*") + 2)).alias("of_blocked")), "url-suffixes")


@dataclass(frozen=True)
class UrlModel:
    """Boosted trees with the limit from which they block.

    precision, recall: at that limit, on labelled URLs kept out of training.
    """

    trees: GBTClassificationModel
    suffixes: DataFrame
    limit: float
    precision: float
    recall: float

    def blocks(self, rows: DataFrame) -> DataFrame:
        """``rows`` (with ``url, host, path``) and a column ``blocks``."""
        return self.trees.transform(_with_features(rows, self.suffixes)).withColumn(
            "blocks", vector_to_array("probability")[1] >= self.limit)


def _surely(hits: int, of: int, z: float = 2.33) -> float:
    """The share that ``hits`` of ``of`` prove with 99 % confidence (Wilson's lower bound)."""
    share = hits / of
    return (share + z * z / (2 * of) - z * math.sqrt((share * (1 - share) + z * z / (4 * of)) / of)) / (1 + z * z / of)


def _limit(trees: GBTClassificationModel, shown: DataFrame, precision: float) -> tuple[float, float, float]:
    """The lowest limit, in hundredths, from which blocking is surely as precise as asked, its precision and recall."""
    percent = F.floor(vector_to_array("probability")[1] * 100).cast("int").alias("percent")
    found = trees.transform(shown).groupBy(percent).agg(F.count("*").alias("n"), F.sum("blocked").alias("bad"))
    n = bad = 0
    best = (1.01, 1.0, 0.0)
    rows = found.orderBy(F.desc("percent")).collect()
    all_bad = sum(row.bad for row in rows)
    for row in rows:
        n, bad = n + row.n, bad + row.bad
        if _surely(bad, n) >= precision:
            best = (row.percent / 100, bad / n, bad / all_bad)
    return best


def learn_urls(taught: DataFrame, most_rows: int = 100_000, rounds: int = 20, depth: int = 3,
               precision: float = 0.9) -> UrlModel | None:
    """Trees from ``url, host, path, blocked``; None unless both verdicts are taught.

    A fifth of the URLs, chosen by a hash, is kept out of training and sets the
    limit: the lowest from which surely ``precision`` of what is blocked should
    be. Where none proves that, nothing is blocked.
    Training and this choice each see about ``most_rows`` URLs at most, the
    suffix statistics all that are not kept out. Each URL is shown a second
    time as if its suffix were new, so new suffixes speak for neither verdict
    and the limit holds for them too.
    """
    at = F.xxhash64("url")
    kept_out = F.pmod(at, F.lit(HELD_OUT)) == 0
    of_class = {r.blocked: r["count"] for r in taught.where(~kept_out).groupBy("blocked").count().collect()}
    if len(of_class) < 2:
        return None
    rows = sum(of_class.values())
    sample = taught.where(F.pmod(F.shiftrightunsigned(at, 20), F.lit(1_000_000)) < min(1.0, most_rows / rows) * 1_000_000)
    suffixes = _suffix_statistics(taught.where(~kept_out))

    def shown(urls: DataFrame) -> DataFrame:
        return _with_features(urls, suffixes).unionByName(_with_features(urls, suffixes.limit(0)))

    balance = F.when(F.col("blocked") == 1, 0.5 / of_class[1]).otherwise(0.5 / of_class[0])
    trees = GBTClassifier(labelCol="blocked", featuresCol="features", weightCol="weight", maxIter=rounds,
                          maxDepth=depth, seed=42).fit(shown(sample.where(~kept_out)).select(
        "features", "blocked", (balance * rows).alias("weight")))
    return UrlModel(trees, suffixes, *_limit(trees, shown(sample.where(kept_out)), precision))


def taught_by_rules(urls: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """``(url, host, path, blocked)`` of the URLs that a rule fits, on hosts that some rule covers whole.

    Where rules name only paths, they say nothing about the rest of the host.
    """
    host = F.col("host")
    whole_hosts = [rule for rule in rules if rule.path == "/"]
    return urls.where(fitting_rule(host, F.lit("/"), whole_hosts).isNotNull()).select(
        "url", "host", "path", (fitting_rule(host, F.col("path"), rules)["verdict"] == "block").cast("int").alias("blocked"))


def with_parts(rows: DataFrame) -> DataFrame:
    return rows.withColumns({"host": url_host(F.col("url")), "path": url_path(F.col("url"))})


def judge(pages: DataFrame, rules: Sequence[Rule], labelled: DataFrame | None = None,
          precision: float = 0.9) -> DataFrame:
    """``(page, host, path, rule, verdict)`` per row of ``pages``; ``page`` holds the whole row.

    ``labelled`` holds ``url`` and ``blocked`` (0 or 1); without it the URLs
    that a rule fits teach their verdicts, see :func:`taught_by_rules`. URLs
    without a rule are judged by :func:`learn_urls`. If only one verdict was
    ever taught, it is given; if none was, URLs are allowed. Null URLs have
    empty host and path. Repeated rows stay repeated and get equal verdicts;
    an empty table gives no rows.
    """
    judged = with_parts(pages.select(F.struct("*").alias("page"), F.col("url"))).withColumn(
        "fit", fitting_rule(F.col("host"), F.col("path"), rules))
    taught = with_parts(labelled.select("url", "blocked")) if labelled is not None else taught_by_rules(judged, rules)
    taught = settle(taught.where("blocked is not null"), "labelled-urls")
    model = learn_urls(taught, precision=precision)
    if model:
        guessed = model.blocks(judged)
    else:
        only_blocked = taught.agg(F.coalesce(F.min("blocked") == 1, F.lit(False))).first()[0]
        guessed = judged.withColumn("blocks", F.lit(only_blocked))
    return guessed.select("page", "host", "path", "fit.rule", F.coalesce(
        "fit.verdict", F.when(F.col("blocks"), "block").otherwise("allow")).alias("verdict"))
