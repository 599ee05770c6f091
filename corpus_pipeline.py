"""Prepares the documents of a folder for training, stage by stage.

Each stage takes ``(spark, docs, folder)`` and returns the documents it keeps;
:func:`run` writes each result and hands it to the next stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.llm import language_id, line_dedup, pieces, simhash, source_mix
from stockroom.llm.queries import piece_vocabulary
from stockroom.llm.tables import settle


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Writes each document's predicted language into ``lang``; drops documents without a letter.

    Where no language could be learned, ``lang`` stays as it is.
    """
    models = language_id.learn_languages(docs)
    predicted = F.nullif(language_id.language_of(F.col("text"), models)["lang_pred"], F.lit(language_id.UNDETERMINED))
    rows = docs.where(F.col("text").rlike(r"\p{L}")).select(F.struct(*docs.columns).alias("doc"), "text")
    return rows.select(F.col("doc").withField("lang", F.coalesce(predicted, "doc.lang")).alias("doc")).select(
        "doc.*")


def unique_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cuts lines that a document with a smaller ``doc_id`` also has; all documents stay.

    ``n_chars`` counts what is left. Rows that repeat a ``doc_id`` keep their
    lines; null texts become empty.
    """
    others = [name for name in docs.columns if name not in ("doc_id", "text", "n_chars")]
    rows = docs.select("doc_id", "text", F.struct(F.lit(0).alias(""), *others).alias("doc"))
    cleaned = line_dedup.clean(rows, line_dedup.insert(rows))
    new = {"doc_id": F.col("doc_id"), "text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return cleaned.select(*[new.get(name, F.col("doc")[name]).alias(name) for name in docs.columns])


def one_of_each_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps the document with the smallest ``doc_id`` of each group of near-duplicates."""
    return simhash.one_per_group(docs, words=3, max_bits=2)


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeats or leaves out documents so that each source has its share of words."""
    return source_mix.mix_sources(docs)


def encoded(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each document's three best segmentations into pieces and a digest of the decoded text.

    ``others`` tells how the second and third differ from ``ids``, the best,
    and ``score`` is the best one's. Language and source stay with the document.
    """
    ids = pieces.encode(docs.select(F.struct("doc_id", "lang", "source").alias("doc"), "text"),
                        piece_vocabulary(), n=3, id_col="doc")
    return ids.select("id.*", F.size("ids").cast("long").alias("n_pieces"), "ids",
                      F.element_at("scores", 1).alias("score"), "scores", "others", "decoded_sha256")


STAGES = [
    ("language ID", known_language),
    ("line dedup", unique_lines),
    ("SimHash near-dedup", one_of_each_text),
    ("mixing sources", mixed_sources),
    ("SentencePiece encoding", encoded),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` table of ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = settle(stage(spark, docs, folder), name.lower().replace(" ", "-"))
    return docs
