"""Jobs over the text tables: each reads whole tables of a folder and returns one result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.llm import (
    chat_format,
    embedding_dedup,
    exact_dedup,
    language_id,
    line_dedup,
    passage_dedup,
    pieces,
    ranked_search,
    simhash,
    source_mix,
    url_filter,
)

RULES = [url_filter.Rule("allow", "com"), url_filter.Rule("block", "example.com", "/en/"),
         url_filter.Rule("allow", "www.example.com", "/en/"), url_filter.Rule("block", "net", "/es/"),
         url_filter.Rule("block", "net", "/fr/")]


def _fold(folds: int) -> Column:
    """Which of ``folds`` parts a document belongs to, by the CRC-32 of its id as text."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SimHash fingerprint and the smallest doc_id of its near-duplicate group."""
    found = simhash.near_duplicates(_table(spark, folder, "documents"), words=3, max_bits=2)
    return found.select(F.col("id").alias("doc_id"),
                        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                        F.col("component").alias("component_id"))


def documents_without_shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """What line deduplication leaves of each document: line counts and a digest of the text."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    cleaned = line_dedup.clean(docs, line_dedup.insert(docs))
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def exact_copies_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays for each text, compared up to the amount of white space."""
    return exact_dedup.exact_copies(_table(spark, folder, "documents")).select(
        F.col("id").alias("doc_id"), "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))


def documents_in_source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the source mix takes of each document, repeats counted."""
    planned = source_mix.plan_mix(_table(spark, folder, "documents").select("doc_id", "source", "text"))
    return planned.select("doc.doc_id", "size", "source_size", "target",
                          (F.col("size") * F.col("copies")).alias("taken"), "copies", "doc.source")


def format_conversations(turns: DataFrame) -> DataFrame:
    """Each conversation formatted for training, then read back: digests of its turns and learned text."""
    formatted = chat_format.format_branches(chat_format.replies_in_order(turns))
    said = chat_format.read_turns(F.col("formatted"))
    lines = F.array_join(F.transform("said", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    return formatted.select("conv_id", "formatted", said.alias("said"), chat_format.learned_text(
        F.col("formatted"), F.col("loss")).alias("learned")).select(
        "conv_id", F.size("said").cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, fitting rule and verdict of each page's URL."""
    pages = _table(spark, folder, "pages").select("page_id", "url")
    return url_filter.judge(pages, RULES).select("page.page_id", "host", "path", "rule", "verdict")


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and group of each embedding with those of its label at cosine 0.93 or more."""
    return embedding_dedup.near_vectors(_table(spark, folder, "embeddings"), cosine=0.93)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of each document, learned from three quarters of them."""
    docs = _table(spark, folder, "documents")
    models = language_id.learn_languages(docs.where(_fold(4) != 2).select("text", "lang"))
    return language_id.identify(docs, models).select(
        F.col("id").alias("doc_id"), "lang_pred", "score").select(
        "doc_id", (_fold(4) == 2).alias("held_out"), "lang_pred", "score")


def piece_vocabulary(folder: str | None = None) -> pieces.Vocabulary:
    """The 32,000 piece vocabulary in ``folder``, by default that named by TOKENIZER_DIR."""
    return pieces.load_vocabulary(os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's three best segmentations into pieces, and a digest of the decoded text."""
    encoded = pieces.encode(_table(spark, folder, "documents"), piece_vocabulary(), n=3)
    return encoded.select(F.col("id").alias("doc_id"), F.size("ids").cast("long").alias("n_pieces"),
                          "ids", "scores", "others", "decoded_sha256")


def documents_without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document once passages of 20 words are cut that stand earlier in the corpus."""
    cut = passage_dedup.cut_repeats(_table(spark, folder, "documents"), words=20)
    return cut.select(F.col("id").alias("doc_id"), "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def documents_for_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best, out of all."""
    found = ranked_search.search(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"), k=10)
    return found.select(F.col("query").alias("item_id"), "rank", F.col("id").alias("doc_id"), "score")
