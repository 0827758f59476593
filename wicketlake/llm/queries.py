"""One ``(spark, folder)`` job per corpus operator, over the tables of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wicketlake.llm import (
    bpe,
    exact_dedup,
    fill_middle,
    graph_search,
    language,
    language_model,
    licenses,
    mixing,
    quality,
    resampling,
    simhash,
    substring_dedup,
    topk,
)
from wicketlake.llm.shared import id_remainder
from wicketlake.sources.tables import read_table


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """For each document, which of the equal texts stays."""
    return exact_dedup.exact_groups(read_table(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector."""
    return topk.nearest(read_table(spark, folder, "embeddings"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from four fifths of the labels."""
    docs = read_table(spark, folder, "documents")
    model = quality.fit(docs, read_table(spark, folder, "labels"), id_remainder("doc_id", 5) != 0)
    scores = quality.quality_scores(docs, model)
    return scores.select(
        "doc_id", (id_remainder("doc_id", 5) == 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the passages that stand earlier too."""
    return substring_dedup.repeat_digest(read_table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a weighted mix of the sources takes, and when in training."""
    return mixing.mix(read_table(spark, folder, "documents"))


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of every document, and the text decoded from them."""
    return bpe.round_trip(read_table(spark, folder, "documents"))


def document_language(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from three quarters of them."""
    docs = read_table(spark, folder, "documents")
    model = language.fit(docs, id_remainder("doc_id", 4) != 2)
    found = language.identify(docs.select("doc_id", "text"), model)
    return found.select("doc_id", (id_remainder("doc_id", 4) == 2).alias("held_out"), "lang_pred", "score")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose fingerprints differ in at most two bits."""
    return simhash.near_groups(read_table(spark, folder, "documents"))


def text_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document, learned from six sevenths of them."""
    scores = language_model.score_texts(read_table(spark, folder, "documents"), id_remainder("doc_id", 7) != 2)
    return scores.select("doc_id", (id_remainder("doc_id", 7) == 2).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def license_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases in every document."""
    return licenses.license_scan(read_table(spark, folder, "documents"))


def graph_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty nearest vectors that graphs find for every twentieth vector."""
    return graph_search.nearest(read_table(spark, folder, "embeddings"))


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A quarter of the documents, drawn so that their words resemble the benchmark's."""
    return resampling.resample(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def fill_in_middle(spark: SparkSession, folder: str) -> DataFrame:
    """Every document rearranged for fill-in-the-middle training, and the text rebuilt from it."""
    made = fill_middle.fill_in_middle(read_table(spark, folder, "documents"))
    back = fill_middle.restored(F.col("output"), F.col("form"))
    return made.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"), F.sha2(back, 256).alias("restored_sha256")
    )
