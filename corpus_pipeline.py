"""From raw documents to token ids: the stages of corpus preparation, in order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wicketlake.llm import bpe, exact_dedup, language, mixing, simhash
from wicketlake.sources.tables import read_table, written


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language cannot be told; take the language found for those without one.

    These are texts without a letter, or all texts if none has a language to learn from.
    """
    model = language.fit(docs, F.lit(True))
    found = language.identify(docs, model).where(F.col("lang_pred") != language.UNDETERMINED)
    return found.withColumn("lang", F.coalesce("lang", "lang_pred")).select(*docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts, whether its id is missing, repeated or neither."""
    digest = F.sha2(exact_dedup.squeezed("text"), 256)
    groups = exact_dedup.exact_groups(docs).groupBy("doc_id", "text_sha256", "kept").agg(F.count(F.lit(1)).alias("rows"))
    special = written(groups.where("not kept or rows > 1"), "exact-copies")
    same = docs["doc_id"].eqNullSafe(special["doc_id"]) & (digest == special["text_sha256"])
    alone = docs.join(special, same, "left_anti")
    # Rows that repeat both the id and the text of the document that stays.
    repeated = docs.join(special.where("kept"), same, "left_semi").withColumn("digest of text", digest).dropDuplicates(["digest of text"])
    return alone.union(repeated.select(*docs.columns))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies.

    A document without an id is told apart by its text and counts as the
    largest. Rows that share an id stay if one of them has to.
    """
    unnamed = F.shiftrightunsigned(F.xxhash64(docs["text"]), 2) + F.lit(1 << 62)
    name = F.coalesce(docs["doc_id"].cast("long"), unnamed)
    groups = simhash.near_groups(docs.select(name.alias("doc_id"), "text"))
    dropped = groups.groupBy("doc_id").agg(F.every(F.col("component_id") != F.col("doc_id")).alias("copy")).where("copy")
    return docs.join(dropped, name == dropped["doc_id"], "left_anti")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources reach their weights, in training order."""
    return mixing.training_order(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids and piece offsets of every document."""
    return bpe.encode(docs, bpe.read_ranks())


STAGES = [
    ("language", keep_known_languages),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("mix", mix_sources),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``, each written before the next reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), "corpus")
    return docs
