"""Exact duplicates through an extendible-hash index kept as shared files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wicketlake.sources.tables import new_run_folder, written

MAX_DEPTH = 12
LARGEST = 2**63 - 1


def squeezed(text: str) -> Column:
    """The text without its white space; null counts as empty."""
    return F.regexp_replace(F.coalesce(F.col(text), F.lit("")), r"[\x20\x09-\x0D]+", "")


def keyed(text: str) -> list[Column]:
    """The squeezed text as ``body``, its 64-bit ``key``, and ``cell``, the first bits of the key."""
    key = F.xxhash64(squeezed(text))
    return [squeezed(text).alias("body"), key.alias("key"), F.shiftrightunsigned(key, 64 - MAX_DEPTH).cast("int").alias("cell")]


def directory(docs: DataFrame, text: str = "text", capacity: int = 1_000_000) -> DataFrame:
    """The index directory over the keys of ``docs``: for each of 4,096 hash cells, its bucket.

    The directory starts with one bucket and doubles. A bucket is split by one
    more hash bit while it holds over ``capacity`` keys, at most
    ``MAX_DEPTH`` times. It has 4,096 rows whatever the size of the index.
    """
    # Empty cells get a bucket as well, so that any text can be looked up.
    empty = docs.sparkSession.range(1 << MAX_DEPTH).select(F.col("id").cast("int").alias("cell"), F.lit(0).alias("n"))
    held = docs.select(*keyed(text)[1:]).distinct().select("cell", F.lit(1).alias("n"))
    cells = held.union(empty).groupBy("cell").agg(F.sum("n").alias("n"))
    levels = cells.select("cell", "n", F.explode(F.sequence(F.lit(0), F.lit(MAX_DEPTH))).alias("depth"))
    prefix = F.expr(f"cell - cell % shiftleft(1, {MAX_DEPTH} - depth)")
    levels = levels.withColumn("bucket", prefix)
    held = levels.groupBy("depth", "bucket").agg(F.sum("n").alias("held"))
    fits = levels.join(F.broadcast(held), ["depth", "bucket"]).where((F.col("held") <= capacity) | (F.col("depth") == MAX_DEPTH))
    return written(fits.groupBy("cell").agg(F.min_by("bucket", "depth").alias("bucket")), "exact-directory")


def build_index(docs: DataFrame, places: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Index the distinct texts of ``docs``: bucket, key, text_sha256, keep_id, group_size.

    Each row goes to the bucket that the directory ``places`` names for its
    key, and texts are matched inside the bucket. Entries chain under a 64-bit
    key; grouping by key and text compares the bytes of chained texts, so
    colliding keys stay apart. Copies are combined before the shuffle, so a
    text that a third of all rows share sends one row per task. The files are
    laid out by key range, one folder per bucket.
    """
    # One number orders the rows to keep: more code points first, then the smaller id.
    points = F.length(F.coalesce(F.col(text), F.lit(""))).cast("decimal(12,0)")
    id_order = F.lit(LARGEST).cast("decimal(20,0)") - F.coalesce(F.col(doc_id), F.lit(LARGEST)).cast("decimal(20,0)")
    span = F.lit("18446744073709551616").cast("decimal(20,0)")
    rank = (points * span + id_order).cast("decimal(38,0)")
    chains = (
        docs.select(*keyed(text), rank.alias("rank"))
        .join(F.broadcast(places), "cell")
        .groupBy("bucket", "key", "body")
        .agg(F.max("rank").alias("rank"), F.count(F.lit(1)).alias("group_size"))
    )
    keep_id = F.lit(LARGEST).cast("decimal(20,0)") - F.col("rank") % span
    entries = written(
        chains.select("bucket", "key", F.sha2("body", 256).alias("text_sha256"), F.nullif(keep_id.cast("long"), F.lit(LARGEST)).alias("keep_id"), "group_size"),
        "exact-entries",
    )
    path = new_run_folder(docs.sparkSession, "exact-index")
    entries.repartitionByRange("key").write.partitionBy("bucket").parquet(path)
    return docs.sparkSession.read.schema(entries.schema).parquet(path)


def exact_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256.

    Of texts that are equal without their white space, the row with the most
    code points stays, then the smallest id. Null texts count as empty and an
    empty text is a text like any other. A null id counts as the largest id.
    Rows that repeat both id and text share one decision. Other columns are
    ignored.

    A document finds its entry in the bucket that the directory names.
    """
    places = directory(docs, text)
    index = build_index(docs, places, doc_id, text)
    rows = docs.select(F.col(doc_id).alias("doc_id"), *keyed(text)).select("doc_id", "cell", "key", F.sha2("body", 256).alias("text_sha256"))
    return rows.join(F.broadcast(places), "cell").join(index, ["bucket", "key", "text_sha256"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )
