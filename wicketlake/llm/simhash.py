"""Near duplicates by SimHash fingerprints that differ in at most two bits."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat
from operator import add

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wicketlake.llm.components import components
from wicketlake.llm.shared import text_bytes
from wicketlake.sources.tables import written

MAX_BITS = 2
# Two bits can spoil two of the eight bytes, so six positional bytes always match.
LEAST_SHARED = 6
# Above this many members a posting is not paired off but joined through shared midpoints.
LONG_POSTING = 32


def fingerprint(text: bytes, words_per_shingle: int = 3) -> bytes:
    """The eight bytes of a text's fingerprint, highest bit first; zero without words."""
    words = text.lower().split()
    if not words:
        return bytes(8)
    if len(words) < words_per_shingle:
        shingles = [b" ".join(words)]
    else:
        shingles = list(map(b" ".join, zip(*(words[i:] for i in range(words_per_shingle)))))
    counts = np.zeros(64, np.int64)
    for start in range(0, len(shingles), 65536):
        digests = b"".join(map(xxhash.xxh64_digest, shingles[start : start + 65536], repeat(42)))
        bits = np.unpackbits(np.frombuffer(digests, np.uint8).reshape(-1, 8), axis=1)
        counts += bits.sum(axis=0, dtype=np.int64)
    return np.packbits(2 * counts > len(shingles)).tobytes()


def fingerprints(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words_per_shingle: int = 3) -> DataFrame:
    """doc_id and fingerprint (a long holding the 64 bits) of every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = b"".join(fingerprint(t, words_per_shingle) for t in text_bytes(batch.column(1)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.frombuffer(found, ">i8").astype(np.int64))], ["doc_id", "fingerprint"])

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("binary").alias("text"))
    return rows.mapInArrow(run, "doc_id long, fingerprint long")


def _byte(value: Column, position: int) -> Column:
    return F.shiftright(value, 8 * position).bitwiseAND(F.lit(255))


def near_links(distinct: DataFrame) -> DataFrame:
    """Links (a, b) that connect all fingerprints within two bits of each other.

    The index posts every fingerprint under its bytes at given positions. One
    byte alone would put a 256th of the corpus into each posting, so a posting
    holds four of the eight positions, taken as two of four byte pairs: any
    two fingerprints with six matching bytes meet in at least one of the six
    kinds of posting. For each pair that meets, the matching positional bytes
    are counted; pairs below six go, and the rest are verified bit by bit.

    Postings longer than ``LONG_POSTING`` come from large groups of near
    copies. Their members are linked through midpoints: two fingerprints
    differ in at most two bits exactly if both are within one bit of some
    third value, and at most 65 values are within one bit of any value.
    """
    pairs = [(0, 1), (0, 2), (0, 3), (1, 2), (1, 3), (2, 3)]
    part = [F.shiftright("fingerprint", 16 * i).bitwiseAND(F.lit(0xFFFF)) for i in range(4)]
    keys = F.array(*(F.shiftleft(part[i], 20) + part[j] + F.lit(n << 40) for n, (i, j) in enumerate(pairs)))
    postings = distinct.select("fingerprint", F.explode(keys).alias("posting"))
    lengths = postings.groupBy("posting").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    met = written(postings.join(lengths, "posting"), "simhash-postings")

    short = met.where(F.col("members") <= LONG_POSTING)
    a = short.select("posting", F.col("fingerprint").alias("a"))
    b = short.select("posting", F.col("fingerprint").alias("b"))
    matching = [(_byte(F.col("a"), i) == _byte(F.col("b"), i)).cast("int") for i in range(8)]
    shared = matching[0]
    for one in matching[1:]:
        shared = add(shared, one)
    close = (
        a.join(b, "posting")
        .where("a < b")
        .where(shared >= LEAST_SHARED)
        .where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= MAX_BITS)
        .select("a", "b")
    )
    one_bit = F.array(F.lit(0).cast("long"), *(F.lit(1 << i if i < 63 else -(1 << 63)).cast("long") for i in range(64)))
    midpoints = (
        met.where(F.col("members") > LONG_POSTING)
        .select("fingerprint")
        .distinct()
        .select("fingerprint", F.explode(one_bit).alias("bit"))
        .select("fingerprint", F.col("fingerprint").bitwiseXOR(F.col("bit")).alias("middle"))
        .groupBy("middle")
        .agg(F.sort_array(F.collect_list("fingerprint")).alias("near"))
        .where(F.size("near") > 1)
        .select(F.col("near")[0].alias("a"), F.explode(F.slice("near", 2, 65)).alias("b"))
    )
    return close.union(midpoints).distinct()


def near_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words_per_shingle: int = 3) -> DataFrame:
    """One row per document: doc_id, fingerprint (16 hex digits), component_id.

    ``component_id`` is the smallest id that can be reached over links of at
    most two bits, the document itself included. Texts without words have the
    fingerprint zero and are linked like any other; null counts as empty.
    Documents with equal fingerprints are joined first, so copies make no
    pairs. A null id takes part but is never a component's name unless all
    ids of the component are null.
    """
    prints = written(fingerprints(docs, doc_id, text, words_per_shingle), "simhash-fingerprints")
    distinct = written(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "simhash-distinct")
    labels = components(near_links(distinct.select("fingerprint")))
    named = distinct.join(labels.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint")
    )
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    lookup = named.join(smallest, "component").select("fingerprint", "component_id")
    return prints.join(lookup, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
