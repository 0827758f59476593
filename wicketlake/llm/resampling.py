"""Importance resampling of documents towards the word distribution of a target."""

from __future__ import annotations

import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wicketlake.llm.shared import text_bytes
from wicketlake.sources.tables import written

BUCKETS = 10_000
# Ends a text among those joined. No text holds it, as they are in lower case by then.
SEPARATOR = b"A"
# ASCII digits and letters and every byte of a character beyond ASCII; or the end of a text.
WORDS = re.compile(rb"[0-9a-z\x80-\xff]+|A")
GAP = re.compile(rb"[^0-9a-z\x80-\xff]|$")
BYTES_AT_ONCE = 1 << 20
CACHED_WORDS = 200_000
NO_WORD = 0


class Hashes(dict):
    """For each word its crc32, and above those bits that of the word and a blank; starts anew when it is full."""

    def __init__(self):
        super().__init__({SEPARATOR: NO_WORD})

    def __missing__(self, word: bytes) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
            self[SEPARATOR] = NO_WORD
        alone = crc32(word)
        self[word] = found = alone | crc32(b" ", alone) << 32
        return found


def _batches(column: pa.Array) -> Iterator[list[bytes]]:
    held, size = [], 0
    for body in text_bytes(column):
        held.append(body)
        size += len(body)
        if size >= BYTES_AT_ONCE:
            yield held
            held, size = [], 0
    if held:
        yield held


def features(texts: list[bytes], hashes: Hashes) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Text number and bucket of each word and word pair, and the text number of each word, in parts.

    The texts are joined with separators, and one pass of the pattern finds the
    words of all of them. The places of the separators among the words tell
    each word's text, and pairs that a separator parts are masked out. A very
    long text is read in parts that end between words.
    """
    joined = b"".join(t.lower() + SEPARATOR for t in texts)
    at = done = 0
    before = NO_WORD
    while at < len(joined):
        end = GAP.search(joined, min(at + BYTES_AT_ONCE, len(joined) - 1)).end()
        words = WORDS.findall(joined, at, end)
        found = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
        blank = np.r_[np.uint64(before), found[:-1]] >> np.uint64(32)
        pairs = np.fromiter(map(crc32, words, blank.tolist()), np.uint32, len(words))
        ends = np.flatnonzero(found == NO_WORD)
        owner = np.searchsorted(ends, np.arange(len(words))) + done
        real = found != NO_WORD
        inside = real & np.r_[before != NO_WORD, real[:-1]]
        yield np.r_[owner[real], owner[inside]], np.r_[found[real].astype(np.uint32), pairs[inside]] % BUCKETS, owner[real]
        at, done, before = end, done + len(ends), found[-1] if len(found) else before


def bucket_counts(texts: DataFrame, text: str = "text") -> np.ndarray:
    """How many features of all ``texts`` fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, hashes = np.zeros(BUCKETS, np.int64), Hashes()
        for batch in batches:
            for bodies in _batches(batch.column(0)):
                for _, bucket, _ in features(bodies, hashes):
                    total += np.bincount(bucket, minlength=BUCKETS)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"bucket": seen, "n": total[seen]})

    counted = texts.select(F.col(text).cast("binary")).mapInArrow(count, "bucket long, n long")
    out = np.zeros(BUCKETS, np.int64)
    for bucket, n in counted.groupBy("bucket").agg(F.sum("n")).collect():  # at most one row per bucket
        out[bucket] = n
    return out


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """By how much a feature of each bucket speaks for the target: 1000 times the log of its shares' ratio, rounded down."""
    ratio = (target + 1.0) * (source.sum() + BUCKETS) / ((source + 1.0) * (target.sum() + BUCKETS))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def weigh(docs: DataFrame, gains: np.ndarray, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """doc_id, n_words, n_features and weight, the mean gain of its features, of every row."""
    sent = docs.sparkSession.sparkContext.broadcast(gains)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = Hashes()
        for batch in batches:
            sums = []
            for bodies in _batches(batch.column(1)):
                total = np.zeros((3, len(bodies)))
                for owner, bucket, words in features(bodies, hashes):
                    total += [np.bincount(words, minlength=len(bodies)), np.bincount(owner, minlength=len(bodies)), np.bincount(owner, sent.value[bucket], len(bodies))]
                sums.append(total.astype(np.int64))
            n_words, n, gain = np.concatenate(sums, axis=1) if sums else np.zeros((3, 0), np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n_words), pa.array(n), pa.array(gain // np.maximum(n, 1))], ["doc_id", "n_words", "n_features", "weight"])

    kind = docs.schema[doc_id].dataType.simpleString()
    return docs.select(F.col(doc_id), F.col(text).cast("binary")).mapInArrow(run, f"doc_id {kind}, n_words long, n_features long, weight long")


def resample(
    docs: DataFrame, target: DataFrame, doc_id: str = "doc_id", text: str = "text", target_text: str = "text", percent: int = 25, least_words: int = 20, seed: int = 7
) -> DataFrame:
    """One row per document: doc_id, n_features, weight, score, rank.

    Words and pairs of neighbouring words are hashed into buckets. A
    document's weight is the mean, over its features, of the log ratio between
    the bucket's shares in ``target`` and in ``docs``. A random term drawn from the
    id is added, so taking the highest scores draws ``percent`` percent of the
    documents of ``least_words`` words or more without replacement, in
    proportion to their weights. ``rank`` numbers the drawn ones from 1; ties go to the smaller id.

    Scores are whole numbers, of which there are some ten thousand. A first
    count per score gives the ranks at which each begins, and rows are put in
    order only within a score, so no task sorts all of them.

    Null texts have no words; a null id comes last among ties and repeated
    rows are drawn each for itself, with one random term. Without documents
    there are no rows; without target texts only their frequencies count.
    """
    gains = bucket_gains(bucket_counts(docs, text), bucket_counts(target, target_text))
    draw = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256), 1, 8), 16, 10)
    noise = F.floor(-1000 * F.log(-F.log((draw.cast("double") + 0.5) / 4294967296)))
    rows = written(weigh(docs, gains, doc_id, text).withColumn("score", F.col("weight") + noise), "resampling-scores")
    able = F.col("n_words") >= least_words
    by_score = Window.orderBy(F.desc("score"))
    scores = rows.where(able).groupBy("score").agg(F.count(F.lit(1)).alias("n"))
    everything = by_score.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    begins = scores.select(
        F.col("score").alias("of"),
        (F.sum("n").over(by_score) - F.col("n")).alias("ahead"),
        F.floor(F.sum("n").over(everything) * percent / 100).alias("drawn"),
    ).where("ahead < drawn")
    inside = Window.partitionBy("score", able).orderBy(F.col("doc_id").asc_nulls_last())
    placed = rows.withColumn("place", F.row_number().over(inside)).join(begins, able & (F.col("score") == F.col("of")), "left")
    rank = F.col("ahead") + F.col("place")
    return placed.select("doc_id", "n_features", "weight", "score", F.when(rank <= F.col("drawn"), rank).alias("rank"))
