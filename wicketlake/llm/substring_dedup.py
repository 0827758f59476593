"""Repeated passages, found by parsing each text into copies of earlier text."""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from itertools import chain, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wicketlake.llm.shared import text_bytes
from wicketlake.operators.ids import dense_offsets
from wicketlake.sources.tables import work_root

# A passage repeats if this many consecutive words do.
WINDOW = 20
# A window is filed under the smallest hash of its runs of this many words.
ANCHOR = 8
WORDS_AT_ONCE = 1_000_000
BYTES_PER_BLOCK = 8 << 20
# Windows under one anchor from which on they are spread over the blocks.
CROWD = 100_000
# Anchors with many windows are looked for in about this much text.
SAMPLE_BYTES = 16 << 20
ODD = np.uint64(0x9E3779B97F4A7C15)
RUN = np.dtype([("doc", "<i8"), ("start", "<i4"), ("length", "<i4")])
# Windows of a text that also stand, in the same order, from ``source_start`` on in an earlier one.
COPY = np.dtype([*RUN.descr, ("source", "<i8"), ("source_start", "<i4")])


def _joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hashes of two neighbouring word runs made into those of the longer runs."""
    both = (left ^ (left >> np.uint64(29))) * ODD + right
    return both ^ (both >> np.uint64(32))


def window_hashes(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each window of 20 words, its hash and its anchor, from the words' hashes."""
    two = _joined(words[:-1], words[1:])
    four = _joined(two[:-2], two[2:])
    eight = _joined(four[:-4], four[4:])
    sixteen = _joined(eight[:-8], eight[8:])
    twenty = _joined(sixteen[:-4], four[16:])
    least = np.minimum(eight[:-1], eight[1:])
    least = np.minimum(least[:-2], least[2:])
    least = np.minimum(least[:-4], least[4:])
    return twenty, np.minimum(least[:-5], least[5:])


def earlier(doc: np.ndarray, at: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """For each window, the index of an earlier one with the same words, or its own if there is none.

    Windows must be in order of doc and ``at``. The window before with the same words serves if it
    is in the same text, so that a text of one repeated line is one copy of itself; else the first.
    """
    order = np.argsort(hashes, kind="stable")
    ranked, rank = hashes[order], np.arange(len(order))
    new = np.r_[True, ranked[1:] != ranked[:-1]][: len(order)]
    first = order[np.maximum.accumulate(np.where(new, rank, 0))]
    before = np.r_[order[:1], order[:-1]]
    near = ~new & (doc[before] == doc[order]) & (at[before] < at[order])
    source = np.where(near, before, first)
    # Rows that repeat an id stand at the same place, so neither is earlier.
    real = (doc[source] < doc[order]) | ((doc[source] == doc[order]) & (at[source] < at[order]))
    out = np.empty_like(order)
    out[order] = np.where(real, source, order)
    return out


def copies(doc: np.ndarray, at: np.ndarray, source: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """The chosen ``windows`` joined where they follow one another both in their text and in the earlier one."""
    found = np.empty(len(windows), COPY)
    found["doc"], found["start"], found["length"] = doc[windows], at[windows], 1
    found["source"], found["source_start"] = doc[source[windows]], at[source[windows]]
    return _chained(found)


def _chained(found: np.ndarray) -> np.ndarray:
    """Copies in order of doc and start, with those that continue the one before joined to it."""
    last, this = found[:-1], found[1:]
    follows = (this["doc"] == last["doc"]) & (this["start"] == last["start"] + last["length"])
    follows &= (this["source"] == last["source"]) & (this["source_start"] == last["source_start"] + last["length"])
    begins = np.flatnonzero(np.r_[True, ~follows][: len(found)])
    out = found[begins]
    if len(found):
        out["length"] = np.add.reduceat(found["length"], begins)
    return out


def factors(found: np.ndarray) -> list[tuple[int, int, int, int]]:
    """The greedy parse of one text into copies of earlier text: start, end, source, source_start in words.

    From the first word not parsed yet, the copy that reaches farthest is the
    next factor; words that no copy holds are left out. A copy counts even if it
    began before that word, so passages across the end of a factor are found,
    and a factor may be shorter than a window.
    """
    found = found[np.lexsort((found["length"], found["start"]))]
    ends = found["start"] + found["length"]
    found = _chained(found[ends > np.r_[-1, np.maximum.accumulate(ends)[:-1]][: len(found)]])
    starts, ends = found["start"].tolist(), (found["start"] + found["length"] + WINDOW - 1).tolist()
    sources, origins = found["source"].tolist(), found["source_start"].tolist()
    out, at = [], 0
    while True:
        # Copies that start later also end later.
        i = bisect_right(starts, at) - 1
        if i >= 0 and ends[i] > at:
            out.append((at, ends[i], sources[i], origins[i] + at - starts[i]))
            at = ends[i]
        elif i + 1 < len(starts):
            at = starts[i + 1]
        else:
            return out


def _in_order(runs: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Doc, place and hash of every window of the runs, in order of doc and place."""
    order = np.lexsort((runs["start"], runs["doc"]))
    begins = np.cumsum(runs["length"]) - runs["length"]
    runs, lengths = runs[order], runs["length"][order]
    offset = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    return np.repeat(runs["doc"], lengths), np.repeat(runs["start"], lengths) + offset, hashes[np.repeat(begins[order], lengths) + offset]


def _windows(counts: list[int], digests: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash, anchor, text and start of each window that lies inside one of the texts."""
    words = np.frombuffer(b"".join(digests), "<u8")
    if len(words) < WINDOW:
        return np.zeros(0, np.uint64), np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    hashes, anchors = window_hashes(words)
    ends = np.cumsum(counts)
    text = np.searchsorted(ends, np.arange(len(hashes)), side="right")
    inside = np.arange(len(hashes)) + WINDOW <= ends[text]
    text = text[inside]
    return hashes[inside], anchors[inside], text, np.flatnonzero(inside) - (ends - counts)[text]


def _packed(docs: list[int], counts: list[int], digests: list[bytes], blocks: int, crowded: np.ndarray) -> Iterator[tuple[int, bytes, bytes, bytes]]:
    """(block, runs, hashes, copies) for some texts; what is known to copy an earlier text here goes without hashes.

    A run of windows goes to the block of its anchor. Under the anchors in
    ``crowded``, each window goes to the block of its own hash instead.
    """
    by_doc = sorted(range(len(docs)), key=docs.__getitem__)
    docs, counts, digests = ([values[i] for i in by_doc] for values in (docs, counts, digests))
    hashes, anchors, text, start = _windows(counts, digests)
    if not len(hashes):
        return
    doc = np.array(docs)[text]
    source = earlier(doc, start, hashes)
    again = source != np.arange(len(source))
    new = np.r_[True, (anchors[1:] != anchors[:-1]) | (text[1:] != text[:-1])]
    begins, run = np.flatnonzero(new), np.cumsum(new) - 1
    spread = np.isin(anchors[begins], crowded)[run]
    known = np.where(spread, again, np.logical_and.reduceat(again, begins)[run])
    found = copies(doc, start, source, np.flatnonzero(known))
    place = (found["doc"].astype(np.uint64) * ODD >> np.uint64(20)) % np.uint64(blocks)
    order = np.argsort(place, kind="stable")
    found, place = found[order], place[order]

    sent = np.flatnonzero(~known)
    run, block = run[sent], (np.where(spread, hashes, anchors)[sent] >> np.uint64(20)) % np.uint64(blocks)
    cut = (run[1:] != run[:-1]) | (sent[1:] != sent[:-1] + 1) | (block[1:] != block[:-1])
    begins = np.flatnonzero(np.r_[True, cut][: len(sent)])
    runs = np.empty(len(begins), RUN)
    runs["doc"], runs["start"], runs["length"] = doc[sent[begins]], start[sent[begins]], np.diff(np.r_[begins, len(sent)])
    order = np.argsort(block[begins], kind="stable")
    runs, run_block = runs[order], block[begins][order]
    order = np.argsort(block, kind="stable")
    hashes, block = hashes[sent[order]], block[order]
    every = np.union1d(block, place)
    edges = [np.r_[np.searchsorted(of, every), len(of)] for of in (run_block, block, place)]
    for i, one in enumerate(every.tolist()):
        yield one, *(part[at[i] : at[i + 1]].tobytes() for part, at in zip((runs, hashes, found), edges))


def _word_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[int], list[int], list[bytes]]]:
    """Ids, numbers of words and word hashes of the texts that have a window, about a million words at a time."""
    ids, counts, digests, held = [], [], [], 0
    for batch in batches:
        for one, body in zip(batch.column(0).to_pylist(), text_bytes(batch.column(1))):
            words = body.split()
            if len(words) < WINDOW:
                continue
            ids.append(one)
            counts.append(len(words))
            digests.append(b"".join(map(xxhash.xxh64_digest, words, repeat(7))))
            held += len(words)
            if held >= WORDS_AT_ONCE:
                yield ids, counts, digests
                ids, counts, digests, held = [], [], [], 0
    yield ids, counts, digests


def crowded_anchors(rows: DataFrame, size: int, crowd: int) -> np.ndarray:
    """Anchors with about ``crowd`` windows or more among texts of ``size`` bytes, judged by a sample.

    The sample only settles which blocks windows meet in, never what repeats.
    """
    share = min(1.0, SAMPLE_BYTES / max(size, 1))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, counts, digests in _word_hashes(batches):
            anchors, windows = np.unique(_windows(counts, digests)[1], return_counts=True)
            yield pa.RecordBatch.from_pydict({"anchor": anchors.view(np.int64), "windows": windows})

    sample = rows.sample(share, seed=1) if share < 1 else rows
    counted = sample.mapInArrow(count, "anchor long, windows long").groupBy("anchor").agg(F.sum("windows").alias("windows"))
    found = counted.where(F.col("windows") >= max(crowd * share, min(crowd, 50))).select("anchor").toPandas()
    return found["anchor"].to_numpy(np.int64).view(np.uint64)


def repeated_windows(docs: DataFrame, doc_id: str, text: str, crowd: int = CROWD) -> DataFrame:
    """doc, start, length, source, source_start: stretches of windows that also stand in an earlier text, and where."""
    total = docs.agg(F.sum(F.octet_length(F.col(text)).cast("long"))).first()[0] or 0
    blocks = total // BYTES_PER_BLOCK + 1
    rows = docs.select(F.col(doc_id).cast("long"), F.col(text).cast("binary"))
    # One block holds everything, so there is nothing to spread.
    crowded = crowded_anchors(rows, total, crowd) if blocks > 1 else np.zeros(0, np.uint64)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in _word_hashes(batches):
            for block, runs, hashes, known in _packed(*texts, blocks, crowded):
                yield pa.RecordBatch.from_pydict({"block": pa.array([block], pa.int64()), "runs": [runs], "hashes": [hashes], "known": [known]})

    def look_up(part: pd.DataFrame) -> pd.DataFrame:
        doc, at, hashes = _in_order(np.frombuffer(b"".join(part["runs"]), RUN), np.frombuffer(b"".join(part["hashes"]), "<u8"))
        source = earlier(doc, at, hashes)
        found = copies(doc, at, source, np.flatnonzero(source != np.arange(len(source))))
        both = np.concatenate([np.frombuffer(b"".join(part["known"]), COPY), found])
        return pd.DataFrame({name: both[name] for name in COPY.names})

    packed = rows.mapInArrow(index, "block long, runs binary, hashes binary, known binary")
    return packed.groupBy("block").applyInPandas(look_up, "doc long, start int, length int, source long, source_start int")


def placed(rows: DataFrame) -> DataFrame:
    """``rows(doc_id, text)`` with ``place``, a number in the order of the documents that no other text has.

    The ids themselves serve where they are all there and all different.
    Otherwise texts are numbered by id, null last, and then by a hash.
    """
    total, different = rows.agg(F.count(F.lit(1)), F.count_distinct("doc_id")).first()
    if total == different:
        return rows.withColumn("place", F.col("doc_id"))
    work_root(rows.sparkSession)  # the numbers are checkpointed there
    name = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64("text").alias("digest"))
    names = rows.select(name.alias("name")).distinct().withColumn("n", F.lit(1))
    places = dense_offsets(names, "name", "n", int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    return rows.withColumn("name", name).join(places, "name").select("doc_id", "text", F.col("offset").alias("place"))


def without_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: doc_id, n_words, n_removed, factors, kept_text.

    A word goes if it lies in a window of 20 consecutive words that also
    starts earlier: in a document with a smaller id, or before in the same
    one. Windows are judged on the input. ``kept_text`` joins the rest by blanks.

    Each text is parsed into ``factors``, copies of earlier text: start and end
    word, and the source with the word where the copy begins in it. The source
    is an id, or the number from ``placed`` if ids are missing or repeated.

    The index of earlier text lies in blocks. Windows meet in the block of their
    anchor, a hash that equal windows share; those under an anchor that very many
    have meet in the block of their own hash. Windows are compared by 64 bits of
    hash over all their words. Null texts have no words; a null id counts as
    the largest; rows that share an id but not the text come in the order of a
    hash; rows that repeat both share the result of one.
    """
    rows = placed(docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("binary").alias("text")))
    fields = COPY.names[1:]
    found = repeated_windows(rows, "place", "text").groupBy("doc").agg(F.collect_list(F.struct(*fields)).alias("found"))
    joined = rows.join(found, F.col("place") == F.col("doc"), "left").select("doc_id", "text", "found")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for one, body, known in zip(batch.column(0), text_bytes(batch.column(1)), batch.column(2)):
                words, parsed = body.split(), []
                if known.is_valid:
                    found = np.zeros(len(known.values), COPY)
                    for name in fields:
                        found[name] = known.values.field(name).to_numpy()
                    parsed = factors(found)
                ends = [0, *chain.from_iterable(factor[:2] for factor in parsed), len(words)]
                kept = chain.from_iterable(words[a:b] for a, b in zip(ends[::2], ends[1::2]))
                out.append({
                    "doc_id": one.as_py(),
                    "n_words": len(words),
                    "n_removed": sum(end - start for start, end, *_ in parsed),
                    "factors": [dict(zip(("start", "end", "source", "source_start"), factor)) for factor in parsed],
                    "kept_text": b" ".join(kept).decode(),
                })
            yield pa.RecordBatch.from_pylist(out, schema)

    factor = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("source", pa.int64()), ("source_start", pa.int32())])
    schema = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()), ("factors", pa.list_(factor)), ("kept_text", pa.string())])
    return joined.mapInArrow(
        cut, "doc_id long, n_words long, n_removed long, factors array<struct<start int, end int, source long, source_start int>>, kept_text string"
    )


def repeat_digest(docs: DataFrame) -> DataFrame:
    """doc_id, n_words, n_removed and the SHA-256 of the kept text."""
    found = without_repeats(docs)
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
