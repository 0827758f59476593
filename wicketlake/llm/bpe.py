"""Byte-level BPE encoding and decoding with a given rank file."""

from __future__ import annotations

import base64
import os
import unicodedata
from array import array
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
CACHED_PIECES = 300_000
LONGEST_CACHED = 256
CHARACTERS_AT_ONCE = 1 << 20
SPACES = [*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]

# Letters and numbers of Unicode 16.0, which the tables of Python may not have yet: first and last code points.
NEW_LETTERS = [
    (0x1C89, 0x1C8A), (0xA7CB, 0xA7CD), (0xA7DA, 0xA7DC), (0x105C0, 0x105F3), (0x10D4A, 0x10D65), (0x10D6F, 0x10D85), (0x10EC2, 0x10EC4),
    (0x11380, 0x11389), (0x1138B, 0x1138B), (0x1138E, 0x1138E), (0x11390, 0x113B5), (0x113B7, 0x113B7), (0x113D1, 0x113D1), (0x113D3, 0x113D3),
    (0x11BC0, 0x11BE0), (0x13460, 0x143FA), (0x16100, 0x1611D), (0x16D40, 0x16D6C), (0x18CFF, 0x18CFF), (0x1E5D0, 0x1E5ED), (0x1E5F0, 0x1E5F0),
]
NEW_NUMBERS = [(0x10D40, 0x10D49), (0x116D0, 0x116E3), (0x11BF0, 0x11BF9), (0x16130, 0x16139), (0x16D70, 0x16D79), (0x1CCF0, 0x1CCF9), (0x1E5F1, 0x1E5FA)]

# What a code point is: letter, number, other, white space.
LETTER, NUMBER, OTHER, SPACE = range(4)
# What the scan reads: the first three, an apostrophe that can open a contraction of one or two
# letters, a blank or other white space before text, white space before more of it, the end.
SHORT, LONG, BLANK, GAP, MORE, END = range(3, 9)
# What the scan is in: nothing, a run of one kind, a blank that joins what follows, a contraction with letters to come.
CLOSED, LETTERS, NUMBERS, OTHERS, WHITE, JOINING, ONE_LEFT, TWO_LEFT = range(8)


@lru_cache(maxsize=1)
def code_point_classes() -> np.ndarray:
    """The class of every code point."""
    kinds = {"L": LETTER, "N": NUMBER}
    table = np.fromiter((kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(0x110000)), np.uint8, 0x110000)
    for kind, ranges in ((LETTER, NEW_LETTERS), (NUMBER, NEW_NUMBERS)):
        for first, last in ranges:
            table[first : last + 1] = kind
    table[SPACES] = SPACE
    return table


@lru_cache(maxsize=1)
def transitions() -> tuple[np.ndarray, np.ndarray]:
    """For each symbol and state, the next state and whether a piece starts."""
    after = np.zeros((9, 8), np.uint8)
    starts = np.ones((9, 8), bool)
    opened = {LETTER: LETTERS, NUMBER: NUMBERS, OTHER: OTHERS, SHORT: ONE_LEFT, LONG: TWO_LEFT, BLANK: JOINING, GAP: CLOSED, MORE: WHITE, END: CLOSED}
    for symbol, state in opened.items():
        after[symbol] = state
    goes_on = [(LETTER, LETTERS, LETTERS), (LETTER, JOINING, LETTERS), (LETTER, ONE_LEFT, CLOSED), (LETTER, TWO_LEFT, ONE_LEFT)]
    goes_on += [(NUMBER, NUMBERS, NUMBERS), (NUMBER, JOINING, NUMBERS), (MORE, WHITE, WHITE)]
    goes_on += [(s, state, OTHERS) for s in (OTHER, SHORT, LONG) for state in (OTHERS, JOINING)]
    for symbol, state, next_state in goes_on:
        after[symbol, state] = next_state
        starts[symbol, state] = False
    return after, starts


def symbols(points: np.ndarray) -> np.ndarray:
    """What the scan reads for each code point; 0xFFFFFFFF marks the end of a text."""
    end = points == 0xFFFFFFFF
    kind = code_point_classes()[np.where(end, 32, points)]
    space = kind == SPACE
    next_point = np.r_[points[1:], 0xFFFFFFFF]
    out = kind.copy()
    text_follows = np.r_[~space[1:], False]
    out[space] = np.where(text_follows, np.where(points == 32, BLANK, GAP), MORE)[space]
    for at in np.flatnonzero(points == 39):
        pair = tuple(points[at + 1 : at + 3])
        if next_point[at] in (100, 109, 115, 116):  # d m s t
            out[at] = SHORT
        elif pair in ((114, 101), (118, 101), (108, 108)):  # re ve ll
            out[at] = LONG
    out[end] = END
    return out


def piece_starts(points: np.ndarray, width: int = 256) -> np.ndarray:
    """True where a piece starts, found by a scan over composed transition functions.

    The symbols are laid out in rows. All rows advance together, each for all
    eight states it may have been entered in. Composing the rows' functions
    gives each row's true state, and a second sweep marks the starts.
    """
    after, starts = transitions()
    read = symbols(points)
    rows = -(-len(read) // width)
    grid = np.full((rows, width), END, np.uint8)
    grid.ravel()[: len(read)] = read
    columns = np.ascontiguousarray(grid.T)
    reached = np.tile(np.arange(8, dtype=np.uint8), (rows, 1))
    flat = after.ravel()
    for column in columns:
        reached = flat[(column.astype(np.int16) << 3)[:, None] + reached]
    state = np.zeros(rows, np.uint8)
    for row in range(1, rows):
        state[row] = reached[row - 1, state[row - 1]]
    marked = np.empty((width, rows), bool)
    flat_starts = starts.ravel()
    for n, column in enumerate(columns):
        index = (column.astype(np.int16) << 3) + state
        marked[n] = flat_starts[index]
        state = flat[index]
    return marked.T.ravel()[: len(read)]


def merged(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The ids of one piece: its lowest-ranked neighbours are merged until none has a rank."""
    whole = ranks.get(piece)
    if whole is not None:
        return [whole]
    # A part is known by where it starts; ``ends`` is 0 where a merge has swallowed it.
    size = len(piece)
    ends, before = list(range(1, size + 1)), list(range(-1, size - 1))
    waiting = [(ranks[piece[i : i + 2]], i, i + 2) for i in range(size - 1) if piece[i : i + 2] in ranks]
    heapify(waiting)
    while waiting:
        _, start, end = heappop(waiting)
        middle = ends[start]
        if not middle or middle == size or ends[middle] != end:
            continue
        ends[start], ends[middle] = end, 0
        if end < size:
            before[end] = start
        for left in (before[start], start):
            right = ends[left] if left >= 0 else size
            if right < size and (rank := ranks.get(piece[left : ends[right]])) is not None:
                heappush(waiting, (rank, left, ends[right]))
    return [ranks[piece[start:end]] for start, end in enumerate(ends) if end]


class Pieces(dict):
    """Ids by piece; starts anew when it is full, so memory stays bounded."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.ranks = ranks

    def __missing__(self, piece: str) -> array:
        if len(self) >= CACHED_PIECES:
            self.clear()
        found = array("i", merged(piece.encode(), self.ranks))
        if len(piece) <= LONGEST_CACHED:
            self[piece] = found
        return found


def encode_texts(texts: list[str], pieces: Pieces) -> Iterator[tuple[array, np.ndarray]]:
    """Each text's token ids and its piece offsets in code points, its length at the end."""
    points = np.frombuffer("".join(t + "\0" for t in texts).encode("utf-32-le"), np.uint32).copy()
    ends = np.cumsum([len(t) + 1 for t in texts]) - 1
    points[ends] = 0xFFFFFFFF
    starts = np.flatnonzero(piece_starts(points))
    cuts = np.searchsorted(starts, ends)
    first = begin = 0
    for text, end, cut in zip(texts, ends, cuts):
        offsets = starts[first : cut + 1] - begin
        at = offsets.tolist()
        yield array("i", chain.from_iterable(map(pieces.__getitem__, [text[a:b] for a, b in zip(at, at[1:])]))), offsets
        first, begin = cut + 1, end + 1


def read_ranks(folder: str | None = None, name: str = RANK_FILE) -> dict[bytes, int]:
    """Ranks by token from a rank file; the folder defaults to TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def encode(docs: DataFrame, ranks: dict[bytes, int], doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """doc_id, ids and offsets (where the pieces start, in code points) of every row.

    Null and empty texts have no ids. Special tokens in a text are ordinary
    text. Each row stands alone, so null ids and repeated rows need no care.
    """
    sent = docs.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = Pieces(sent.value)
        for batch in batches:
            lengths = pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy(zero_copy_only=False)
            group = np.cumsum(lengths, dtype=np.int64) // CHARACTERS_AT_ONCE
            cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), batch.num_rows]
            for a, b in zip(cuts, cuts[1:]):
                part = batch.slice(a, b - a)
                found = list(encode_texts([t or "" for t in part.column(1).to_pylist()], pieces)) if b > a else []
                if found:
                    yield pa.RecordBatch.from_arrays([part.column(0), _lists([x for x, _ in found]), _lists([o for _, o in found])], ["doc_id", "ids", "offsets"])

    return docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text")).mapInArrow(
        run, f"doc_id {docs.schema[doc_id].dataType.simpleString()}, ids array<int>, offsets array<int>"
    )


def _lists(values: list) -> pa.ListArray:
    ends = np.r_[0, np.cumsum([len(v) for v in values])].astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.asarray(v, np.int32) for v in values])))


def decode(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """The rows of ``encoded`` with ``decoded``, the bytes of their ids."""
    sent = encoded.sparkSession.sparkContext.broadcast([t for t, _ in sorted(ranks.items(), key=lambda x: x[1])])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = sent.value
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                ids = part.column("ids")
                texts = [b"".join(map(tokens.__getitem__, one.values.to_numpy().tolist())) for one in ids]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.binary())], [*part.schema.names, "decoded"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema)
    return encoded.mapInArrow(run, f"{fields}, decoded binary")


def round_trip(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """doc_id, n_tokens, ids_sha256 and decoded_sha256 of every document, encoded and decoded again."""
    ranks = read_ranks(folder)
    back = decode(encode(docs, ranks).drop("offsets"), ranks)
    return back.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
