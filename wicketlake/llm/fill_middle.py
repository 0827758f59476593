"""Fill-in-the-middle training texts: a passage is moved behind the text around it."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
# Classes of characters. A unit, which is a word with the white space before it, ends with the second
# or, for white space that no word follows, with the fourth.
INSIDE, WORD_END, SPACE, LAST_SPACE = range(4)
CHARACTERS_AT_ONCE = 1 << 20
CUTS = StructType().add("units", LongType()).add("first", LongType()).add("second", LongType())


class WaveletMatrix:
    """A sequence of small numbers, one bit array a level, that counts a number before any position."""

    def __init__(self, symbols: np.ndarray, bits: int):
        self.levels = []
        for bit in reversed(range(bits)):
            ones = (symbols >> bit & 1).astype(bool)
            packed = np.zeros(len(ones) // 64 + 1, np.uint64)
            packed.view(np.uint8)[: -(-len(ones) // 8)] = np.packbits(ones, bitorder="little")
            before = np.r_[0, np.cumsum(np.bitwise_count(packed), dtype=np.int64)[:-1]]
            self.levels.append((bit, packed, before, len(ones) - int(ones.sum())))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])

    def rank(self, symbol: int, ends: np.ndarray) -> np.ndarray:
        """How often ``symbol`` stands before each of the positions ``ends``."""
        begins = np.zeros_like(ends)
        for bit, packed, before, zeros in self.levels:
            ones = [before[at >> 6] + np.bitwise_count(packed[at >> 6] & ((np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1))) for at in (begins, ends)]
            begins, ends = (zeros + n for n in ones) if symbol >> bit & 1 else (begins - ones[0], ends - ones[1])
        return ends - begins


def character_classes(points: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The class of each code point of some texts laid end to end; ``ends`` has where each text ends."""
    space = (points == 32) | ((points >= 9) & (points <= 13))
    last = np.zeros(len(points), bool)
    last[ends[ends > np.r_[0, ends[:-1]]] - 1] = True
    stops = last | np.r_[space[1:], True][: len(points)]
    return np.where(space, np.where(last, LAST_SPACE, SPACE), np.where(stops, WORD_END, INSIDE)).astype(np.uint8)


def unit_cuts(texts: list[str], first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Units of each text, and the characters before its two cuts, drawn from two random numbers a text.

    A cut after k units stands at the first position with k unit ends before
    it. Ranks count the unit ends, and bisection finds the positions of all
    texts at once.
    """
    ends = np.cumsum([len(t) for t in texts])
    begins = np.r_[0, ends[:-1]]
    matrix = WaveletMatrix(character_classes(np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32), ends), 2)
    units_before = lambda at: matrix.rank(WORD_END, at) + matrix.rank(LAST_SPACE, at)
    base = units_before(begins)
    units = units_before(ends) - base
    cuts = []
    for wanted in np.sort([first % (units + 1), second % (units + 1)], axis=0):
        low, high = begins.copy(), ends.copy()
        while (low < high).any():
            middle = (low + high) >> 1
            enough = units_before(middle) - base >= wanted
            low, high = np.where(enough, low, np.minimum(middle + 1, high)), np.where(enough, middle, high)
        cuts.append(low - begins)
    return units, *cuts


@F.pandas_udf(CUTS)
def _cuts(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
    for texts, one, two in batches:
        group = np.cumsum(texts.str.len().to_numpy(np.int64)) // CHARACTERS_AT_ONCE
        edges = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(texts)]
        parts = [unit_cuts(texts[a:b].tolist(), one[a:b].to_numpy(), two[a:b].to_numpy()) for a, b in zip(edges, edges[1:]) if b > a]
        columns = zip(*parts) if parts else [[np.zeros(0, np.int64)]] * 3
        yield pd.DataFrame(dict(zip(CUTS.names, map(np.concatenate, columns))))


def restored(output: Column, form: Column) -> Column:
    """The text that an output was made from."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    before, after = (F.when(form == "psm", F.get(parts, F.lit(a))).otherwise(F.get(parts, F.lit(b))) for a, b in ((1, 2), (2, 1)))
    return F.when(form == "plain", output).otherwise(F.concat(before, F.get(parts, F.lit(3)), after))


def fill_in_middle(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", share: int = 50, suffix_first: int = 80, seed: int = 42) -> DataFrame:
    """One row per document: doc_id, n, form, prefix_chars, middle_chars, output.

    A text of ``n`` units is cut after two random numbers of units into prefix,
    middle and suffix. ``share`` percent of the texts are rearranged:
    ``suffix_first`` percent of those as suffix, prefix, middle ("spm"), the
    others as prefix, suffix, middle ("psm"), each part behind its marker. The
    rest stay as they are ("plain"), as do empty texts and those that hold a
    marker. Null texts count as empty.

    All draws come from the id alone, so reruns and repeated rows agree, and
    rows without an id share their draws. Other columns are ignored.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(doc_id).cast("string"), F.lit(""))), 256)
    body = F.coalesce(F.col(text).cast("string"), F.lit(""))
    rows = docs.select(F.col(doc_id).alias("doc_id"), body.alias("text"), digest.alias("digest"))
    draw = [F.conv(F.substring("digest", 8 * n + 1, 8), 16, 10).cast("long") for n in range(4)]
    whole = (F.col("text") == "") | F.col("text").rlike(f"{PREFIX}|{SUFFIX}|{MIDDLE}") | (draw[2] % 100 >= share)
    form = F.when(whole, "plain").when(draw[3] % 100 < suffix_first, "spm").otherwise("psm")
    rows = rows.select("doc_id", "text", form.alias("form"), _cuts("text", draw[0], draw[1]).alias("cut"))
    size = F.col("cut.second") - F.col("cut.first")
    prefix = F.concat(F.lit(PREFIX), F.substring("text", F.lit(1), F.col("cut.first").cast("int")))
    middle = F.concat(F.lit(MIDDLE), F.substring("text", (F.col("cut.first") + 1).cast("int"), size.cast("int")))
    suffix = F.concat(F.lit(SUFFIX), F.substring("text", (F.col("cut.second") + 1).cast("int"), F.length("text")))
    output = F.when(F.col("form") == "plain", F.col("text")).when(F.col("form") == "psm", F.concat(prefix, suffix, middle)).otherwise(F.concat(suffix, prefix, middle))
    cut = F.col("form") != "plain"
    return rows.select(
        "doc_id", F.col("cut.units").alias("n"), "form", F.when(cut, F.col("cut.first")).alias("prefix_chars"), F.when(cut, size).alias("middle_chars"), output.alias("output")
    )
