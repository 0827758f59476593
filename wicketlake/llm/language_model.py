"""A hierarchical Pitman-Yor language model: words in the context of the word before, backed by their spelling."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wicketlake.llm.shared import text_bytes
from wicketlake.sources.tables import written

# The end of a text counts as a word without letters.
END = b""
STOP = b"\n"
# Bytes before a byte that its spelling restaurant knows.
ORDER = 2
# Pairs of the commonest words are counted in one table, all other pairs in blocks.
COMMON_WORDS = 2047
# Bytes of a word's hash that tell apart the words after one word; the others deal them out.
TAIL_BYTES = 6
DISCOUNT, STRENGTH = 0.5, 1.0
SWEEPS, BURN_IN = 6, 2
BYTES_PER_BLOCK = 8 << 20
# Bytes of text that are split together where texts are not in blocks, and of the rows handed on together.
BYTES_AT_ONCE, BYTES_PER_BATCH = 6 << 20, 2 << 20


def spelling_events(words: list[bytes]) -> tuple[np.ndarray, list[np.ndarray]]:
    """The word of each byte, ends included, and per order from 0 to ``ORDER`` its cell: context * 256 + byte.

    Contexts are the preceding bytes within the word; each has a restaurant of its own.
    """
    lengths = np.array([len(w) + 1 for w in words])
    flat = np.frombuffer(STOP.join(words) + STOP, np.uint8).astype(np.int64)
    owner = np.repeat(np.arange(len(words)), lengths)
    at = np.arange(len(flat)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    context, cells = np.zeros(len(flat), np.int64), [flat]
    for order in range(1, ORDER + 1):
        before = np.where(at >= order, np.r_[np.zeros(order, np.int64), flat[:-order]][: len(flat)], 0)
        context = context | (before << (8 * (order - 1)))
        cells.append(context * 256 + flat)
    return owner, cells


def seated(customers: np.ndarray, pull: np.ndarray, random: np.random.Generator) -> np.ndarray:
    """Tables that ``customers`` of one dish take, seated one after another.

    ``pull`` is that of a new table: strength and discounts of the restaurant
    times the parent's probability of the dish. The first always opens a
    table. Later ones are seated singly up to the 64th, and then in groups of
    an eighth of those seated, with the chance held within a group.
    """
    tables = np.minimum(customers, 1).astype(np.float64)
    waiting, done = np.flatnonzero(customers > 1), 1
    while len(waiting):
        size = 1 if done < 64 else done // 8
        own, held = pull[waiting], tables[waiting]
        new = own / (done + (size - 1) / 2 - DISCOUNT * held + own)
        tables[waiting] = held + random.binomial(np.minimum(customers[waiting] - done, size).astype(np.int64), new)
        done += size
        waiting = waiting[customers[waiting] > done]
    return tables


@dataclass
class Spelling:
    """Sampled seatings of the spelling restaurants: per order the cells and, per sample, their predictive parts."""

    cells: list[np.ndarray]
    direct: list[np.ndarray]
    slots: list[np.ndarray]
    back: list[np.ndarray]

    def log10(self, words: list[bytes]) -> np.ndarray:
        """log10 probability of each word's spelling, its end included, averaged over the samples."""
        owner, cells = spelling_events(words)
        p = np.full((self.direct[0].shape[0], len(owner)), 1 / 256)
        for order, cell in enumerate(cells):
            p = self._deeper(order, cell, p)
        return np.bincount(owner, np.log10(p.mean(axis=0)), len(words))

    def _deeper(self, order: int, cell: np.ndarray, parent: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.cells[order], cell), len(self.cells[order]) - 1)
        known = self.cells[order][at] == cell
        slot = np.minimum(np.searchsorted(self.slots[order], cell >> 8), len(self.slots[order]) - 1)
        open_ = self.slots[order][slot] == cell >> 8
        return np.where(known, self.direct[order][:, at], 0) + np.where(open_, self.back[order][:, slot], 1) * parent


def sample_spelling(table: pd.DataFrame, seed: int = 1) -> Spelling:
    """Gibbs sweeps over the seating of all spelling restaurants.

    ``table`` has a row for each cell of the longest contexts: its customers
    ``n`` and its cell at every order, ``c0`` to ``c4``. Each sweep seats every
    restaurant anew given its parent's current probabilities; each table sends
    one customer to the parent.
    """
    random = np.random.default_rng(seed)
    cells, links = [None] * (ORDER + 1), [None] * (ORDER + 1)
    level = table.sort_values(f"c{ORDER}")
    customers_at_top = level["n"].to_numpy(np.float64)
    cells[ORDER] = level[f"c{ORDER}"].to_numpy()
    for order in range(ORDER, 0, -1):
        cells[order - 1], first, links[order] = np.unique(level[f"c{order - 1}"], return_index=True, return_inverse=True)
        level = level.iloc[first]
    slots = [np.unique(c >> 8, return_inverse=True) for c in cells]
    chance = [np.full(len(c), 1 / 256) for c in cells]
    tables = [np.ones(len(c)) for c in cells]
    direct, back = [[] for _ in cells], [[] for _ in cells]
    for sweep in range(SWEEPS):
        customers, held = customers_at_top, [None] * len(cells)
        for order in range(ORDER, -1, -1):
            names, slot = slots[order]
            pull = STRENGTH + DISCOUNT * np.bincount(slot, tables[order], len(names))
            tables[order] = seated(customers, pull[slot] * chance[order], random)
            held[order] = customers
            if order:
                customers = np.bincount(links[order], tables[order], len(cells[order - 1]))
        p = np.full(len(cells[0]), 1 / 256)
        for order, (names, slot) in enumerate(slots):
            p = p[links[order]] if order else p
            chance[order] = p
            total = np.bincount(slot, held[order], len(names)) + STRENGTH
            own = np.maximum(held[order] - DISCOUNT * tables[order], 0) / total[slot]
            rest = (STRENGTH + DISCOUNT * np.bincount(slot, tables[order], len(names))) / total
            p = own + rest[slot] * p
            if sweep >= BURN_IN:
                direct[order].append(own)
                back[order].append(rest)
    return Spelling(cells, [np.array(x) for x in direct], [n for n, _ in slots], [np.array(x) for x in back])


@dataclass
class Following:
    """Which words follow which: the class of each common word, and what the word before adds to a word's log10 probability.

    ``gain`` has a row per class of the word before and a column per class of
    the word. Words that are not common share the last class. ``lead`` is what the
    pairs outside the table share after each class: the probability of the last
    class after a common word, and all of it after another.
    """

    classes: dict[bytes, int]
    gain: np.ndarray
    lead: np.ndarray

    def classify(self, words: pa.Array) -> np.ndarray:
        return _classified(words, self.classes)


def sample_following(counts: np.ndarray, base: np.ndarray, seed: int = 3) -> np.ndarray:
    """log10 of how much likelier each class is after each class than by itself.

    ``counts[u, v]`` customers asked for v in the restaurant of u. All these
    restaurants share a parent, whose customers are their tables, and which
    itself draws on ``base``, the probabilities of the classes in the word restaurant.
    Each Gibbs sweep seats every dish given the parent's current
    probabilities, and the predictive probabilities of the sweeps after
    the burn-in are averaged. Only pairs with customers are held while sampling.
    """
    random, size = np.random.default_rng(seed), len(base)
    first, second = (x.astype(np.int32) for x in np.nonzero(counts))
    customers, guests = counts[first, second], counts.sum(axis=1)
    shared, tables, own = base.copy(), np.ones(len(first)), np.zeros(len(first))
    parent_tables = np.minimum(np.bincount(second, minlength=size), 1).astype(np.float64)
    backs, parents = [], []
    for sweep in range(SWEEPS):
        pull = STRENGTH + DISCOUNT * np.bincount(first, tables, size)
        tables = seated(customers, pull[first] * shared[second], random)
        sent = np.bincount(second, tables, size)
        parent_tables = seated(sent, (STRENGTH + DISCOUNT * parent_tables.sum()) * base, random)
        shared = (np.maximum(sent - DISCOUNT * parent_tables, 0) + (STRENGTH + DISCOUNT * parent_tables.sum()) * base) / (STRENGTH + sent.sum())
        if sweep >= BURN_IN:
            own += customers - DISCOUNT * tables
            backs.append(STRENGTH + DISCOUNT * np.bincount(first, tables, size))
            parents.append(shared)
    backs, parents, gain = np.array(backs), np.array(parents), np.empty((size, size), np.float32)
    ends = np.searchsorted(first, np.arange(size + 1))
    for u in range(size):
        total, pairs = backs[:, u] @ parents, slice(ends[u], ends[u + 1])
        total[second[pairs]] += own[pairs]
        gain[u] = np.log10(total / (STRENGTH + guests[u]) / (SWEEPS - BURN_IN) / base)
    return gain


def _classified(words: pa.Array, classes: dict[bytes, int]) -> np.ndarray:
    """The class of each word; those without one share the class after the last."""
    return pc.fill_null(pc.index_in(words, pa.array(classes, pa.binary())), len(classes)).to_numpy().astype(np.int64)


def free_memory() -> None:
    """Return what is no longer used to the system; a worker would hold on to it through later tasks."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def split_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """All words of ``texts``, an end after each text, as places among the different words; where texts start; the different words.

    A-Z become lower case. Null texts have the end alone.
    """
    # With a blank at its end and none at its start, a text splits into its words and an empty one.
    closed = pc.binary_join_element_wise(pc.ascii_lower(texts.view(pa.string())), "", " ", null_handling="replace")
    parts = pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(closed))
    coded, starts = parts.flatten().dictionary_encode(), parts.offsets.to_numpy()[:-1].copy()
    del closed, parts
    free_memory()
    return coded.indices.to_numpy(), starts, coded.dictionary.view(pa.binary())


def portions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in slices of some ``BYTES_AT_ONCE`` of the column ``text``."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy()
        cuts = np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // BYTES_AT_ONCE, prepend=-1, append=-1))
        for low, high in zip(cuts[:-1], cuts[1:]):
            yield batch.slice(low, high - low)


def small_batches(rows: pa.Table) -> list[pa.RecordBatch]:
    """``rows`` in batches of some ``BYTES_PER_BATCH``: whoever reads a batch needs a buffer of its size."""
    return rows.to_batches(max_chunksize=max(1, len(rows) * BYTES_PER_BATCH // max(rows.nbytes, 1)))


def follow_counts(learn: DataFrame, classes: dict[bytes, int], size: int) -> np.ndarray:
    """How often a word of each class follows one of each class in the column ``text``; texts begin after an end."""
    slices = min(32, size)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size * size, np.int64)
        for rows in portions(batches):
            at, _, words = split_texts(rows.column("text"))
            kind = _classified(words, classes)[at]
            total += np.bincount(np.r_[classes[END], kind[:-1]] * size + kind, minlength=len(total))
        if total.any():
            packed = [_packed(part) for part in np.array_split(total, slices)]
            yield from small_batches(pa.table({"part": range(slices), "counts": pa.array(packed, pa.binary())}))

    def add_up(key: tuple, rows: pa.Table) -> pa.Table:
        counts = sum(_unpacked(one.as_py()) for one in rows.column("counts"))
        return pa.table({"part": [key[0].as_py()], "counts": pa.array([_packed(counts)], pa.binary())})

    fields = "part long, counts binary"
    # One number for each pair of classes, whatever the size of the corpus.
    parts = learn.select("text").mapInArrow(count, fields).groupBy("part").applyInArrow(add_up, fields).toArrow().sort_by("part")
    flat = [_unpacked(one.as_py()) for one in parts.column("counts")] or [np.zeros(size * size, np.uint64)]
    return np.concatenate(flat).astype(np.int64).reshape(size, size)


def _packed(numbers: np.ndarray, width: int = 8) -> bytes:
    """The lowest ``width`` bytes of whole numbers, first bytes first: zeros come together and take no space when compressed."""
    return np.ascontiguousarray(numbers, np.uint64).view(np.uint8).reshape(-1, 8).T[:width].tobytes()


def _unpacked(body: bytes, width: int = 8) -> np.ndarray:
    numbers = np.zeros((len(body) // width, 8), np.uint8)
    numbers[:, :width] = np.frombuffer(body, np.uint8).reshape(width, -1).T
    return numbers.view(np.uint64).ravel()


class PairedWords:
    """The words of some texts and their different pairs, leaving out pairs of two common words.

    ``at`` has the word of each token and ``before`` that of the one before it, as places in
    ``words``; ``outside`` marks the tokens with a pair, and ``pair`` is their place among the pairs.
    Pairs come by ``part``, which counts them, and then by their words' hashes, so that
    two passes over the same texts agree. A common word has pairs in several parts, and one
    without a second word in each of them, which asks for the part's totals.
    """

    def __init__(self, texts: pa.Array, following: Following, parts: int):
        at, self.starts, words = split_texts(texts)
        hashes = pd.util.hash_array(words.to_numpy(zero_copy_only=False), categorize=False)
        order = np.argsort(hashes)
        place = np.empty(len(order), np.int32)
        place[order] = np.arange(len(order))
        self.words, self.hashes = words.take(pa.array(order)), np.r_[hashes[order], np.uint64(0)]
        self.kind = following.classify(self.words).astype(np.int32)
        self.at = place[at]
        # Every text begins after an end, and the last word is one.
        self.before = np.r_[self.at[-1:], self.at[:-1]]

        rare, size, slots = len(following.gain) - 1, len(self.hashes), parts // 16 + 1
        self.outside = (self.kind[self.before] == rare) | (self.kind[self.at] == rare)
        common = self.kind < rare
        home = (self.hashes % np.uint64(parts)).astype(np.int64)
        slot = ((self.hashes >> np.uint64(8 * TAIL_BYTES)) % np.uint64(slots)).astype(np.int64)
        u, v = self.before[self.outside], self.at[self.outside]
        part = (home[u] + np.where(common[u], slot[v], 0)) % parts
        asking = np.flatnonzero(common)
        every = (home[asking][:, None] + np.arange(slots)) % parts
        codes = np.r_[(part * size + u) * size + v, ((every * size + asking[:, None]) * size + size - 1).ravel()]
        codes, pair = np.unique(codes, return_inverse=True)
        self.pair = pair[: len(u)].astype(np.int32)
        heads, self.second = np.divmod(codes, size)
        # Where the pairs of each first word begin in a part.
        self.groups = np.flatnonzero(np.diff(heads, prepend=-1))
        self.part, self.first = np.divmod(heads[self.groups], size)
        del codes, pair, heads, part, u, v
        free_memory()


def ask_pairs(texts: pa.Table, following: Following, parts: int) -> pa.Table:
    """A row for each part that counts pairs of ``texts(block, doc_id, learn, text)``.

    It has the hashes of the first words, the number of pairs of each, and for each pair
    the end of the second word's hash and how often it is learned.
    """
    found = PairedWords(texts.column("text").combine_chunks(), following, parts)
    learn = np.repeat(texts.column("learn").to_numpy(), np.diff(found.starts, append=len(found.at)))
    counts = np.bincount(found.pair, learn[found.outside], len(found.second))
    tails, firsts = found.hashes[found.second], found.hashes[found.first]
    ends, rows = np.r_[found.groups, len(found.second)], []
    bounds = np.flatnonzero(np.diff(found.part, prepend=-1, append=-1))
    for low, high in zip(bounds[:-1], bounds[1:]):
        own = slice(ends[low], ends[high])
        sizes = np.diff(ends[low : high + 1])
        rows.append((int(found.part[low]), _packed(firsts[low:high]), _packed(sizes), _packed(tails[own], TAIL_BYTES), _packed(counts[own])))
    columns = list(zip(*rows)) or [()] * 5
    block = texts.column("block")[0].as_py()
    kinds = [pa.int32(), *[pa.binary()] * 4]
    asked = pa.table([pa.array([block] * len(rows), pa.int32()), *map(pa.array, columns, kinds)], ["block", "part", "firsts", "sizes", "tails", "counts"])
    del found, learn, counts, tails, rows, columns
    free_memory()
    return pa.Table.from_batches(small_batches(asked), asked.schema)


def answer_pairs(asked: pa.Table) -> pa.Table:
    """For each row of :func:`ask_pairs` in a part: its pairs' ``counts`` over all blocks, and per first word the sum of these and how many pairs there are."""
    firsts = [_unpacked(x.as_py()) for x in asked.column("firsts")]
    sizes = [_unpacked(x.as_py()).astype(np.int64) for x in asked.column("sizes")]
    names, owner = np.unique(np.concatenate(firsts), return_inverse=True)
    owners = np.repeat(owner, np.concatenate(sizes))
    keys = np.concatenate([_unpacked(x.as_py(), TAIL_BYTES) for x in asked.column("tails")])
    keys += names[owners] * np.uint64(0x9E3779B97F4A7C15)
    pair = np.unique(keys, return_inverse=True)[1]
    counts = np.bincount(pair, np.concatenate([_unpacked(x.as_py()) for x in asked.column("counts")]))
    first = np.empty(len(counts), np.int64)
    first[pair] = owners
    totals, kinds = np.bincount(first, counts, len(names)), np.bincount(first, counts > 0, len(names))
    columns = [counts[pair], totals[owner], kinds[owner]]
    lengths = [[int(s.sum()) for s in sizes], [len(f) for f in firsts], [len(f) for f in firsts]]
    packed = [[_packed(x) for x in np.split(column, np.cumsum(length)[:-1])] for column, length in zip(columns, lengths)]
    answers = pa.table([asked.column("block"), asked.column("part"), *(pa.array(x, pa.binary()) for x in packed)], ["block", "part", "counts", "totals", "kinds"])
    return pa.Table.from_batches(small_batches(answers), answers.schema)


def deal_prices(words: DataFrame) -> DataFrame:
    """The words, counts and log10 probabilities of :class:`Model` for each block that has the word, many to a row."""

    def deal(held: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(held).combine_chunks()
        blocks = pc.list_flatten(table.column("blocks")).to_numpy()
        order = np.argsort(blocks, kind="stable")
        rows = pc.list_parent_indices(table.column("blocks")).to_numpy()[order]
        c, model = table.column("c").to_numpy()[rows], table.column("model").to_numpy().astype(np.float32)[rows]
        names, out = table.column("word").to_pylist(), []
        cuts = np.flatnonzero(np.diff(blocks[order], prepend=-1, append=-1))
        for low, high in zip(cuts[:-1], cuts[1:]):
            out.append((int(blocks[order[low]]), STOP.join([names[i] for i in rows[low:high]]), _packed(c[low:high]), model[low:high].tobytes()))
        columns = list(zip(*out)) or [()] * 4
        yield from small_batches(pa.table([pa.array(x, t) for x, t in zip(columns, [pa.int32(), *[pa.binary()] * 3])], ["block", "words", "c", "model"]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += len(batch.column(2).flatten())
            if size > 400_000:
                yield from deal(held)
                held, size = [], 0
        if held:
            yield from deal(held)

    return words.select("word", "c", "blocks", "model").mapInArrow(run, "block int, words binary, c binary, model binary")


def pair_log10(found: PairedWords, answers: pa.Table, parent: np.ndarray, following: Following) -> np.ndarray:
    """Turn ``parent``, a log10 probability of each token, into that of the token after the one before it.

    Each word has a restaurant for the words after it, in which every dish keeps one table.
    """
    answers = answers.sort_by("part")
    counts, totals, kinds = (np.concatenate([_unpacked(x.as_py()) for x in answers.column(name)] or [np.zeros(0)]).astype(np.float64) for name in ("counts", "totals", "kinds"))
    totals, kinds = (np.bincount(found.first, x, len(found.words)) for x in (totals, kinds))
    first, c = found.before[found.outside], counts[found.pair]
    whole = totals[first] + STRENGTH
    back = np.log10((STRENGTH + DISCOUNT * kinds[first]) / whole) + parent[found.outside]
    own = following.lead[found.kind[first]] * (c - DISCOUNT) / whole
    parent[found.outside] = np.where(c > 0, np.log10(np.where(c > 0, own, 1) + 10.0**back), back)
    return parent


def count_words(rows: DataFrame) -> DataFrame:
    """``(word, c, blocks)``: how often each word of ``rows(block, learn, text)`` is learned, and the blocks that have it.

    Words are dealt by their hash into half as many parts as there are blocks, many to a row.
    """
    blocks = (rows.agg(F.max("block")).first()[0] or 0) + 1

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for held in portions(batches):
            at, starts, words = split_texts(held.column("text"))
            part = pd.util.hash_array(words.to_numpy(zero_copy_only=False), categorize=False) % np.uint64(blocks // 2 + 1)
            order = np.argsort(part, kind="stable")
            place = np.empty(len(order), np.int64)
            place[order] = np.arange(len(order))
            lengths = np.diff(starts, append=len(at))
            block, learn = (np.repeat(held.column(name).to_numpy(zero_copy_only=False).astype(np.int64), lengths) for name in ("block", "learn"))
            codes, n = np.unique((place[at] * blocks + block) * 2 + learn, return_counts=True)
            word, block = np.divmod(codes >> 1, blocks)
            learned = np.bincount(word, n * (codes & 1), len(words))
            # A block that learns some texts and not others has a word twice.
            once = np.diff(codes >> 1, prepend=-1) > 0
            word, block = word[once], block[once]
            many, words, part = np.bincount(word, minlength=len(words)), words.take(pa.array(order)), part[order]
            cuts = np.flatnonzero(np.diff(part.astype(np.int64), prepend=-1, append=-1))
            ends, out = np.searchsorted(word, cuts), []
            for low, high, first, last in zip(cuts[:-1], cuts[1:], ends[:-1], ends[1:]):
                own = STOP.join(words[low:high].to_pylist())
                out.append((int(part[low]), own, _packed(learned[low:high]), _packed(many[low:high]), _packed(block[first:last], 4)))
            yield from small_batches(pa.table([pa.array(x, t) for x, t in zip(zip(*out), [pa.int32(), *[pa.binary()] * 4])], names))

    def add_up(rows: pa.Table) -> pa.Table:
        words = pc.split_pattern(rows.column("words").combine_chunks().view(pa.string()), STOP.decode()).flatten().dictionary_encode()
        n, many = (np.concatenate([_unpacked(x.as_py()) for x in rows.column(name)]).astype(np.int64) for name in ("learned", "many"))
        block = np.concatenate([_unpacked(x.as_py(), 4) for x in rows.column("blocks")]).astype(np.int64)
        # In order, so that reruns draw the same tables for a word.
        order = pc.sort_indices(words.dictionary).to_numpy()
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        word = place[words.indices.to_numpy()]
        owner, block = np.divmod(np.unique(np.repeat(word, many) * blocks + block), blocks)
        offsets = np.searchsorted(owner, np.arange(len(order) + 1)).astype(np.int32)
        columns = [
            words.dictionary.take(pa.array(order)).view(pa.binary()),
            pa.array(np.bincount(word, n, len(order)).astype(np.int64)),
            pa.ListArray.from_arrays(pa.array(offsets), pa.array(block.astype(np.int32))),
        ]
        return pa.table(columns, ["word", "c", "blocks"])

    names = ["part", "words", "learned", "many", "blocks"]
    counted = rows.select("block", "learn", "text").mapInArrow(count, "part int, words binary, learned binary, many binary, blocks binary")
    return counted.groupBy("part").applyInArrow(add_up, "word binary, c long, blocks array<int>")


def _cell_counts(types: DataFrame) -> DataFrame:
    """Customers of the longest contexts, one table per word type, with their parent cells."""
    names = [f"c{order}" for order in range(ORDER + 1)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            for at in range(0, batch.num_rows, 50_000):
                words = [w for w in text_bytes(batch.column(0).slice(at, 50_000))]
                frame = pd.DataFrame(dict(zip(names, spelling_events(words)[1]))).groupby(names[::-1], sort=False).size().rename("n").reset_index()
                held = frame if held is None else pd.concat([held, frame]).groupby(names[::-1], sort=False)["n"].sum().reset_index()
        if held is not None:
            yield pa.RecordBatch.from_pandas(held[[*names, "n"]].astype("int64"), preserve_index=False)

    fields = ", ".join(f"{n} long" for n in [*names, "n"])
    return types.select("word").mapInArrow(run, fields).groupBy(names[ORDER]).agg(*(F.min(n).alias(n) for n in names[:-1]), F.sum("n").alias("n"))


def price_words(types: DataFrame, spelling: Spelling | None, kinds: int) -> DataFrame:
    """``types(word, c, blocks)`` with ``tables``, those its c customers take in the word restaurant, and ``spelled``.

    ``spelled`` is the log10 probability of the word's bytes. ``kinds`` is the number of words with a customer.
    """
    sent = types.sparkSession.sparkContext.broadcast(spelling)

    def price(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        random = np.random.default_rng(2)
        for batch in batches:
            for at in range(0, batch.num_rows, 20_000):
                part = batch.slice(at, 20_000)
                words, c = list(text_bytes(part.column(0))), part.column(1).to_numpy()
                spelled = sent.value.log10(words) if sent.value else -np.log10(256) * np.array([len(w) + 1 for w in words])
                pull = (STRENGTH + DISCOUNT * kinds) * 10**spelled
                tables = np.mean([seated(c, pull, random) for _ in range(SWEEPS - BURN_IN)], axis=0)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(tables), pa.array(spelled)], [*part.schema.names, "tables", "spelled"])

    return types.mapInArrow(price, "word binary, c long, blocks array<int>, tables double, spelled double")


def word_log10(train_tokens: int, tables: float) -> Column:
    """log10 probability of a row of :func:`price_words` in the word restaurant, never leaving logarithms."""
    whole = train_tokens + STRENGTH
    own = F.log10((F.col("c") - DISCOUNT * F.col("tables")) / whole)
    spelled = F.col("spelled") + F.log10(F.lit((STRENGTH + DISCOUNT * tables) / whole))
    high, low = F.greatest(own, spelled), F.least(own, spelled)
    return F.when(F.col("c") == 0, spelled).otherwise(high + F.log1p(F.pow(F.lit(10.0), low - high)) / float(np.log(10)))


@dataclass
class Model:
    """``words(word, c, blocks, model)`` with each word's count and log10 probability by itself, and what contexts add."""

    words: DataFrame
    following: Following
    train_tokens: int
    train_words: int


def fit(rows: DataFrame) -> Model:
    """Learn from the texts of ``rows(block, learn, text)`` that are to be learned from; all their words get a price."""
    types = written(count_words(rows), "lm-words")
    trained = types.where("c > 0")
    n, v = trained.agg(F.coalesce(F.sum("c"), F.lit(0)), F.count(F.lit(1))).first()
    # At most 2**24 cells, whatever the size of the corpus.
    table = _cell_counts(trained).toPandas()
    priced = written(price_words(types, sample_spelling(table) if len(table) else None, v), "lm-prices")
    tables = priced.agg(F.sum("tables")).first()[0] or 0.0
    priced = priced.select("word", "c", "blocks", word_log10(n, tables).alias("model"))

    common = priced.where((F.col("c") > 0) & (F.col("word") != END)).orderBy(F.desc("c"), "word").limit(COMMON_WORDS)
    common = [(END, priced.where(F.col("word") == END).agg(F.max("model")).first()[0]), *common.select("word", "model").collect()]
    base = 10.0 ** np.array([-1.0 if p is None else p for _, p in common])
    classes = {bytes(word): number for number, (word, _) in enumerate(common)}
    base = np.r_[base, max(1 - base.sum(), 1e-12)]
    gain = sample_following(follow_counts(rows.where("learn"), classes, len(base)), base)
    lead = np.r_[base[-1] * 10.0 ** gain[:-1, -1], 1.0]
    return Model(priced, Following(classes, gain, lead), n, v)


def score_texts(docs: DataFrame, learn: Column, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: doc_id, n_tokens, n_known, train_tokens, base_score, score.

    Tokens are the words with A-Z in lower case, then one end. The rows in
    ``learn`` are counted in full. ``base_score`` adds one to each count;
    ``score`` is the log10 probability under the Pitman-Yor model. Every word has a
    restaurant for the words after it. Pairs of the ``COMMON_WORDS`` commonest words
    are seated in one table, with all other words as one class; that table and
    the word restaurant, which seats all tokens, are the parent of the restaurants that
    hold all other pairs. The parent of the word restaurant spells
    words byte by byte. Probabilities are averaged over the samples and add up to one.

    Texts are dealt into blocks by a hash of their bytes and id. A block sends each of
    its words and pairs once, so a frequent one costs one entry per block. Null texts
    have the end alone; null ids and repeated rows are scored like others.
    """
    size = docs.agg(F.sum(F.octet_length(F.col(text)).cast("long"))).first()[0] or 0
    blocks = size // BYTES_PER_BLOCK + 1
    # Pairs are counted in half as many parts, as each block sends something to each part.
    parts = blocks // 2 + 1
    block = F.pmod(F.xxhash64(F.col(doc_id), F.length(F.col(text))), F.lit(blocks)).cast("int")
    rows = docs.select(block.alias("block"), F.col(doc_id).alias("doc_id"), F.coalesce(learn, F.lit(False)).alias("learn"), F.col(text).cast("binary").alias("text"))
    model = fit(rows)
    n, v = model.train_tokens, model.train_words
    following = docs.sparkSession.sparkContext.broadcast(model.following)

    # Both uses of the texts by block read one shuffle.
    by_block = rows.groupBy("block")
    asked = by_block.applyInArrow(
        lambda texts: ask_pairs(texts, following.value, parts), "block int, part int, firsts binary, sizes binary, tails binary, counts binary"
    )
    answers = asked.groupBy("part").applyInArrow(answer_pairs, "block int, part int, counts binary, totals binary, kinds binary")
    prices = deal_prices(model.words).unionByName(answers, allowMissingColumns=True)

    columns = ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"]

    def score(texts: pa.Table, prices: pa.Table) -> pa.Table:
        found = PairedWords(texts.column("text").combine_chunks(), following.value, parts)
        answered = pc.is_valid(prices.column("part"))
        priced = prices.filter(pc.invert(answered))
        words = pc.split_pattern(priced.column("words").combine_chunks().view(pa.string()), STOP.decode()).flatten()
        row = pc.index_in(found.words, words.view(pa.binary())).to_numpy()
        c = np.concatenate([_unpacked(x.as_py()) for x in priced.column("c")])[row].astype(np.float64)
        alone = np.frombuffer(b"".join(priced.column("model").to_pylist()), np.float32)[row].astype(np.float64)
        base = np.log10((c + 1) / (n + v + 1))
        del row, words, priced
        # One after another, as each takes a number for every token.
        sums = [np.add.reduceat(x[found.at], found.starts) for x in ((c > 0).astype(np.int64), base)]
        parent = alone[found.at]
        parent += following.value.gain[found.kind[found.before], found.kind[found.at]]
        sums.append(np.add.reduceat(pair_log10(found, prices.filter(answered), parent, following.value), found.starts))
        free_memory()
        lengths = np.diff(found.starts, append=len(found.at)).astype(np.int64)
        return pa.table([texts.column("doc_id"), lengths, sums[0], np.full(len(texts), n), *sums[1:]], columns)

    types_of = [docs.schema[doc_id].dataType.simpleString(), "long", "long", "long", "double", "double"]
    fields = ", ".join(map(" ".join, zip(columns, types_of)))
    return by_block.cogroup(prices.groupBy("block")).applyInArrow(score, fields)
