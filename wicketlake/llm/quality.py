"""Quality scores from an additive model with pairwise interactions."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wicketlake.llm.shared import text_bytes

BINS = 32
PAIR_BINS = 8
FEATURES = (
    "words", "word_length", "upper", "digits", "marks", "stops", "bars", "bangs", "symbols", "not_ascii",
    "distinct_words", "top_word", "same_neighbour", "repeated_lines", "line_length", "words_with_marks", "single_letters",
)
MARKS = np.frombuffer(b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~", np.uint8)
SYMBOLS = np.frombuffer(b"#$%&*@^~<>{}[]\\=+", np.uint8)


def features(text: bytes) -> list[float]:
    """The measures named in ``FEATURES``, over the whole text; zeros where it has nothing to measure."""
    counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    words, lines = text.split(), [x for x in text.split(b"\n") if x.strip()]
    n, size, solid = max(1, len(words)), max(1, len(text)), max(1, len(text) - int(counts[32]))
    kinds = Counter(words)
    same = sum(map(bytes.__eq__, words, words[1:]))
    marked = sum(1 for w in words if not w[-2:].isalnum() and w[-1] < 128 and len(w) > 2 and not w[-2:-1].isalnum() and w[-2] < 128)
    return [
        np.log1p(len(words)), solid / n, counts[65:91].sum() / solid, counts[48:58].sum() / solid, counts[MARKS].sum() / solid,
        counts[46] / n, counts[124] / n, counts[33] / n, counts[SYMBOLS].sum() / solid, counts[128:].sum() / solid,
        len(kinds) / n, max(kinds.values(), default=0) / n, same / n, 1 - len(set(lines)) / max(1, len(lines)),
        np.log1p(size / max(1, len(lines))), marked / n, sum(1 for w in words if len(w) == 1) / n,
    ]


@dataclass
class AdditiveModel:
    """Bin edges, one table per feature and one per pair of features."""

    edges: np.ndarray
    base: float
    tables: np.ndarray
    pairs: list[tuple[int, int]]
    pair_tables: np.ndarray

    def bins(self, x: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, c, side="right") for e, c in zip(self.edges, x.T)], axis=1)

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probabilities of good quality: the bins' table entries added up."""
        b = self.bins(x)
        total = self.base + self.tables[np.arange(b.shape[1]), b].sum(axis=1)
        coarse = b * PAIR_BINS // BINS
        for (i, j), table in zip(self.pairs, self.pair_tables):
            total += table[coarse[:, i], coarse[:, j]]
        return 1 / (1 + np.exp(-total))


def _steps(gradient: np.ndarray, weight: np.ndarray, leaves: int) -> np.ndarray:
    """A shallow tree over ordered bins: its value in each bin."""
    g, w = np.r_[0, np.cumsum(gradient)], np.r_[0, np.cumsum(weight)]
    gain = lambda a, b: (g[b] - g[a]) ** 2 / (w[b] - w[a] + 1)
    cuts = [0, len(gradient)]
    for _ in range(leaves - 1):
        best = max(((gain(a, m) + gain(m, b) - gain(a, b), m) for a, b in zip(cuts, cuts[1:]) for m in range(a + 1, b)), default=(0, 0))
        if best[0] <= 1e-9:
            break
        cuts = sorted([*cuts, best[1]])
    return np.concatenate([np.full(b - a, (g[b] - g[a]) / (w[b] - w[a] + 1)) for a, b in zip(cuts, cuts[1:])])


def train(x: np.ndarray, y: np.ndarray, rounds: int = 60, pairs: int = 6, rate: float = 0.2) -> AdditiveModel:
    """Boost shallow trees feature by feature, in turn; then the pairs that explain most of the rest."""
    edges = np.array([np.quantile(c, np.linspace(0, 1, BINS + 1)[1:-1]) for c in x.T])
    share = np.clip(y.mean(), 0.01, 0.99)
    model = AdditiveModel(edges, float(np.log(share / (1 - share))), np.zeros((x.shape[1], BINS)), [], np.zeros((0, PAIR_BINS, PAIR_BINS)))
    b = model.bins(x)
    total = np.full(len(y), model.base)
    for _ in range(rounds):
        for i in range(x.shape[1]):
            p = 1 / (1 + np.exp(-total))
            step = rate * _steps(np.bincount(b[:, i], y - p, BINS), np.bincount(b[:, i], p * (1 - p), BINS), 3)
            model.tables[i] += step
            total += step[b[:, i]]
    coarse = b * PAIR_BINS // BINS
    cell = {(i, j): coarse[:, i] * PAIR_BINS + coarse[:, j] for i, j in combinations(range(x.shape[1]), 2)}
    p = 1 / (1 + np.exp(-total))
    gain = {k: (np.bincount(c, y - p, PAIR_BINS**2) ** 2 / (np.bincount(c, p * (1 - p), PAIR_BINS**2) + 1)).sum() for k, c in cell.items()}
    model.pairs = sorted(gain, key=gain.get, reverse=True)[:pairs]
    model.pair_tables = np.zeros((len(model.pairs), PAIR_BINS, PAIR_BINS))
    for _ in range(rounds // 2):
        for n, k in enumerate(model.pairs):
            p = 1 / (1 + np.exp(-total))
            g = np.bincount(cell[k], y - p, PAIR_BINS**2).reshape(PAIR_BINS, -1)
            w = np.bincount(cell[k], p * (1 - p), PAIR_BINS**2).reshape(PAIR_BINS, -1)
            # Split the first feature once where it helps most, then the second on each side.
            splits = [[_steps(g[a:c].sum(0), w[a:c].sum(0), 2) for a, c in ((0, m), (m, PAIR_BINS))] for m in range(1, PAIR_BINS)]
            worth = [(s[0] * g[:m].sum(0)).sum() + (s[1] * g[m:].sum(0)).sum() for m, s in enumerate(splits, 1)]
            m = int(np.argmax(worth)) + 1
            step = rate * np.repeat(np.array(splits[m - 1]), [m, PAIR_BINS - m], axis=0)
            model.pair_tables[n] += step
            total += step.ravel()[cell[k]]
    return model


def measured(docs: DataFrame, doc_id: str, text: str, extra: list[str] = []) -> DataFrame:
    """doc_id, the ``extra`` columns and features (array<double>) of every row."""
    kept = [doc_id, *extra]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [features(t) for t in text_bytes(batch.column(batch.num_columns - 1))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(values, pa.list_(pa.float64()))], [*kept, "features"])

    fields = "".join(f"`{c}` {docs.schema[c].dataType.simpleString()}, " for c in kept)
    return docs.select(*kept, F.col(text).cast("binary")).mapInArrow(run, f"{fields}features array<double>")


def fit(docs: DataFrame, labels: DataFrame, learn: Column, doc_id: str = "doc_id", text: str = "text", quality: str = "quality", most: int = 20_000) -> AdditiveModel:
    """Train on at most about ``most`` labelled documents in ``learn``, picked by a hash of the id.

    Of several labels for one id the highest counts. Rows that repeat an id
    are each learned from. Without any label the model gives every text the score 0.5.
    """
    known = labels.where(learn & F.col(quality).isNotNull()).groupBy(doc_id).agg(F.max(F.col(quality).cast("double")).alias("label"))
    step = max(1, known.count() // most)
    some = known.where(F.pmod(F.xxhash64(doc_id), F.lit(step)) == 0).limit(2 * most)
    # At most 2 * most short rows, so they can be sent to every task.
    rows = measured(docs.select(doc_id, text).join(F.broadcast(some), doc_id), doc_id, text, ["label"]).collect()
    if not rows:
        width = len(FEATURES)
        return AdditiveModel(np.zeros((width, BINS - 1)), 0.0, np.zeros((width, BINS)), [], np.zeros((0, PAIR_BINS, PAIR_BINS)))
    return train(np.array([r["features"] for r in rows]), np.array([r["label"] for r in rows]))


def quality_scores(docs: DataFrame, model: AdditiveModel, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """doc_id and score (0 to 1, higher is better) of every row; null counts as an empty text."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.array([features(t) for t in text_bytes(batch.column(1))])
            if len(x):
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sent.value.score(x))], ["doc_id", "score"])

    return docs.select(F.col(doc_id), F.col(text).cast("binary")).mapInArrow(run, f"doc_id {docs.schema[doc_id].dataType.simpleString()}, score double")
