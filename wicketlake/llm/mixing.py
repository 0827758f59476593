"""Mixing sources to target weights along a curriculum."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wicketlake.llm.shared import WORD
from wicketlake.sources.tables import written

WEIGHTS = (5, 2, 1)
SLICES = 4096
# Between white space and the word after it.
WORD_STARTS = r"(?<=[\x20\x09-\x0D])(?=[^\x20\x09-\x0D])"


def targets(sizes: DataFrame, share: float = 1.5, most: float = 2.0, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """source, source_size, target and start_share for each source of ``sizes(source, source_size)``.

    Sources by code point, null last, weigh ``weights`` in turn. They share
    ``share`` times all words; what would lift a source above ``most`` times
    its own size goes to the others by weight. Sources fill up in the order of
    size over weight, so one pass over the sorted, aggregated sources settles
    it. The table has one row per source, not per document.

    ``slope`` is the source's curriculum: its weight over training time t from
    0 to 1 is proportional to 1 + slope * (2t - 1), so its integral is its
    target. Heavy sources start strong, light ones finish strong.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (turn % len(weights) + 1).cast("int"))
    by_ratio = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_ratio.rowsBetween(Window.unboundedPreceding, -1)
    after = by_ratio.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    table = sizes.withColumn("weight", weight)
    left = share * F.sum("source_size").over(everything) - most * F.coalesce(F.sum("source_size").over(before), F.lit(0))
    level = F.greatest(left, F.lit(0.0)) / F.sum("weight").over(after)
    table = table.withColumn("level", level).withColumn("full", F.col("level") * F.col("weight") >= most * F.col("source_size"))
    # Sources that are not full all get the level at which filling stopped.
    final = F.min(F.when(~F.col("full"), F.struct(F.col("source_size") / F.col("weight"), "level"))).over(everything)["level"]
    target = F.when(F.col("full"), most * F.col("source_size")).otherwise(final * F.col("weight"))
    slope = (F.lit(sum(weights) / len(weights)) - F.col("weight")) / max(weights)
    return table.select("source", F.col("source_size").cast("long").alias("source_size"), target.cast("double").alias("target"), slope.alias("slope"))


def placed(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """Each document's place in its source: doc_id, text_hash, source, size, begins, source_size, target, slope.

    ``begins`` is the number of words before the document when its source is
    laid out in an order hashed from the ids. The running sum has two levels,
    over slices of the hash range and inside each slice, so a source with a
    third of all rows is spread over thousands of groups.
    """
    size = F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")
    # Documents without an id are spread by their text.
    order = F.xxhash64(F.col(doc_id), F.when(F.col(doc_id).isNull(), F.col(text)))
    sized = docs.select(F.col(doc_id).alias("doc_id"), F.col(source).alias("source"), size.alias("size"), order.alias("place"), F.xxhash64(text).alias("text_hash"))
    sized = written(sized.withColumn("slice", F.pmod("place", F.lit(SLICES))), "mixing-sizes")
    slices = sized.groupBy("source", "slice").agg(F.sum("size").alias("words"))
    ahead = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = slices.select("source", "slice", F.coalesce(F.sum("words").over(ahead), F.lit(0)).alias("ahead"))
    goals = targets(slices.groupBy("source").agg(F.sum("words").alias("source_size")))
    offsets = offsets.alias("o").join(goals.alias("g"), F.col("o.source").eqNullSafe(F.col("g.source"))).drop(F.col("g.source"))
    inside = Window.partitionBy("source", "slice").orderBy("place", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    local = sized.withColumn("local", F.coalesce(F.sum("size").over(inside), F.lit(0)))
    same = F.col("l.source").eqNullSafe(F.col("s.source")) & (F.col("l.slice") == F.col("s.slice"))
    return local.alias("l").join(offsets.alias("s"), same).select(
        "l.doc_id", "l.text_hash", "l.source", "l.size", (F.col("ahead") + F.col("local")).alias("begins"), "source_size", "target", "slope"
    )


def scheduled(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """``placed`` with ``copies``: position and words of each copy of the document that the mix takes.

    A source is passed over twice at most, until its target is reached; the
    copy that crosses the target gives only its first words. The position is
    the training time at which the source's cumulative demand, the integral of
    its weight schedule, reaches the words before the copy.
    """

    def copy(again: int) -> Column:
        ahead = F.col("begins") + again * F.col("source_size")
        # The share reached at time t is (1 - slope) t + slope t^2; solve it for t.
        # A source without words has the target 0 and gives no copies.
        s, d = F.col("slope"), F.try_divide(ahead, F.col("target"))
        time = 2 * d / ((1 - s) + F.sqrt((1 - s) * (1 - s) + 4 * s * d))
        words = F.least(F.col("size"), F.floor("target") - ahead).cast("long")
        return F.struct(time.alias("position"), words.alias("words"), F.lit(again).alias("again"))

    copies = F.filter(F.array(copy(0), copy(1)), lambda c: c["words"] > 0)
    return placed(docs, doc_id, text, source).withColumn("copies", copies)


def mix(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """One row per document: doc_id, size, source_size, target, taken, positions.

    ``taken`` is the number of words in the copies that ``training_order``
    places, and ``positions`` has their training times, from 0 to 1. Documents
    are sorted by the first of them; those never taken come last. A null text
    has size 0, a null source is a source of its own, and reruns agree.
    Repeated rows are laid out one after the other.
    """
    taken = F.aggregate("copies", F.lit(0).cast("long"), lambda total, c: total + c["words"])
    rows = scheduled(docs, doc_id, text, source).select(
        "doc_id", "size", "source_size", "target", taken.alias("taken"), F.col("copies.position").alias("positions")
    )
    order = [F.get("positions", F.lit(0)).asc_nulls_last(), F.col("doc_id").asc_nulls_last()]
    return rows.repartitionByRange(*order).sortWithinPartitions(*order)


def training_order(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """The documents in training order, with their own columns, repeated as often as the mix takes them.

    The text of a copy that crosses its source's target ends there, so each
    source gives as many words as ``mix`` reports. Documents without words are
    never taken. Rows that repeat both id and text share their places.
    """
    copies = scheduled(docs, doc_id, text, source).select(F.col("doc_id").alias("spot_id"), "text_hash", "size", F.explode("copies").alias("copy"))
    spots = copies.select("spot_id", "text_hash", "size", "copy.*").dropDuplicates(["spot_id", "text_hash", "again"])
    # The documents' own columns stay in a struct, so that their names cannot clash with those of the places.
    rows, body = docs.select(F.struct("*").alias("row")), F.col("row")[text]
    taken = rows.join(spots, F.col("row")[doc_id].eqNullSafe(F.col("spot_id")) & (F.xxhash64(body) == F.col("text_hash")))
    # Each part is a word with the white space after it; white space at the start is a part of its own.
    parts = F.split(body, WORD_STARTS)
    led = F.when(body.rlike(f"^{WORD}"), 0).otherwise(1)
    cut = F.when(F.col("words") < F.col("size"), F.array_join(F.slice(parts, F.lit(1), (F.col("words") + led).cast("int")), "")).otherwise(body)
    columns = [(cut if c == text else F.col("row")[c]).alias(c) for c in docs.columns]
    ordered = taken.select(F.struct(*columns).alias("row"), "position", "spot_id")
    return ordered.repartitionByRange("position", "spot_id").sortWithinPartitions("position", "spot_id").select("row.*")
