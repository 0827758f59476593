"""What re-sent match documents would change in the warehouse tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wicketlake.functions.schemas import DELIVERY_COLUMNS, MATCH_COLUMNS
from wicketlake.operators.build import build_matches, flatten_deliveries


def changed_match_values(old: DataFrame, new: DataFrame) -> DataFrame:
    """match_id, column_name, old_value, new_value for each value that differs between two matches tables.

    Both hold one row per id; ids in only one of them are left out. Values are given as text.
    """
    pairs = old.alias("o").join(new.alias("n"), "match_id")
    values = [
        F.when(~F.col(f"o.{c}").eqNullSafe(F.col(f"n.{c}")), F.struct(F.lit(c).alias("column_name"), F.col(f"o.{c}").cast("string").alias("old_value"), F.col(f"n.{c}").cast("string").alias("new_value")))
        for c in MATCH_COLUMNS
        if c != "match_id"
    ]
    return pairs.select("match_id", F.inline(F.array_compact(F.array(*values))))


def changed_ball_counts(old: DataFrame, new: DataFrame) -> DataFrame:
    """match_id, old_rows, new_rows of the matches whose balls differ, delivery ids and row order aside.

    Equal rows are counted on each side, so a row that is only repeated more often is a difference.
    """
    columns = [c for c in DELIVERY_COLUMNS if c != "delivery_id"]
    sides = [df.select(*columns, F.lit(a).alias("old"), F.lit(b).alias("new")) for df, a, b in ((old, 1, 0), (new, 0, 1))]
    rows = sides[0].union(sides[1]).groupBy(*columns).agg(F.sum("old").alias("old"), F.sum("new").alias("new"))
    matches = rows.groupBy("match_id").agg(F.sum("old").alias("old_rows"), F.sum("new").alias("new_rows"), F.some(F.col("old") != F.col("new")).alias("differ"))
    return matches.where("differ").drop("differ")


def correction_report(stored: DataFrame, sent: DataFrame) -> DataFrame:
    """One row per match and difference between its ``stored`` and newly ``sent`` document.

    Both hold parsed loadable documents, one per id; only ids in both are
    compared. ``column_name`` is a column of the matches table, or
    'deliveries' where the balls differ, whose values are the numbers of
    balls. Layout and fields that neither table reads make no difference.
    """
    stored, sent = (a.join(b.select("match_id"), "match_id", "left_semi") for a, b in ((stored, sent), (sent, stored)))
    balls = changed_ball_counts(flatten_deliveries(stored), flatten_deliveries(sent)).select(
        "match_id", F.lit("deliveries").alias("column_name"), F.col("old_rows").cast("string").alias("old_value"), F.col("new_rows").cast("string").alias("new_value")
    )
    return changed_match_values(build_matches(stored), build_matches(sent)).unionByName(balls)
