"""Building blocks shared by several KPI queries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def match_context(m: DataFrame, *columns: str) -> DataFrame:
    """One row per match_id with ``columns`` and ``copies``, the row count.

    Rows sharing a match_id are exact copies, so every column has one value
    per id.  KPI queries pre-aggregate balls per match and join this instead
    of the raw match rows; multiplying by ``copies`` reproduces the pairing
    of every ball with every repeated match row without materialising it.
    """
    return m.groupBy("match_id").agg(
        *[F.any_value(c).alias(c) for c in columns],
        F.count(F.lit(1)).alias("copies"),
    )


def team_entries(m: DataFrame, *keep: str) -> DataFrame:
    """Turn each match row into two rows, one per side, in one scan.

    Output columns: ``keep``, team, won (winner equals that side exactly).
    """
    sides = F.array(
        F.struct(F.col("team1").alias("team"), (F.col("winner") == F.col("team1")).alias("won")),
        F.struct(F.col("team2").alias("team"), (F.col("winner") == F.col("team2")).alias("won")),
    )
    return m.select(*keep, F.inline(sides)).withColumn("won", F.coalesce("won", F.lit(False)))
