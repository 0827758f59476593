"""Season trends: runs, boundaries and run rate per season."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wicketlake.functions.measures import asc_nulls_last, count_where, is_legal_ball, ratio
from wicketlake.plans.shared import match_context


def balls_per_match(d: DataFrame) -> DataFrame:
    """Per match_id: runs, fours, sixes and legal balls of all its balls."""
    return d.groupBy("match_id").agg(*ball_sums())


def ball_sums() -> list[F.Column]:
    """The aggregates of :func:`balls_per_match`."""
    return [
        F.sum("total_runs").cast("long").alias("runs"),
        count_where(F.col("batsman_runs") == 4).alias("fours"),
        count_where(F.col("batsman_runs") == 6).alias("sixes"),
        count_where(is_legal_ball()).alias("legal_balls"),
    ]


def season_totals(per_match: DataFrame, m: DataFrame) -> DataFrame:
    """Season trends from per-match ball totals (see :func:`balls_per_match`).

    Each per-match row is weighted by the number of match rows of its id;
    matches without balls are absent.  Split out so that the streaming
    version can feed it per-match totals kept in its own state.
    """
    return season_board(per_match.join(match_context(m, "season"), "match_id"))


def season_board(rows: DataFrame) -> DataFrame:
    """Season trends from per-match totals that know their season and number of match rows."""
    season = rows.groupBy("season").agg(
        F.count(F.lit(1)).alias("total_matches"),
        F.sum(F.col("runs") * F.col("copies")).alias("total_runs"),
        F.sum(F.col("fours") * F.col("copies")).alias("total_fours"),
        F.sum(F.col("sixes") * F.col("copies")).alias("total_sixes"),
        F.sum(F.col("legal_balls") * F.col("copies")).alias("legal_balls"),
    )
    return season.select(
        "season",
        "total_matches",
        "total_runs",
        "total_fours",
        "total_sixes",
        ratio(F.col("total_runs") * 6, "legal_balls").alias("season_run_rate"),
    ).orderBy(asc_nulls_last("season"))


def season_trends(m: DataFrame, d: DataFrame) -> DataFrame:
    """Per season: matches with balls, runs, fours, sixes, run rate per six legal balls."""
    return season_totals(balls_per_match(d), m)
