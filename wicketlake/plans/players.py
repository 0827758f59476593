"""Career and per-season batting and bowling leaderboards."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wicketlake.functions.measures import (
    asc_nulls_last,
    count_where,
    is_credited_wicket,
    is_legal_ball,
    percentage,
    ratio,
    runs_excluding_extras,
)
from wicketlake.operators.ids import dense_offsets
from wicketlake.plans.shared import match_context


def batting_per_match(d: DataFrame) -> DataFrame:
    """Per (batter, match_id): bat runs, balls faced (wides included), fours, sixes.

    Pre-aggregating per match keeps the distinct match count a plain count in
    the next stage, and both stages combine map-side, so a batter holding a
    large share of the balls does not overload one task.
    """
    return d.groupBy("batter", "match_id").agg(*batting_sums())


def batting_sums() -> list[F.Column]:
    """The aggregates of :func:`batting_per_match`."""
    return [
        F.sum("batsman_runs").cast("long").alias("runs"),
        F.count("ball").alias("balls"),
        count_where(F.col("batsman_runs") == 4).alias("fours"),
        count_where(F.col("batsman_runs") == 6).alias("sixes"),
    ]


def bowling_per_match(d: DataFrame) -> DataFrame:
    """Per (bowler, match_id): credited wickets, runs excluding extras, legal balls."""
    return d.groupBy("bowler", "match_id").agg(*bowling_sums())


def bowling_sums() -> list[F.Column]:
    """The aggregates of :func:`bowling_per_match`."""
    return [
        count_where(is_credited_wicket()).alias("wickets"),
        F.sum(runs_excluding_extras()).cast("long").alias("conceded"),
        count_where(is_legal_ball()).alias("legal_balls"),
    ]


def orange_cap(d: DataFrame, min_runs: int = 1000) -> DataFrame:
    """Career batting leaderboard of batters with at least ``min_runs`` runs."""
    return batting_board(batting_per_match(d), min_runs)


def batting_board(per: DataFrame, min_runs: int = 1000) -> DataFrame:
    """The batting leaderboard from rows of :func:`batting_per_match`."""
    board = per.groupBy("batter").agg(
        F.count(F.lit(1)).alias("matches_played"),
        F.sum("runs").alias("total_runs"),
        F.sum("fours").alias("fours"),
        F.sum("sixes").alias("sixes"),
        F.sum("balls").alias("balls"),
    ).filter(F.col("total_runs") >= min_runs)
    return board.select(
        "batter", "matches_played", "total_runs", "fours", "sixes",
        percentage("total_runs", "balls").alias("strike_rate"),
    ).orderBy(F.col("total_runs").desc_nulls_first(), asc_nulls_last("batter"))


def purple_cap(d: DataFrame, min_wickets: int = 50) -> DataFrame:
    """Career bowling leaderboard of bowlers with at least ``min_wickets``
    credited wickets; economy charges no extras at all."""
    return bowling_board(bowling_per_match(d), min_wickets)


def bowling_board(per: DataFrame, min_wickets: int = 50) -> DataFrame:
    """The bowling leaderboard from rows of :func:`bowling_per_match`."""
    board = per.groupBy("bowler").agg(
        F.count(F.lit(1)).alias("matches_played"),
        F.sum("wickets").alias("wickets"),
        F.sum("conceded").alias("conceded"),
        F.sum("legal_balls").alias("legal_balls"),
    ).filter(F.col("wickets") >= min_wickets)
    return board.select(
        "bowler", "matches_played", "wickets",
        ratio(F.col("conceded") * 6, "legal_balls").alias("economy_rate"),
    ).orderBy(F.col("wickets").desc_nulls_first(), asc_nulls_last("bowler"))


def leaderboard_positions(board: DataFrame) -> DataFrame:
    """A batting leaderboard with each batter's ``position``: most runs first, then by name.

    Positions come from running counts over ranges of the order, so a long
    leaderboard is never numbered on one task.
    """
    others = [c for c in board.columns if c not in ("total_runs", "batter")]
    place = F.struct((-F.col("total_runs")).alias("order"), F.col("batter").isNull().alias("unnamed"), "batter", "total_runs", *others)
    partitions = int(board.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = dense_offsets(board.select(place.alias("place"), F.lit(1).alias("n")), "place", "n", partitions)
    return placed.select((F.col("offset") + 1).cast("int").alias("position"), *(F.col(f"place.{c}") for c in board.columns)).orderBy("position")


def orange_cap_by_season(m: DataFrame, d: DataFrame) -> DataFrame:
    """The single top run-scorer of each season (no minimum)."""
    return season_top_batters(m, batting_per_match(d))


def season_top_batters(m: DataFrame, per_match: DataFrame) -> DataFrame:
    """The top run-scorer of each season from rows of :func:`batting_per_match`."""
    per = per_match.join(match_context(m, "season"), "match_id")
    season = per.groupBy("season", "batter").agg(
        F.sum(F.col("runs") * F.col("copies")).alias("total_runs"),
        F.count(F.lit(1)).alias("matches_played"),
        F.sum(F.col("balls") * F.col("copies")).alias("balls"),
    )
    rank = Window.partitionBy("season").orderBy(
        F.col("total_runs").desc_nulls_first(), asc_nulls_last("batter")
    )
    top = season.withColumn("rank", F.row_number().over(rank)).filter(F.col("rank") == 1)
    return top.select(
        "season",
        F.col("batter").alias("orange_cap_winner"),
        "total_runs",
        "matches_played",
        percentage("total_runs", "balls").alias("strike_rate"),
    ).orderBy(F.col("season").desc_nulls_first())


def purple_cap_by_season(m: DataFrame, d: DataFrame) -> DataFrame:
    """The single top wicket-taker of each season; a tie goes to the lower
    rounded economy, then to the bowler name."""
    return season_top_bowlers(m, bowling_per_match(d))


def season_top_bowlers(m: DataFrame, per_match: DataFrame) -> DataFrame:
    """The top wicket-taker of each season from rows of :func:`bowling_per_match`."""
    per = per_match.join(match_context(m, "season"), "match_id")
    season = per.groupBy("season", "bowler").agg(
        F.sum(F.col("wickets") * F.col("copies")).alias("wickets"),
        F.count(F.lit(1)).alias("matches_played"),
        F.sum(F.col("conceded") * F.col("copies")).alias("conceded"),
        F.sum(F.col("legal_balls") * F.col("copies")).alias("legal_balls"),
    ).withColumn("economy_rate", ratio(F.col("conceded") * 6, "legal_balls"))
    rank = Window.partitionBy("season").orderBy(
        F.col("wickets").desc_nulls_first(), asc_nulls_last("economy_rate"), asc_nulls_last("bowler")
    )
    top = season.withColumn("rank", F.row_number().over(rank)).filter(F.col("rank") == 1)
    return top.select(
        "season",
        F.col("bowler").alias("purple_cap_winner"),
        "wickets",
        "matches_played",
        "economy_rate",
    ).orderBy(F.col("season").desc_nulls_first())
