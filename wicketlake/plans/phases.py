"""Batting and bowling in a phase of the innings: powerplay and death overs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wicketlake.functions.measures import (
    asc_nulls_last,
    count_where,
    is_credited_wicket,
    is_legal_ball,
    percentage,
    ratio,
    runs_off_bat_and_bowler_extras,
)
from wicketlake.plans.shared import match_context

POWERPLAY_OVERS = (0, 5)
DEATH_OVERS = (15, 19)


def _in_overs(overs: tuple[int, int]):
    return F.col("over").between(overs[0], overs[1])


def phase_batting_per_match(d: DataFrame, overs: tuple[int, int]) -> DataFrame:
    """Per (batter, match_id) with a ball in ``overs``: bat runs, balls faced and dismissals there.

    Balls faced count wides; a dismissal is a ball whose dismissed player is
    the striker, so a dismissed non-striker is missed.
    """
    return d.filter(_in_overs(overs)).groupBy("batter", "match_id").agg(*phase_batting_sums())


def phase_batting_sums(among: F.Column | None = None) -> list[F.Column]:
    """The aggregates of :func:`phase_batting_per_match`, over all balls or those ``among`` them."""
    pick = (lambda c: F.when(among, c)) if among is not None else (lambda c: c)
    return [
        F.sum(pick(F.col("batsman_runs"))).cast("long").alias("runs"),
        F.count(pick(F.col("ball"))).alias("balls"),
        count_where(pick(F.col("player_dismissed") == F.col("batter"))).alias("dismissals"),
    ]


def phase_batting_board(per: DataFrame, min_runs: int, prefix: str) -> DataFrame:
    """Batters with at least ``min_runs`` bat runs in a phase, from its rows per match.

    ``prefix`` names the phase columns (``<prefix>_runs``...).
    """
    board = per.groupBy("batter").agg(
        F.count(F.lit(1)).alias("matches_played"),
        F.sum("runs").alias("runs"),
        F.sum("balls").alias("balls"),
        F.sum("dismissals").alias("dismissals"),
    ).filter(F.col("runs") >= min_runs)
    return board.select(
        "batter",
        "matches_played",
        F.col("runs").alias(f"{prefix}_runs"),
        F.col("balls").alias(f"{prefix}_balls_faced"),
        percentage("runs", "balls").alias(f"{prefix}_strike_rate"),
        "dismissals",
        ratio("runs", "dismissals").alias(f"{prefix}_average"),
    ).orderBy(F.col(f"{prefix}_runs").desc_nulls_first(), asc_nulls_last("batter"))


def phase_bowling_per_match(d: DataFrame, overs: tuple[int, int]) -> DataFrame:
    """Per (bowler, match_id) with a ball in ``overs``: credited wickets, legal balls and runs conceded there.

    Runs conceded charge bat runs plus wides and no-balls.
    """
    return d.filter(_in_overs(overs)).groupBy("bowler", "match_id").agg(*phase_bowling_sums())


def phase_bowling_sums(among: F.Column | None = None) -> list[F.Column]:
    """The aggregates of :func:`phase_bowling_per_match`, over all balls or those ``among`` them."""
    pick = (lambda c: F.when(among, c)) if among is not None else (lambda c: c)
    return [
        count_where(pick(is_credited_wicket())).alias("wickets"),
        count_where(pick(is_legal_ball())).alias("balls"),
        F.sum(pick(runs_off_bat_and_bowler_extras())).cast("long").alias("conceded"),
    ]


def phase_bowling_board(per: DataFrame, min_wickets: int, prefix: str) -> DataFrame:
    """Bowlers with at least ``min_wickets`` credited wickets in a phase, from its rows per match.

    Balls bowled are legal balls; the strike rate is balls per wicket.
    """
    board = per.groupBy("bowler").agg(
        F.count(F.lit(1)).alias("matches_played"),
        F.sum("wickets").alias("wickets"),
        F.sum("balls").alias("balls"),
        F.sum("conceded").alias("conceded"),
    ).filter(F.col("wickets") >= min_wickets)
    return board.select(
        "bowler",
        "matches_played",
        F.col("wickets").alias(f"{prefix}_wickets"),
        F.col("balls").alias(f"{prefix}_balls_bowled"),
        F.col("conceded").alias(f"{prefix}_runs_conceded"),
        ratio(F.col("conceded") * 6, "balls").alias(f"{prefix}_economy"),
        ratio("conceded", "wickets").alias(f"{prefix}_bowling_average"),
        ratio("balls", "wickets").alias(f"{prefix}_strike_rate"),
    ).orderBy(F.col(f"{prefix}_wickets").desc_nulls_first(), asc_nulls_last("bowler"))


def powerplay_batting_stats(d: DataFrame, min_runs: int = 300) -> DataFrame:
    """Powerplay (overs 0-5) batting leaders."""
    return phase_batting_board(phase_batting_per_match(d, POWERPLAY_OVERS), min_runs, "powerplay")


def powerplay_bowling_stats(d: DataFrame, min_wickets: int = 15) -> DataFrame:
    """Powerplay (overs 0-5) bowling leaders."""
    return phase_bowling_board(phase_bowling_per_match(d, POWERPLAY_OVERS), min_wickets, "powerplay")


def death_overs_batting_stats(d: DataFrame, min_runs: int = 300) -> DataFrame:
    """Death-overs (15-19) batting leaders."""
    return phase_batting_board(phase_batting_per_match(d, DEATH_OVERS), min_runs, "death")


def death_overs_bowling_stats(d: DataFrame, min_wickets: int = 20) -> DataFrame:
    """Death-overs (15-19) bowling leaders."""
    return phase_bowling_board(phase_bowling_per_match(d, DEATH_OVERS), min_wickets, "death")


def highest_powerplay_scores(
    m: DataFrame, d: DataFrame, overs: tuple[int, int] = POWERPLAY_OVERS
) -> DataFrame:
    """Runs and wickets (every dismissal kind) of each innings in ``overs``,
    with match context, highest first; super overs included, no limit."""
    per = d.filter(_in_overs(overs)).groupBy(
        "match_id", "inning", "batting_team", "bowling_team"
    ).agg(
        F.sum("total_runs").cast("long").alias("runs"),
        F.sum("is_wicket").cast("long").alias("wickets"),
    )
    return powerplay_board(m, per)


def powerplay_board(m: DataFrame, per: DataFrame) -> DataFrame:
    """The powerplay scores from the runs and wickets of each innings."""
    ctx = match_context(m, "season", "date", "venue", "city")
    out = per.join(ctx, "match_id").select(
        "season",
        "date",
        "match_id",
        "inning",
        "batting_team",
        "bowling_team",
        (F.col("runs") * F.col("copies")).alias("powerplay_runs"),
        (F.col("wickets") * F.col("copies")).alias("powerplay_wickets"),
        "venue",
        "city",
    )
    return out.orderBy(F.col("powerplay_runs").desc_nulls_first(), "match_id", "inning")
