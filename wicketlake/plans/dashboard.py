"""Report measures: headline cards, slicers, searches, quadrants, venue bias.

These are the calculations a BI report performs on top of the KPI results,
expressed as DataFrame functions so that they run on the cluster.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wicketlake.functions.measures import asc_nulls_last, percentage
from wicketlake.plans.players import (
    batting_board,
    batting_per_match,
    bowling_board,
    bowling_per_match,
    orange_cap,
    purple_cap,
)
from wicketlake.plans.seasons import season_trends
from wicketlake.plans.teams import team_performance, toss_impact
from wicketlake.plans.venues import venue_insights

# The seasons picked in the report's season slicer by default.
DEFAULT_SLICER_SEASONS = ("2024", "2025", "2026")


def tournament_totals(trends: DataFrame) -> DataFrame:
    """One row summing a season trends table: matches, runs, fours, sixes.

    Sums are 0 when the table is empty.
    """
    return trends.agg(
        *[
            F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c)
            for c in ("total_matches", "total_runs", "total_fours", "total_sixes")
        ]
    )


def toss_outcome_split(toss: DataFrame) -> DataFrame:
    """Two slices of all matches from a toss impact table: the toss winner won
    the match, or did not (ties, no results and unknown winners included)."""
    totals = toss.agg(
        F.sum("toss_winner_wins").cast("long").alias("won"),
        F.sum("total_matches").cast("long").alias("total"),
    )
    slices = F.array(
        F.struct(F.lit("Toss winner won match").alias("outcome"), F.col("won").alias("matches")),
        F.struct(
            F.lit("Toss winner lost match").alias("outcome"),
            (F.col("total") - F.col("won")).alias("matches"),
        ),
    )
    return totals.select("total", F.inline(slices)).select(
        "outcome", "matches", percentage("matches", "total").alias("share_percentage")
    )


def search_players(board: DataFrame, column: str, text: str) -> DataFrame:
    """Rows of ``board`` whose ``column`` contains ``text``, ignoring case.

    Both sides are lower-cased with Unicode rules; a NULL name never matches.
    The board's order is kept.
    """
    return board.filter(F.lower(F.col(column)).contains(text.lower()))


def search_orange_cap(d: DataFrame, text: str = "kan") -> DataFrame:
    """The career batting leaderboard filtered by a name fragment."""
    return search_players(orange_cap(d), "batter", text)


def search_purple_cap(d: DataFrame, text: str = "DOR") -> DataFrame:
    """The career bowling leaderboard filtered by a name fragment."""
    return search_players(purple_cap(d), "bowler", text)


def _quadrants(board: DataFrame, runs_cut, rate_cut) -> DataFrame:
    high_runs = F.col("total_runs") >= runs_cut
    high_rate = F.col("strike_rate") >= rate_cut
    return board.select(
        "batter",
        "total_runs",
        "strike_rate",
        high_runs.alias("high_runs"),
        high_rate.alias("high_strike_rate"),
        (high_runs & high_rate).alias("elite"),
    )


def batting_quadrants(board: DataFrame) -> DataFrame:
    """Place each batter of a batting leaderboard against the exact medians of
    runs and strike rate; high on both is elite.

    The medians are scalar subqueries.  Spark's exact median aggregates a
    map of distinct values to counts with partial aggregation, so its memory
    grows with the number of distinct values, not with the rows.
    """
    cuts = board.agg(F.median("total_runs").alias("r"), F.median("strike_rate").alias("s"))
    return _quadrants(board, cuts.select("r").scalar(), cuts.select("s").scalar())


def approx_batting_quadrants(board: DataFrame, accuracy: int = 10000) -> DataFrame:
    """:func:`batting_quadrants` with approximate medians from a mergeable
    quantile sketch; the rank error is at most ``1 / accuracy`` of the rows."""
    cuts = board.agg(
        F.percentile_approx("total_runs", 0.5, accuracy).alias("r"),
        F.percentile_approx("strike_rate", 0.5, accuracy).alias("s"),
    )
    return _quadrants(board, cuts.select("r").scalar(), cuts.select("s").scalar())


def venue_bias(insights: DataFrame) -> DataFrame:
    """Label each venue of a venue insights table as a chasing or defending
    ground from its decided results, rescaled to 100%."""
    decided = F.col("won_batting_first") + F.col("won_chasing")
    return insights.select(
        "venue",
        "city",
        percentage("won_batting_first", decided).alias("bat_first_share"),
        percentage("won_chasing", decided).alias("chase_share"),
        F.when(F.col("won_chasing") > F.col("won_batting_first"), F.lit("chasing"))
        .when(F.col("won_chasing") < F.col("won_batting_first"), F.lit("defending"))
        .otherwise(F.lit("neutral"))
        .alias("bias"),
    )


def top_venues(insights: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` venues of a venue insights table that hosted the most matches."""
    return (
        insights.orderBy(
            F.col("total_matches").desc_nulls_first(), asc_nulls_last("venue"), asc_nulls_last("city")
        )
        .limit(n)
        .select("venue", "city", "total_matches")
    )


def filter_seasons(
    m: DataFrame, d: DataFrame, seasons: Sequence[str] = DEFAULT_SLICER_SEASONS
) -> tuple[DataFrame, DataFrame]:
    """The season slicer: match rows of ``seasons`` and the rows of ``d`` for those matches.

    ``d`` holds balls, or better their sums per match, which are far fewer
    rows to join. A semi join keeps each row once however many match rows its
    id has.
    """
    picked = m.filter(F.col("season").isin(*seasons))
    return picked, d.join(picked.select("match_id"), "match_id", "left_semi")


def season_sliced_team_performance(m: DataFrame, seasons=DEFAULT_SLICER_SEASONS) -> DataFrame:
    """Team leaderboard over the match rows of the picked seasons."""
    return team_performance(m.filter(F.col("season").isin(*seasons)))


def season_sliced_toss_impact(m: DataFrame, seasons=DEFAULT_SLICER_SEASONS) -> DataFrame:
    """Toss impact over the match rows of the picked seasons."""
    return toss_impact(m.filter(F.col("season").isin(*seasons)))


def season_sliced_tournament_totals(
    m: DataFrame, d: DataFrame, seasons=DEFAULT_SLICER_SEASONS
) -> DataFrame:
    """Headline cards summed over the season trends rows of the picked seasons."""
    return tournament_totals(season_trends(m.filter(F.col("season").isin(*seasons)), d))


def season_sliced_orange_cap(
    m: DataFrame, d: DataFrame, seasons=DEFAULT_SLICER_SEASONS, min_runs: int = 1000
) -> DataFrame:
    """Career batting leaderboard over the balls of the picked seasons' matches."""
    return batting_board(filter_seasons(m, batting_per_match(d), seasons)[1], min_runs)


def season_sliced_purple_cap(
    m: DataFrame, d: DataFrame, seasons=DEFAULT_SLICER_SEASONS, min_wickets: int = 50
) -> DataFrame:
    """Career bowling leaderboard over the balls of the picked seasons' matches."""
    return bowling_board(filter_seasons(m, bowling_per_match(d), seasons)[1], min_wickets)


def season_sliced_venue_insights(
    m: DataFrame, d: DataFrame, seasons=DEFAULT_SLICER_SEASONS, min_matches: int = 10
) -> DataFrame:
    """Venue insights over the picked seasons' match rows and their balls."""
    return venue_insights(m.filter(F.col("season").isin(*seasons)), d, min_matches)
