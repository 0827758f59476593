"""Report queries on a few made-up matches, against rows worked out by hand."""

from __future__ import annotations

import re

import pytest
from wicketlake.plans import dashboard, margins, seasons

MATCHES = (
    "match_id long, season string, team1 string, team2 string, toss_winner string, toss_decision string, "
    "winner string, result string, result_margin int, venue string, city string, stage string, date date"
)
BALLS = (
    "match_id long, inning int, batting_team string, ball int, batter string, bowler string, batsman_runs int, "
    "extra_runs int, total_runs int, is_wicket int, dismissal_kind string, extra_type string"
)


@pytest.fixture(scope="module")
def m(spark):
    """Match 3 is a tie whose row is repeated, 5 has no season or venue, 6 is a final without a margin."""
    tie = (3, "2024", "Ants", "Cats", "Ants", "field", None, "tie", None, "Park", "Y", None, None)
    return spark.createDataFrame([
        (1, "2024", "Ants", "Bees", "Ants", "bat", "Ants", "runs", 3, "Oval", "X", None, None),
        (2, "2024", "Bees", "Cats", "Cats", "field", "Cats", "wickets", 1, "Oval", "X", None, None),
        tie,
        tie,
        (4, "2025", "Ants", "Bees", "Bees", "bat", "Bees", "runs", 30, "Park", "Y", None, None),
        (5, None, "Bees", "Ants", "Ants", "bat", "Bees", "wickets", 8, None, None, None, None),
        (6, "2025", "Ants", "Bees", "Bees", "field", "Ants", "runs", None, "Oval", "X", "Final", None),
    ], MATCHES)


@pytest.fixture(scope="module")
def d(spark):
    """Match 9 has balls but no match row; matches 2 and 5 have no balls."""
    return spark.createDataFrame([
        (1, 1, "Ants", 1, "Ann", "Bob", 4, 0, 4, 0, None, None),
        (1, 1, "Ants", 2, "Ann", "Bob", 6, 0, 6, 0, None, None),
        (1, 2, "Bees", 1, "Bob", "Ann", 0, 0, 0, 1, "bowled", None),
        (3, 1, "Ants", 1, "Ann", "Cy", 1, 0, 1, 0, None, None),
        (4, 1, "Ants", 1, "Ann", "Bob", 6, 0, 6, 0, None, None),
        (4, 2, "Bees", 1, "Bob", "Ann", 0, 1, 1, 0, None, "wides"),
        (6, 1, "Ants", 1, "Ann", "Bob", 4, 0, 4, 0, None, None),
        (6, 2, "Bees", 1, "Bob", "Ann", 2, 0, 2, 0, None, None),
        (9, 1, "Ants", 1, "Ann", "Bob", 4, 0, 4, 0, None, None),
    ], BALLS)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_margins(m):
    assert [r["match_id"] for r in margins.largest_wins_by_runs(m).collect()] == [6, 4, 1]
    assert [r["match_id"] for r in margins.largest_wins_by_runs(m, 2).collect()] == [6, 4]
    assert [r["match_id"] for r in margins.largest_wins_by_wickets(m).collect()] == [5, 2]
    assert rows(margins.close_finishes(m)) == [("Ants", "runs", 3, "Oval"), ("Cats", "wickets", 1, "Oval")]


def test_season_slicer(m, d):
    picked = ("2024",)
    assert rows(dashboard.tournament_totals(seasons.season_trends(m, d))) == [(4, 25, 2, 2)]
    assert rows(dashboard.season_sliced_tournament_totals(m, d, picked)) == [(2, 12, 1, 1)]
    assert rows(dashboard.season_sliced_tournament_totals(m, d, ("1999",))) == [(0, 0, 0, 0)]
    assert rows(dashboard.season_sliced_orange_cap(m, d, picked, 0)) == [("Ann", 2, 11, 1, 1, 366.67), ("Bob", 1, 0, 0, 0, 0.0)]
    assert rows(dashboard.season_sliced_purple_cap(m, d, picked, 0)) == [("Ann", 1, 1, 0.0), ("Bob", 1, 0, 30.0), ("Cy", 1, 0, 6.0)]
    assert rows(dashboard.season_sliced_team_performance(m, ("2025",))) == [("Ants", 2, 1, 1, 50.0), ("Bees", 2, 1, 1, 50.0)]
    assert set(rows(dashboard.season_sliced_toss_impact(m, ("2025",)))) == {("bat", 1, 1, 100.0), ("field", 1, 0, 0.0)}


def test_venues(m, d):
    insights = dashboard.season_sliced_venue_insights(m, d, ("2024",), 1)
    assert rows(insights) == [("Oval", "X", 2, 1, 1, 50.0, 50.0, 10.0, 0.0), ("Park", "Y", 2, 0, 0, 0.0, 0.0, 1.0, None)]
    assert rows(dashboard.venue_bias(insights)) == [("Oval", "X", 50.0, 50.0, "neutral"), ("Park", "Y", None, None, "neutral")]
    assert rows(dashboard.top_venues(insights, 1)) == [("Oval", "X", 2)]


def test_quadrants_split_at_the_medians(spark):
    board = spark.createDataFrame([("A", 10, 90.0), ("B", 20, 100.0), ("C", 30, 50.0)], "batter string, total_runs long, strike_rate double")
    assert {r[0]: r[3:] for r in rows(dashboard.batting_quadrants(board))} == {
        "A": (False, True, False),
        "B": (True, True, True),
        "C": (True, False, False),
    }


def test_player_search_ignores_case(spark):
    board = spark.createDataFrame([("Ann KAN",), ("Bob",), (None,)], "batter string")
    assert rows(dashboard.search_players(board, "batter", "kan")) == [("Ann KAN",)]
