"""KPI edge cases on small made-up tables, with the expected values worked out by hand."""

from __future__ import annotations

import datetime

import pytest

from wicketlake.functions.schemas import DELIVERIES_DDL, DELIVERY_COLUMNS, MATCHES_DDL, MATCH_COLUMNS
from wicketlake.plans import phases, players


def _match(mid, **kw):
    row = dict.fromkeys(MATCH_COLUMNS)
    row.update(match_id=mid, season="2020", date=datetime.date(2020, 4, 1), team1="A", team2="B",
               result="no result")
    row.update(kw)
    return tuple(row[c] for c in MATCH_COLUMNS)


_next_id = iter(range(1, 10**6))


def _ball(mid, **kw):
    row = dict.fromkeys(DELIVERY_COLUMNS)
    row.update(delivery_id=next(_next_id), match_id=mid, inning=1, batting_team="A", bowling_team="B",
               over=0, ball=1, batter="X", bowler="Y", batsman_runs=0, extra_runs=0, total_runs=0,
               is_wicket=0)
    row.update(kw)
    return tuple(row[c] for c in DELIVERY_COLUMNS)


def _both(spark, matches, balls):
    # Made-up match and ball rows for the edge cases below.
    m = spark.createDataFrame(matches, MATCHES_DDL)
    d = spark.createDataFrame(balls, DELIVERIES_DDL)
    return m, d


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_wicket_ties_go_to_lower_rounded_economy(spark):
    balls = [
        _ball(1, bowler="P", is_wicket=1, dismissal_kind="bowled", total_runs=6),
        _ball(1, bowler="Q", is_wicket=1, dismissal_kind="Caught", total_runs=4),
        _ball(1, bowler="R", is_wicket=1, dismissal_kind=None),
        _ball(1, bowler="S", extra_type="wides", extra_runs=1, total_runs=1),
    ]
    m, d = _both(spark, [_match(1)], balls)
    assert _rows(players.purple_cap_by_season(m, d)) == [("2020", "Q", 1, 1, 24.0)]
    board = {r.bowler: r for r in players.purple_cap(d, 0).collect()}
    assert board["S"].economy_rate is None and board["R"].wickets == 0


def test_minimums_and_phase_boundaries(spark):
    balls = []
    for over in (5, 6, 14, 15, 19):
        balls.append(_ball(1, over=over, batter=f"O{over}", batsman_runs=300, total_runs=300))
    balls.append(_ball(1, over=0, batter="Low", batsman_runs=299, total_runs=299))
    m, d = _both(spark, [_match(1)], balls)
    pp = _rows(phases.powerplay_batting_stats(d))
    death = _rows(phases.death_overs_batting_stats(d))
    assert [r[0] for r in pp] == ["O5"]
    assert sorted(r[0] for r in death) == ["O15", "O19"]
