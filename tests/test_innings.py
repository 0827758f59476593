"""Innings statistics against hand-worked rows and a plain version that goes ball by ball."""

from __future__ import annotations

import os
from collections import defaultdict
from fractions import Fraction

import pytest

from wicketlake.functions.schemas import DELIVERIES_DDL, DELIVERY_COLUMNS
from wicketlake.plans import innings, players

NOT_BOWLERS = ("run out", "retired hurt", "obstructing the field")


def rate(top, bottom):
    """Rounded half up to two places."""
    if not bottom:
        return None
    return float(int(Fraction(top * 100, bottom) + Fraction(1, 2))) / 100


def ball(number, over, **values):
    """A made-up legal ball of match 1, innings 1; ``values`` replaces its columns."""
    row = dict(
        delivery_id=number, match_id=1, inning=1, batting_team="Ants", bowling_team="Bees", over=over, ball=number, batter="Ann", bowler="Bob",
        non_striker="Amy", batsman_runs=0, extra_runs=0, total_runs=0, is_wicket=0, dismissal_kind=None, player_dismissed=None, fielder=None, extra_type=None,
    )
    return tuple((row | values)[c] for c in DELIVERY_COLUMNS)


def table(spark, balls):
    return spark.createDataFrame(balls, DELIVERIES_DDL).repartition(3)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


@pytest.fixture(scope="module")
def chase(spark):
    """Match 1: 5 runs, then a chase whose first over is a lone wide; match 2 chases without a first innings."""
    wide = dict(total_runs=1, extra_runs=1, extra_type="wides")
    balls = [ball(1, 0, total_runs=4), ball(2, 0, total_runs=1), ball(3, 2, is_wicket=1), ball(3, 2, is_wicket=1), ball(4, None, total_runs=6)]
    balls += [ball(5, 0, inning=2, **wide), ball(6, 1, inning=2, total_runs=None), ball(7, 1, inning=2, total_runs=6, is_wicket=1)]
    return table(spark, [*balls, ball(8, 0, match_id=2, inning=2, total_runs=3)])


def test_progress_over_by_over(chase):
    assert rows(innings.innings_progress(chase)) == sorted([
        (1, 1, 0, 5, 0, 5, 0, 2, 15.0, None, None),
        (1, 1, 2, 0, 1, 5, 1, 3, 10.0, None, None),
        # No legal ball yet, so there is no run rate; 5 to get off 120 balls.
        (1, 2, 0, 1, 0, 1, 0, 0, None, 5, 0.25),
        (1, 2, 1, 6, 1, 7, 1, 2, 21.0, 0, 0.0),
        (2, 2, 0, 3, 0, 3, 0, 1, 18.0, None, None),
    ], key=str)


def test_no_required_rate_without_balls_left(spark):
    full = [ball(1, 0, total_runs=200)] + [ball(n, n // 6, inning=2) for n in range(6, 126)]
    last = [r for r in innings.innings_progress(table(spark, full)).collect() if r["inning"] == 2 and r["over"] >= 19]
    assert [(r["legal_balls"], r["runs_needed"], r["required_rate"]) for r in last] == [(114, 201, 201.0), (120, 201, None)]


def test_chase_win_rates(spark):
    balls = [ball(n, 0, match_id=n, total_runs=100 + n) for n in range(1, 6)] + [ball(10 + n, n % 2, match_id=n, inning=2) for n in range(1, 6)]
    results = {1: "wickets", 2: "runs", 3: "runs", 4: "tie", 5: "wickets"}
    m = spark.createDataFrame([*results.items(), (1, "wickets")], "match_id long, result string")
    found = rows(innings.chase_win_rates(m, table(spark, balls)))
    # Matches 1, 3 and 5 stand after over 1 and match 2 after over 0; all need 5.1 to 5.3 an over.
    assert found == [(0, 0, 5, 1, 0, 0.0), (1, 0, 5, 3, 2, 66.67)]


def test_chases_of_each_over_add_up(spark, sf001):
    m, d = (spark.read.parquet(os.path.join(sf001, f"{t}.parquet")) for t in ("cricket_matches", "deliveries"))
    decided = m.where("result in ('runs', 'wickets')").select("match_id").distinct()
    positions = innings.innings_progress(d).where("inning = 2 and required_rate is not null").join(decided, "match_id").groupBy("over").count()
    assert rows(innings.chase_win_rates(m, d).groupBy("over").sum("chases")) == rows(positions)


def test_batter_out_without_facing(spark):
    run_out = dict(is_wicket=1, dismissal_kind="run out", player_dismissed="Amy", fielder="Cy")
    balls = [ball(1, 0, batsman_runs=4), ball(2, 0, **run_out), ball(3, 1, non_striker=None, player_dismissed="Eve", batsman_runs=None)]
    assert rows(innings.batting_scorecards(table(spark, balls))) == [
        (1, 1, "Amy", 0, 0, 0, 0, None, True, "run out", "Bob", "Cy"),
        (1, 1, "Ann", 4, 3, 1, 0, 133.33, False, None, None, None),
        (1, 1, "Eve", 0, 0, 0, 0, None, False, None, None, None),
    ]


def test_maidens_of_shared_overs(spark):
    """Bob bowls over 0 alone; over 1 is shared with Cy; over 2 has byes, over 3 a wide."""
    balls = [ball(n, n // 6) for n in range(18)] + [ball(18 + n, 3) for n in range(6)]
    balls[8] = ball(8, 1, bowler="Cy", is_wicket=1, dismissal_kind="bowled")
    balls[13] = ball(13, 2, extra_runs=4, total_runs=4, extra_type="byes")
    balls.append(ball(24, 3, extra_runs=1, extra_type="wides"))
    assert rows(innings.bowling_scorecards(table(spark, balls))) == [
        (1, 1, "Bob", 23, 2, 1, 0, 1, 0, 0.26),
        (1, 1, "Cy", 1, 0, 0, 1, 0, 0, 0.0),
    ]


def test_pairs_that_come_together_again(spark):
    balls = [ball(1, 0, total_runs=1), ball(2, 0, batter="Amy", non_striker="Ann", batsman_runs=4, total_runs=4, is_wicket=1)]
    balls += [ball(3, 1, batter="Cat", total_runs=2), ball(4, 1, batter="Ann", batsman_runs=None, total_runs=None), ball(5, 1, batter="Amy"), ball(6, 1, batter=None)]
    assert rows(innings.partnerships(table(spark, balls))) == [(1, 1, "Amy", "Ann", 1, 5, 3, 4, 0), (1, 1, "Amy", "Cat", 2, 2, 1, 0, 0)]


def test_leaderboard_positions(spark):
    board = spark.createDataFrame([(None, 1, 50, 0, 0, 1.0), ("Zed", 1, 50, 0, 0, 2.0), ("Ann", 2, 50, 0, 0, 3.0), ("Bob", 3, 90, 1, 2, None)], "batter string, matches_played long, total_runs long, fours long, sixes long, strike_rate double")
    found = players.leaderboard_positions(board)
    assert found.columns == ["position", *board.columns]
    assert [tuple(r) for r in found.collect()] == [(1, "Bob", 3, 90, 1, 2, None), (2, "Ann", 2, 50, 0, 0, 3.0), (3, "Zed", 1, 50, 0, 0, 2.0), (4, None, 1, 50, 0, 0, 1.0)]


def plain_cards(balls):
    """Batting cards, bowling cards, partnerships and match-ups of whole tables, ball by ball."""
    games = defaultdict(list)
    for b in {b["delivery_id"]: b for b in balls}.values():
        games[b["match_id"], b["inning"]].append(b)
    order = lambda b: (-1 if b["over"] is None else b["over"], b["ball"], b["delivery_id"])
    total = lambda values: sum(v for v in values if v is not None)
    charged = lambda b: total([b["batsman_runs"] + (b["extra_runs"] if b["extra_type"] in ("wides", "noballs") else 0)] if b["batsman_runs"] is not None and (b["extra_type"] not in ("wides", "noballs") or b["extra_runs"] is not None) else [])
    legal = lambda b: b["extra_type"] not in ("wides", "noballs")
    credited = lambda b: b["is_wicket"] == 1 and b["dismissal_kind"] is not None and b["dismissal_kind"] not in NOT_BOWLERS
    batting, bowling, pairs, met = [], [], [], defaultdict(list)
    for key, game in games.items():
        game.sort(key=order)
        for name in {b[c] for b in game for c in ("batter", "non_striker", "player_dismissed")} - {None}:
            faced = [b["batsman_runs"] for b in game if b["batter"] == name]
            outs = [b for b in game if b["is_wicket"] == 1 and b["player_dismissed"] == name]
            how = [outs[-1][c] for c in ("dismissal_kind", "bowler", "fielder")] if outs else [None] * 3
            batting.append((*key, name, total(faced), len(faced), faced.count(4), faced.count(6), rate(100 * total(faced), len(faced)), bool(outs), *how))
        for name in {b["bowler"] for b in game}:
            own = [b for b in game if b["bowler"] == name]
            overs = [[b for b in game if b["over"] == o] for o in {b["over"] for b in own} - {None}]
            maidens = sum(all(b["bowler"] == name for b in o) and sum(map(legal, o)) >= 6 and not sum(map(charged, o)) for o in overs)
            kinds = [b["extra_type"] for b in own]
            runs, count = sum(map(charged, own)), sum(map(legal, own))
            bowling.append((*key, name, count, maidens, runs, sum(map(credited, own)), kinds.count("wides"), kinds.count("noballs"), rate(6 * runs, count)))
        fallen, stands = 0, {}
        for b in game:
            met[b["batter"], b["bowler"]].append(b)
            if b["batter"] is not None and b["non_striker"] is not None and b["batter"] != b["non_striker"]:
                stands.setdefault(tuple(sorted((b["batter"], b["non_striker"]))), (fallen + 1, []))[1].append(b)
            fallen += b["is_wicket"] == 1
        for pair, (wicket, own) in stands.items():
            pairs.append((*key, *pair, wicket, total(b["total_runs"] for b in own), len(own), *(total(b["batsman_runs"] for b in own if b["batter"] == p) for p in pair)))
    matchups = []
    for (batter, bowler), own in met.items():
        hits = [b["batsman_runs"] for b in own]
        outs = sum(credited(b) and batter is not None and b["player_dismissed"] == batter for b in own)
        matchups.append((batter, bowler, len({b["match_id"] for b in own}), len(own), total(hits), hits.count(4), hits.count(6), outs, rate(100 * total(hits), len(own)), rate(total(hits), outs)))
    return [sorted(t, key=str) for t in (batting, bowling, pairs, matchups)]


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_cards_of_whole_tables(spark, data_root, folder):
    d = spark.read.parquet(os.path.join(data_root, folder, "deliveries.parquet"))
    found = [rows(f(d)) for f in (innings.batting_scorecards, innings.bowling_scorecards, innings.partnerships, innings.batter_bowler_matchups)]
    assert found == plain_cards([r.asDict() for r in d.collect()])
