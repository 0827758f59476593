"""Document versions, matches under several ids, documents made from the export, and team ratings."""

from __future__ import annotations

import datetime
import json
import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.test_lasting import ball_row, document, match_row, rows
from wicketlake.functions.schemas import DELIVERIES_DDL, MATCHES_DDL
from wicketlake.operators import duplicates, history
from wicketlake.operators.merge import clean_export_matches
from wicketlake.plans import ratings

DAY = lambda n: datetime.datetime(2024, 1, n)


def test_versions_of_a_document(spark):
    old, new = document((1,)), document((2,))
    as_stored = lambda text, i: json.dumps(json.loads(text) | {"match_id": i}, separators=(",", ":"))
    store = spark.createDataFrame([(1, "1.json", old, DAY(10)), (2, "2.json", old, DAY(1))], "match_id long, source_file string, doc string, stored_at timestamp")
    files = [("a", DAY(2), old), ("b", DAY(3), new), ("c", DAY(20), new), ("d", DAY(20), old)]
    accepted = spark.createDataFrame([(1, p, t, as_stored(d, 1)) for p, t, d in files] + [(3, "e", DAY(5), as_stored(new, 3))], "match_id long, path string, modified_at timestamp, doc string")
    found = history.document_history(store, accepted)
    assert rows(found.drop("doc")) == sorted(map(repr, [
        # File a repeats the stored document; b is older than that, so it begins with it; d returns to the old content.
        (1, 1, "1.json", DAY(10), DAY(10)), (1, 2, "b", DAY(10), DAY(20)), (1, 3, "d", DAY(20), None),
        (2, 1, "2.json", DAY(1), None),
        (3, 1, "e", DAY(5), None),
    ]))
    assert {(r["match_id"], r["version"]): r["doc"] for r in found.collect()}[1, 2] == as_stored(new, 1)
    at = lambda time: {r["match_id"]: r["source_file"] for r in history.store_as_of(found, time).collect()}
    assert at(DAY(6)) == {2: "2.json", 3: "e"} and at(DAY(15))[1] == "b" and at(DAY(25))[1] == "d"


def test_one_match_under_several_ids(spark):
    m = spark.createDataFrame([match_row(i, city=str(i)) for i in range(1, 8)] + [match_row(8, date=datetime.date(2024, 1, 1))], MATCHES_DDL)
    game = lambda first, match_id, *runs: [ball_row(first + n, match_id, total_runs=r) for n, r in enumerate(runs)]
    balls = game(0, 3, 1, 2) + game(10, 2, 2, 1) + game(20, 5, 1, 2) + game(30, 4, 1, 2, 2) + game(40, 6, 1, 1, 2) + game(50, 8, 1, 2)
    found = duplicates.duplicate_matches(m, spark.createDataFrame(balls, DELIVERIES_DDL).repartition(3))
    # 4 and 6 repeat other balls, 8 is on another date, 1 and 7 have no balls.
    assert rows(found) == sorted(map(repr, [(3, 2, 2), (5, 2, 2)]))


def test_ratings_balance_wins_and_chances(spark, sf001):
    m = spark.read.parquet(os.path.join(sf001, "cricket_matches.parquet"))
    found = {r["team"]: r for r in ratings.team_ratings(m.union(m)).collect()}
    expected, wins = defaultdict(float), Counter()
    for r in clean_export_matches(m).collect():
        a, b, winner = r["team1"], r["team2"], r["winner"]
        if a and b and a != b and winner in (a, b):
            chance = found[a]["strength"] / (found[a]["strength"] + found[b]["strength"])
            expected[a] += chance
            expected[b] += 1 - chance
            wins[winner] += 1
    assert found.keys() == expected.keys()
    for team, r in found.items():
        assert r["wins"] == wins[team]
        assert wins[team] + 1 == pytest.approx(expected[team] + 2 * r["strength"] / (r["strength"] + 1), abs=1e-6)


def test_ratings_of_made_up_extremes(spark):
    """Ants always win; Cats only play themselves; an old name counts as the new one."""
    games = [match_row(n, winner="Ants") for n in range(50)] + [match_row(60, team1="Cats", team2="Cats", winner="Cats"), match_row(61, winner=None)]
    games.append(match_row(62, team1="Kings XI Punjab", team2="Punjab Kings", winner="Punjab Kings"))
    found = {r["team"]: r for r in ratings.team_ratings(spark.createDataFrame(games, MATCHES_DDL)).collect()}
    assert found.keys() == {"Ants", "Bees"} and found["Ants"]["strength"] > 1 > found["Bees"]["strength"] > 0
    assert ratings.team_ratings(spark.createDataFrame([], MATCHES_DDL)).count() == 0


def test_ratings_of_thousands_of_teams(spark):
    """Each winner has met one loser only, so all pairs are alike."""
    row = spark.createDataFrame([match_row(1)], MATCHES_DDL).drop("match_id", "team1", "team2", "winner")
    name = lambda side: F.concat(F.lit(side), "match_id")
    pairs = spark.range(2600).withColumnRenamed("id", "match_id").select("match_id", name("a").alias("team1"), name("b").alias("team2"), name("a").alias("winner"))
    found = ratings.team_ratings(pairs.crossJoin(row)).groupBy("wins", "matches").agg(F.count("team"), F.min("strength"), F.max("strength")).collect()
    (_, _, losers, *low), (_, _, winners, *high) = sorted(found)
    assert losers == winners == 2600 and low[0] == pytest.approx(low[1]) and high[0] == pytest.approx(high[1]) == pytest.approx(1 / low[0])
    assert high[0] / (high[0] + low[0]) + 2 * high[0] / (high[0] + 1) == pytest.approx(2)
