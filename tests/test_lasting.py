"""Lasting tables: runs that go on from each other, views that a later session reads, merges and corrections."""

from __future__ import annotations

import datetime
import json
import os

import pytest
from pyspark.sql import functions as F

from wicketlake import jobs
from wicketlake.functions.schemas import DELIVERIES_DDL, DELIVERY_COLUMNS, MATCH_COLUMNS, MATCHES_DDL
from wicketlake.operators import merge
from wicketlake.plans import views
from wicketlake.sources import landing

FILES = "path string, body string, modified_at timestamp"
NOON = datetime.datetime(2024, 5, 1, 12)


def document(runs=(1,), **info):
    """A made-up match document with one ball per entry of ``runs``."""
    balls = [{"batter": "Ann", "bowler": "Bob", "runs": {"batter": r, "extras": 0, "total": r}} for r in runs]
    info = {"teams": ["Ants", "Bees"], "dates": ["2024-05-01"], "venue": "Oval", "city": "X"} | info
    return json.dumps({"info": info, "innings": [{"team": "Ants", "overs": [{"over": 0, "deliveries": balls}]}]})


def files(spark, **bodies):
    return spark.createDataFrame([(f"{name[1:]}.json", body, NOON) for name, body in bodies.items()], FILES)


def rows(df):
    return sorted(map(repr, map(tuple, df.collect())))


def counts(tables):
    return tuple(df.count() for df in tables)


def test_every_view_equals_its_query(spark, sf001, odd, scratch_dir):
    for folder in (sf001, odd):
        m, d = (spark.read.parquet(os.path.join(folder, f"{t}.parquet")) for t in ("cricket_matches", "deliveries"))
        root = os.path.join(scratch_dir, os.path.basename(folder))
        published = {r["view_name"]: r["row_count"] for r in views.publish_kpi_views(spark, m, d, root).collect()}
        assert len(published) == 16
        later = spark.newSession()
        for view, count in published.items():
            expected = getattr(jobs, view.removeprefix("vw_"))(spark, folder)
            found = later.table(view)
            assert found.columns == expected.columns and found.count() == count
            assert rows(found) == rows(expected), view


def match_row(match_id, **values):
    row = dict.fromkeys(MATCH_COLUMNS) | dict(match_id=match_id, season="2012/13", team1="Ants", team2="Bees", result="runs") | values
    return tuple(row[c] for c in MATCH_COLUMNS)


def ball_row(delivery_id, match_id, **values):
    row = dict.fromkeys(DELIVERY_COLUMNS) | dict(delivery_id=delivery_id, match_id=match_id, inning=1, over=0, ball=1, is_wicket=0, total_runs=1) | values
    return tuple(row[c] for c in DELIVERY_COLUMNS)


def test_merge_prefers_the_store(spark):
    store_m = spark.createDataFrame([match_row(1, season="2024")], MATCHES_DDL)
    store_d = spark.createDataFrame([ball_row(1, 1), ball_row(2, 1)], DELIVERIES_DDL)
    old = match_row(2, team1="Delhi Daredevils", winner="", venue="Eden Gardens", date=datetime.date(2012, 4, 1))
    export_m = spark.createDataFrame([match_row(1), old, old, match_row(3, city="Y")], MATCHES_DDL)
    export_d = spark.createDataFrame([ball_row(1, 1, total_runs=50), ball_row(2, 2, batting_team="Delhi Daredevils"), ball_row(2, 2, batting_team="Delhi Daredevils"), ball_row(3, 2, total_runs=None), ball_row(4, 8)], DELIVERIES_DDL)
    merged = merge.merge_export(store_m, store_d, export_m, export_d)
    found = {r["match_id"]: r for r in merge.merge_summary(merged.matches, merged.deliveries).collect()}
    assert {i: (r["source"], r["season"], r["delivery_rows"], r["runs"]) for i, r in found.items()} == {1: ("store", "2024", 2, 2), 2: ("export", "2012", 2, 1), 3: ("export", "2012/13", 0, 0)}
    assert (found[2]["team1"], found[2]["winner"], found[2]["city"], found[3]["city"]) == ("Delhi Capitals", None, "Kolkata", "Y")
    balls = merged.deliveries.collect()
    assert len({r["delivery_id"] for r in balls}) == len(balls) == 4
    assert {r["batting_team"] for r in balls if r["match_id"] == 2} == {"Delhi Capitals", None}
    assert [r["delivery_id"] for r in merged.set_aside.collect()] == [4]


def test_empty_files_are_found_by_name(spark, scratch_dir):
    names = {"1.json": "{}", "2.json": "", "a b+c%20é.json": "", "d e+f%.json": "{}", "3.txt": "", "4.JSON": ""}
    for name, body in names.items():
        with open(os.path.join(scratch_dir, name), "w", encoding="utf-8") as out:
            out.write(body)
    found = landing.read_landing_folder(spark, scratch_dir)
    assert {(r["path"], r["body"], r["size_bytes"]) for r in found.collect()} == {(n, b, len(b)) for n, b in names.items() if n.endswith(".json")}
    assert found.where("modified_at is null").count() == 0
