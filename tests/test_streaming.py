"""Streams match their batch counterparts whatever the batching and restarts."""

from __future__ import annotations

import datetime
import json
import os

import pytest
from wicketlake.plans.seasons import season_trends
from wicketlake.streaming.ingest import StreamingRawStore, StreamingWarehouse
from wicketlake.streaming.trends import SeasonTrendsStream


def _rows(df):
    return sorted(map(repr, (tuple(r) for r in df.collect())))


def _write_parts(df, folder, parts):
    """Write ``df`` as ``parts`` Parquet files, one sub-write each, in order."""
    for i, part in enumerate(parts):
        df.filter(part).coalesce(1).write.parquet(os.path.join(folder, f"tmp{i}"))
        (src,) = [f for f in os.listdir(os.path.join(folder, f"tmp{i}")) if f.endswith(".parquet")]
        os.rename(os.path.join(folder, f"tmp{i}", src), os.path.join(folder, f"part-{i:03d}.parquet"))


def _match_file(path, minute, runs):
    # A made-up match file with one ball.
    ball = {"batter": "A", "bowler": "B", "non_striker": "C", "runs": {"batter": runs, "extras": 0, "total": runs}}
    doc = {"info": {"teams": ["X", "Y"]}, "innings": [{"team": "X", "overs": [{"over": 0, "deliveries": [ball]}]}]}
    return path, json.dumps(doc), 1, datetime.datetime(2020, 1, 1, 0, minute)


def test_a_stopped_batch_is_invisible_and_runs_again(spark, scratch_dir, monkeypatch):
    files = "path string, body string, size_bytes bigint, modified_at timestamp"
    wh = StreamingWarehouse(spark, os.path.join(scratch_dir, "wh"))
    wh.start_from(spark.createDataFrame([], "match_id bigint, source_file string, doc string"))
    wh._write_batch(spark.createDataFrame([_match_file("1.json", 1, 4)], files), 0)
    second = spark.createDataFrame([_match_file("1.json", 2, 6), ("01.json", '{"info": {"teams": 3}}', 1, datetime.datetime(2020, 1, 2))], files)
    with monkeypatch.context() as patch:
        patch.setattr(wh.ball_rows, "write_batch", lambda rows, batch_id: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            wh._write_batch(second, 1)
    assert [r.total_runs for r in wh.deliveries().collect()] == [4] and wh.matches().count() == 1
    assert wh.compact() == 0
    for _ in range(2):  # the second time it is committed already
        wh._write_batch(second, 1)
        # The newest file does not load, so the newest that does counts.
        assert [r.total_runs for r in wh.deliveries().collect()] == [6] and wh.matches().count() == 1
