"""Match margins: biggest wins and close finishes (top-k reports)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def largest_wins_by_runs(m: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` biggest wins by runs, full match rows (NULL margins first)."""
    return (
        m.filter(F.col("result") == "runs")
        .orderBy(F.col("result_margin").desc_nulls_first(), F.col("match_id").asc())
        .limit(n)
    )


def largest_wins_by_wickets(m: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` biggest wins by wickets, full match rows (NULL margins first)."""
    return (
        m.filter(F.col("result") == "wickets")
        .orderBy(F.col("result_margin").desc_nulls_first(), F.col("match_id").asc())
        .limit(n)
    )


def close_finishes(m: DataFrame, max_runs: int = 3, wickets: int = 1, n: int = 10) -> DataFrame:
    """The first ``n`` matches by match_id won by at most ``max_runs`` runs or
    by exactly ``wickets`` wickets."""
    close = ((F.col("result") == "runs") & (F.col("result_margin") <= max_runs)) | (
        (F.col("result") == "wickets") & (F.col("result_margin") == wickets)
    )
    return (
        m.filter(close)
        .orderBy(F.col("match_id").asc())
        .limit(n)
        .select("winner", "result", "result_margin", "venue")
    )
