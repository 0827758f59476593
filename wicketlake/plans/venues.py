"""Venue insights: who wins where, and typical innings totals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wicketlake.functions.measures import count_where, percentage, ratio


def innings_totals(d: DataFrame) -> DataFrame:
    """Per match_id: total runs of innings 1 and of innings 2 (NULL when absent).

    Later innings (super overs) are ignored.  Aggregating before the join
    with matches shrinks the join input to one row per match.
    """
    return (
        d.filter(F.col("inning").isin(1, 2))
        .groupBy("match_id")
        .agg(
            F.sum(F.when(F.col("inning") == 1, F.col("total_runs"))).cast("long").alias("first_total"),
            F.sum(F.when(F.col("inning") == 2, F.col("total_runs"))).cast("long").alias("second_total"),
        )
    )


def venue_insights(m: DataFrame, d: DataFrame, min_matches: int = 10) -> DataFrame:
    """Per (venue, city) with at least ``min_matches`` match rows.

    Wins by runs count as batting first and wins by wickets as chasing, each
    as a share of all matches (ties and no results stay in the denominator).
    Average innings totals are exact means rounded to one place; a group with
    a NULL venue or city gets NULL averages.  Spellings are not merged.
    """
    rows = m.select("match_id", "venue", "city", "result").join(innings_totals(d), "match_id", "left")
    groups = rows.groupBy("venue", "city").agg(
        F.count(F.lit(1)).alias("total_matches"),
        count_where(F.col("result") == "runs").alias("won_batting_first"),
        count_where(F.col("result") == "wickets").alias("won_chasing"),
        F.sum("first_total").alias("first_sum"),
        F.count("first_total").alias("first_n"),
        F.sum("second_total").alias("second_sum"),
        F.count("second_total").alias("second_n"),
    ).filter(F.col("total_matches") >= min_matches)
    keyed = F.col("venue").isNotNull() & F.col("city").isNotNull()
    return groups.select(
        "venue",
        "city",
        "total_matches",
        "won_batting_first",
        "won_chasing",
        percentage("won_batting_first", "total_matches").alias("bat_first_win_pct"),
        percentage("won_chasing", "total_matches").alias("chase_win_pct"),
        F.when(keyed, ratio("first_sum", "first_n", 1)).alias("avg_1st_innings_score"),
        F.when(keyed, ratio("second_sum", "second_n", 1)).alias("avg_2nd_innings_score"),
    ).orderBy(
        F.col("total_matches").desc_nulls_first(),
        F.col("venue").asc_nulls_last(),
        F.col("city").asc_nulls_last(),
    )
