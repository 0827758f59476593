"""Merging an older flat export with the tables built from the raw store."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wicketlake.functions.cleaning import impute_city, normalize_team
from wicketlake.functions.schemas import DELIVERY_COLUMNS, MATCH_COLUMNS
from wicketlake.operators.balls import distinct_by_match
from wicketlake.operators.maintenance import TEAM_COLUMNS, normalize_delivery_teams
from wicketlake.sources.tables import written


@dataclass
class MergedTables:
    """Matches with their ``source``, all balls, and the export's balls that no match claims."""

    matches: DataFrame
    deliveries: DataFrame
    set_aside: DataFrame


def clean_export_matches(m: DataFrame) -> DataFrame:
    """The export's match rows in the form of the warehouse: each once, current team names, season and city filled."""
    season = F.coalesce(F.year("date").cast("string"), F.col("season"))
    fixes = {c: normalize_team(c) for c in TEAM_COLUMNS} | {"city": impute_city("city", "venue"), "season": season}
    return m.select(*MATCH_COLUMNS).distinct().withColumns(fixes)


def merge_export(store_m: DataFrame, store_d: DataFrame, export_m: DataFrame, export_d: DataFrame) -> MergedTables:
    """One warehouse from the store's tables and an older export; a match in both comes from the store alone.

    Repeated export rows are copies. The export's balls keep their order and
    get ids above the store's, so every ball id is unique. Balls whose match is
    in neither table are set aside. The export's balls are dealt by match once,
    told apart by where their match comes from, and written for both uses.
    """
    extra = clean_export_matches(export_m).join(store_m.select("match_id"), "match_id", "left_anti")
    matches = store_m.select(*MATCH_COLUMNS, F.lit("store").alias("source")).union(extra.select(*MATCH_COLUMNS, F.lit("export").alias("source")))
    balls = distinct_by_match(normalize_delivery_teams(export_d.select(*DELIVERY_COLUMNS)))
    balls = written(balls.join(matches.select("match_id", "source").distinct(), "match_id", "left").where("source is null or source = 'export'"), "export-balls")
    above = store_d.agg(F.coalesce(F.max("delivery_id"), F.lit(0))).scalar() - export_d.agg(F.min("delivery_id")).scalar() + 1
    renumbered = balls.where("source is not null").withColumn("delivery_id", F.col("delivery_id") + above)
    return MergedTables(
        matches=matches,
        deliveries=store_d.select(*DELIVERY_COLUMNS).union(renumbered.select(*DELIVERY_COLUMNS)),
        set_aside=balls.where("source is null").select(*DELIVERY_COLUMNS),
    )


def merge_summary(matches: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Each match with the number of its balls and their runs, 0 without balls."""
    sums = deliveries.groupBy("match_id").agg(F.count(F.lit(1)).alias("delivery_rows"), F.sum("total_runs").alias("runs"))
    return matches.join(sums, "match_id", "left").na.fill(0, ["delivery_rows", "runs"])
