"""Publishing the sixteen KPI results as named views for SQL and BI clients.

The views outlive the run that made them: their rows are files of a versioned
folder, and the session catalog holds a view of each name over the newest
version. With a shared metastore any client reads them by name; elsewhere a
later session calls :func:`open_views` first.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wicketlake.operators.maintenance import load_counts
from wicketlake.plans import finals, phases, players, seasons, teams, venues
from wicketlake.plans.phases import DEATH_OVERS, POWERPLAY_OVERS
from wicketlake.sources.tables import written
from wicketlake.sources.versions import VersionedFolder

PHASES = {"powerplay": POWERPLAY_OVERS, "death": DEATH_OVERS}


def _phase_columns(sums) -> list[F.Column]:
    """One struct per phase with its sums and the number of balls it had."""
    inside = {phase: F.col("over").between(*overs) for phase, overs in PHASES.items()}
    return [F.struct(*sums(among), F.count_if(among).alias("rows")).alias(phase) for phase, among in inside.items()]


def _phase(per_match: DataFrame, player: str, phase: str) -> DataFrame:
    return per_match.where(F.col(f"{phase}.rows") > 0).select(player, "match_id", f"{phase}.*")


def kpi_results(m: DataFrame, d: DataFrame) -> dict[str, DataFrame]:
    """Every KPI by name, computed from three tables of sums that are written once.

    The balls are read three times whatever the number of views: per batter,
    per bowler and per innings of each match.
    """
    batters = d.groupBy("batter", "match_id").agg(*players.batting_sums(), *_phase_columns(phases.phase_batting_sums))
    bowlers = d.groupBy("bowler", "match_id").agg(*players.bowling_sums(), *_phase_columns(phases.phase_bowling_sums))
    innings = d.groupBy("match_id", "inning", "batting_team", "bowling_team").agg(*seasons.ball_sums(), *_phase_columns(_innings_sums))
    batters, bowlers, innings = (written(df, "view-totals") for df in (batters, bowlers, innings))
    totals = innings.withColumnRenamed("runs", "total_runs")
    per_match = innings.groupBy("match_id").agg(*(F.sum(c).alias(c) for c in ("runs", "fours", "sixes", "legal_balls")))
    powerplay = innings.where("powerplay.rows > 0").select("match_id", "inning", "batting_team", "bowling_team", "powerplay.*")
    return {
        "team_performance": teams.team_performance(m),
        "toss_impact": teams.toss_impact(m),
        "orange_cap": players.batting_board(batters),
        "purple_cap": players.bowling_board(bowlers),
        "venue_insights": venues.venue_insights(m, totals),
        "season_trends": seasons.season_totals(per_match, m),
        "finals_summary": finals.finals_summary(m),
        "champion_league_positions": finals.champion_league_positions(m),
        "orange_cap_by_season": players.season_top_batters(m, batters),
        "purple_cap_by_season": players.season_top_bowlers(m, bowlers),
        "finals_target_analysis": finals.finals_target_analysis(m, totals),
        "highest_powerplay_scores": phases.powerplay_board(m, powerplay),
        "powerplay_batting_stats": phases.phase_batting_board(_phase(batters, "batter", "powerplay"), 300, "powerplay"),
        "powerplay_bowling_stats": phases.phase_bowling_board(_phase(bowlers, "bowler", "powerplay"), 15, "powerplay"),
        "death_overs_batting_stats": phases.phase_batting_board(_phase(batters, "batter", "death"), 300, "death"),
        "death_overs_bowling_stats": phases.phase_bowling_board(_phase(bowlers, "bowler", "death"), 20, "death"),
    }


def _innings_sums(among: F.Column) -> list[F.Column]:
    pick = lambda c: F.sum(F.when(among, F.col(c))).cast("long")
    return [pick("total_runs").alias("runs"), pick("is_wicket").alias("wickets")]


def open_views(spark: SparkSession, root: str) -> list[str]:
    """Put the newest published views under ``root`` into the catalog; returns their names."""
    folder = VersionedFolder(spark, root)
    version = folder.current()
    names = folder.subfolders(folder.version_path(version)) if version else []
    for name in names:
        spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM parquet.`{folder.table_path(version, name)}`")
    return sorted(names)


def publish_kpi_views(spark: SparkSession, m: DataFrame, d: DataFrame, root: str) -> DataFrame:
    """Write every KPI as a table under ``root`` and publish it as the view ``vw_<name>``.

    The new version replaces the last one only when all its tables are
    written; the files that open readers use stay. Returns (view_name, row_count).
    """
    folder = VersionedFolder(spark, root)
    version = folder.next_version()
    with ThreadPoolExecutor(3) as pool:  # the tables are small, so a few jobs run side by side
        list(pool.map(lambda kpi: folder.write(version, f"vw_{kpi[0]}", kpi[1]), kpi_results(m, d).items()))
    folder.commit(version)
    return load_counts([(name, spark.table(name)) for name in open_views(spark, root)]).withColumnRenamed("table_name", "view_name")
