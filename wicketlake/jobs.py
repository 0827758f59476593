"""Runnable jobs: one function per query, each taking ``(spark, folder)``.

``folder`` holds the input tables as ``<name>.parquet`` (see
:mod:`wicketlake.sources.tables`).  Every job reads whole tables and returns
a DataFrame without collecting it; jobs that write (ingest, warehouse
builds, streams) write under the session's shared work folder.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wicketlake.operators import backfill, build, compare, constraints, documents, duplicates, history, maintenance, merge
from wicketlake.plans import dashboard, finals, innings, margins, phases, players, ratings, seasons, teams, venues, views
from wicketlake.sources import landing, rawstore, refresh, warehouse
from wicketlake.sources.tables import new_run_folder, read_table, table_path, work_root, written
from wicketlake.streaming import files as stream_files
from wicketlake.streaming import health as streaming_health
from wicketlake.streaming import ingest as streaming_ingest
from wicketlake.streaming import trends as streaming_trends


def _matches(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "cricket_matches")


def _deliveries(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "deliveries")


# KPI queries over the flat export.
def team_performance(spark, folder):
    return teams.team_performance(_matches(spark, folder))


def toss_impact(spark, folder):
    return teams.toss_impact(_matches(spark, folder))


def team_performance_per_season(spark, folder):
    return teams.team_performance_per_season(_matches(spark, folder))


def toss_impact_per_season(spark, folder):
    return teams.toss_impact_per_season(_matches(spark, folder))


def orange_cap(spark, folder):
    return players.orange_cap(_deliveries(spark, folder))


def purple_cap(spark, folder):
    return players.purple_cap(_deliveries(spark, folder))


def orange_cap_by_season(spark, folder):
    return players.orange_cap_by_season(_matches(spark, folder), _deliveries(spark, folder))


def purple_cap_by_season(spark, folder):
    return players.purple_cap_by_season(_matches(spark, folder), _deliveries(spark, folder))


def venue_insights(spark, folder):
    return venues.venue_insights(_matches(spark, folder), _deliveries(spark, folder))


def season_trends(spark, folder):
    return seasons.season_trends(_matches(spark, folder), _deliveries(spark, folder))


def finals_summary(spark, folder):
    return finals.finals_summary(_matches(spark, folder))


def champion_league_positions(spark, folder):
    return finals.champion_league_positions(_matches(spark, folder))


def team_ratings(spark, folder):
    return ratings.team_ratings(_matches(spark, folder))


def league_table(spark, folder):
    return finals.league_table(_matches(spark, folder))


def finals_target_analysis(spark, folder):
    return finals.finals_target_analysis(_matches(spark, folder), _deliveries(spark, folder))


def highest_powerplay_scores(spark, folder):
    return phases.highest_powerplay_scores(_matches(spark, folder), _deliveries(spark, folder))


def powerplay_batting_stats(spark, folder):
    return phases.powerplay_batting_stats(_deliveries(spark, folder))


def powerplay_bowling_stats(spark, folder):
    return phases.powerplay_bowling_stats(_deliveries(spark, folder))


def death_overs_batting_stats(spark, folder):
    return phases.death_overs_batting_stats(_deliveries(spark, folder))


def death_overs_bowling_stats(spark, folder):
    return phases.death_overs_bowling_stats(_deliveries(spark, folder))


def largest_wins_by_runs(spark, folder):
    return margins.largest_wins_by_runs(_matches(spark, folder))


def largest_wins_by_wickets(spark, folder):
    return margins.largest_wins_by_wickets(_matches(spark, folder))


def close_finishes(spark, folder):
    return margins.close_finishes(_matches(spark, folder))


def orange_cap_top_n(spark, folder):
    work_root(spark)  # the positions are checkpointed there
    return players.leaderboard_positions(orange_cap(spark, folder))


# Each innings ball by ball.
def innings_progress(spark, folder):
    return innings.innings_progress(_deliveries(spark, folder))


def chase_win_rates(spark, folder):
    return innings.chase_win_rates(_matches(spark, folder), _deliveries(spark, folder))


def batting_scorecards(spark, folder):
    return innings.batting_scorecards(_deliveries(spark, folder))


def bowling_scorecards(spark, folder):
    return innings.bowling_scorecards(_deliveries(spark, folder))


def partnerships(spark, folder):
    return innings.partnerships(_deliveries(spark, folder))


def batter_bowler_matchups(spark, folder):
    return innings.batter_bowler_matchups(_deliveries(spark, folder))


# Report measures.
def tournament_totals(spark, folder):
    return dashboard.tournament_totals(season_trends(spark, folder))


def toss_outcome_split(spark, folder):
    return dashboard.toss_outcome_split(toss_impact(spark, folder))


def search_orange_cap(spark, folder):
    return dashboard.search_orange_cap(_deliveries(spark, folder))


def search_purple_cap(spark, folder):
    return dashboard.search_purple_cap(_deliveries(spark, folder))


def batting_quadrants(spark, folder):
    return dashboard.batting_quadrants(orange_cap(spark, folder))


def approx_batting_quadrants(spark, folder):
    return dashboard.approx_batting_quadrants(orange_cap(spark, folder))


def venue_bias(spark, folder):
    return dashboard.venue_bias(venue_insights(spark, folder))


def top_venues(spark, folder):
    return dashboard.top_venues(venue_insights(spark, folder))


def season_sliced_team_performance(spark, folder):
    return dashboard.season_sliced_team_performance(_matches(spark, folder))


def season_sliced_toss_impact(spark, folder):
    return dashboard.season_sliced_toss_impact(_matches(spark, folder))


def season_sliced_tournament_totals(spark, folder):
    return dashboard.season_sliced_tournament_totals(_matches(spark, folder), _deliveries(spark, folder))


def season_sliced_orange_cap(spark, folder):
    return dashboard.season_sliced_orange_cap(_matches(spark, folder), _deliveries(spark, folder))


def season_sliced_purple_cap(spark, folder):
    return dashboard.season_sliced_purple_cap(_matches(spark, folder), _deliveries(spark, folder))


def season_sliced_venue_insights(spark, folder):
    return dashboard.season_sliced_venue_insights(_matches(spark, folder), _deliveries(spark, folder))


# Landing folder and raw store.  ``match_files`` stands for the landing
# folder and ``raw_docs`` for the store before the run.
def _files(spark, folder):
    return read_table(spark, folder, "match_files")


def read_match_files(spark, folder):
    return landing.read_match_files(_files(spark, folder))


def assign_match_ids(spark, folder):
    return landing.assign_match_ids(_files(spark, folder))


def ingest_rejects(spark, folder):
    return landing.ingest_rejects(_files(spark, folder))


def ingest_id_conflicts(spark, folder):
    return landing.ingest_id_conflicts(_files(spark, folder))


def _ingest(spark, folder):
    return rawstore.ingest_match_files(
        spark,
        _files(spark, folder),
        new_run_folder(spark, "raw_store"),
        initial_store=read_table(spark, folder, "raw_docs"),
    )


def ingest_match_files(spark, folder):
    return _ingest(spark, folder).store.select("match_id", "source_file", "doc")


def ingest_audit(spark, folder):
    return _ingest(spark, folder).audit


# Stored documents to warehouse tables.
def _raw(spark, folder):
    return read_table(spark, folder, "raw_docs")


def parse_rejects(spark, folder):
    return documents.parse_rejects(_raw(spark, folder))


def build_matches(spark, folder):
    return build.build_matches(documents.loadable_documents(_raw(spark, folder)))


def build_deliveries(spark, folder):
    work_root(spark)  # the dense ids are checkpointed there
    return build.build_deliveries(documents.loadable_documents(_raw(spark, folder)))


def build_warehouse(spark, folder):
    return warehouse.build_warehouse(spark, _raw(spark, folder), new_run_folder(spark, "warehouse"))


def season_trends_from_raw_docs(spark, folder):
    docs = documents.loadable_documents(_raw(spark, folder))
    season = build.date_and_season(F.col("info"))[0].alias("season")
    per_match = build.flatten_deliveries(docs, season).groupBy("match_id", "season").agg(*seasons.ball_sums())
    return seasons.season_board(per_match.withColumn("copies", F.lit(1)))


def team_performance_from_raw_docs(spark, folder):
    docs = documents.loadable_documents(_raw(spark, folder))
    return teams.team_performance(build.build_matches(docs))


# Checks and maintenance of the flat tables.
def warehouse_constraint_check(spark, folder):
    return constraints.warehouse_constraint_check(_matches(spark, folder), _deliveries(spark, folder))


def quarantine_violations(spark, folder):
    """List every violation, and write both tables split by status; the clean parts can be loaded together."""
    m, d = _matches(spark, folder), _deliveries(spark, folder)
    violations = written(constraints.quarantine_violations(m, d), "violations")
    out = new_run_folder(spark, "quarantine")
    # One pass writes the parts of a table: <out>/<table>/status=clean, status=quarantined...
    constraints.mark_quarantine(m, "match_id", violations, "cricket_matches").write.partitionBy("status").parquet(f"{out}/cricket_matches")
    balls = constraints.mark_quarantine(d, "delivery_id", violations, "deliveries")
    constraints.set_aside_with_match(balls, violations).write.partitionBy("status").parquet(f"{out}/deliveries")
    return violations


def delete_matches(spark, folder):
    m, d = _matches(spark, folder), _deliveries(spark, folder)
    kept_m, kept_d, report = maintenance.delete_matches(m, d, read_table(spark, folder, "match_deletions"))
    warehouse.seed_warehouse(spark, new_run_folder(spark, "deleted"), kept_m, kept_d)
    return report


def load_counts(spark, folder):
    return maintenance.load_counts(
        [("cricket_matches", _matches(spark, folder)), ("deliveries", _deliveries(spark, folder))]
    )


def normalize_match_teams(spark, folder):
    # The balls get the same renaming, written beside the run's other output.
    deliveries = maintenance.normalize_delivery_teams(_deliveries(spark, folder))
    deliveries.write.parquet(f"{new_run_folder(spark, 'normalized')}/deliveries")
    return maintenance.normalize_match_teams(_matches(spark, folder))


def impute_match_cities(spark, folder):
    return maintenance.impute_match_cities(_matches(spark, folder))


def publish_kpi_views(spark, folder):
    return views.publish_kpi_views(
        spark, _matches(spark, folder), _deliveries(spark, folder), new_run_folder(spark, "views")
    )


def refresh_from_files(spark, folder):
    return refresh.refresh_from_files(
        spark,
        _files(spark, folder),
        new_run_folder(spark, "lasting"),
        initial_store=_raw(spark, folder),
    )


def recurring_refresh(spark, folder, split=datetime(2020, 1, 1, tzinfo=timezone.utc)):
    """Three runs on lasting tables: files modified before ``split``, all others, and those once more."""
    files = _files(spark, folder)
    early, late = files.where(F.col("modified_at") < F.lit(split)), files.where(F.col("modified_at") >= F.lit(split))
    return refresh.refresh_in_runs(spark, [early, late, late], new_run_folder(spark, "lasting"), _raw(spark, folder))


def correction_report(spark, folder):
    winners = landing.winning_files(landing.accepted_files(landing.classify_files(_files(spark, folder))))
    raw = _raw(spark, folder).select("match_id", "doc")
    sent = written(winners.select("match_id", "doc"), "sent-documents").join(raw.select("match_id"), "match_id", "left_semi")
    return compare.correction_report(documents.loadable_documents(raw), documents.loadable_documents(sent))


def match_document_history(spark, folder):
    """Every version of each document, kept as a table of its own."""
    accepted = landing.accepted_files(landing.classify_files(_files(spark, folder)))
    return written(history.document_history(_raw(spark, folder), accepted), "document-history")


def drop_duplicate_matches(spark, folder):
    """List the matches that the updated store holds under another id too, and write both tables without them."""
    docs = documents.loadable_documents(_ingest(spark, folder).store.select("match_id", "doc"))
    m, d = written(build.build_matches(docs), "store-matches"), written(build.build_deliveries(docs), "store-balls")
    dropped = written(duplicates.duplicate_matches(m, d), "duplicate-matches")
    kept = [df.join(dropped.select("match_id"), "match_id", "left_anti") for df in (m, d)]
    warehouse.seed_warehouse(spark, new_run_folder(spark, "distinct-matches"), *kept)
    return dropped


def backfill_raw_store(spark, folder):
    """Add a document for every exported match that the store lacks, and report the store with its balls."""
    m, d = _matches(spark, folder), _deliveries(spark, folder)
    root = new_run_folder(spark, "raw_store")
    d.join(m.select("match_id"), "match_id", "left_anti").write.parquet(f"{root}/set_aside/deliveries")
    store = rawstore.add_missing_documents(spark, backfill.export_documents(m, d), root, _raw(spark, folder))
    flat = build.flatten_deliveries(documents.loadable_documents(store.select("match_id", "doc")))
    balls = flat.groupBy("match_id").agg(F.count(F.lit(1)).alias("delivery_rows"))
    return store.join(balls, "match_id", "left").select("match_id", "source_file", "doc", F.coalesce("delivery_rows", F.lit(0)).alias("delivery_rows"))


def merge_export_into_warehouse(spark, folder):
    """Merge the flat export into the store's tables, write both, and report every match with its balls."""
    docs = documents.loadable_documents(_raw(spark, folder))
    built = written(build.build_matches(docs), "store-matches"), written(build.build_deliveries(docs), "store-balls")
    merged = merge.merge_export(*built, _matches(spark, folder), _deliveries(spark, folder))
    root = new_run_folder(spark, "merged")
    matches = written(merged.matches, "merged-matches")
    warehouse.seed_warehouse(spark, root, matches, merged.deliveries)
    merged.set_aside.write.parquet(f"{root}/set_aside/deliveries")
    return merge.merge_summary(matches, warehouse.current_tables(spark, root)[1])


def upsert_warehouse_from_files(spark, folder):
    raw = _raw(spark, folder)
    root = new_run_folder(spark, "warehouse")
    warehouse.build_warehouse(spark, raw, root)
    return refresh.upsert_warehouse_from_files(spark, _files(spark, folder), raw, root)


# Streams.  Each reads its input table as a stream of files and processes
# everything available; state and checkpoints live in a fresh run folder.
def stream_season_trends(spark, folder):
    stream = streaming_trends.SeasonTrendsStream(spark, new_run_folder(spark, "season_trends_stream"))
    stream.process_available(stream_files.parquet_stream(spark, table_path(folder, "deliveries")))
    return stream.result(_matches(spark, folder))


def stream_ingest_match_files(spark, folder):
    store = streaming_ingest.StreamingRawStore(spark, new_run_folder(spark, "raw_store_stream"))
    store.start_from(_raw(spark, folder))
    store.process_available(stream_files.parquet_stream(spark, table_path(folder, "match_files")))
    return store.current().select("match_id", "source_file", "doc")


def stream_refresh_warehouse(spark, folder):
    wh = streaming_ingest.StreamingWarehouse(spark, new_run_folder(spark, "warehouse_stream"))
    wh.start_from(_raw(spark, folder))
    wh.process_available(stream_files.parquet_stream(spark, table_path(folder, "match_files")))
    return maintenance.load_counts([("matches", wh.matches()), ("deliveries", wh.deliveries())])


def stream_landing_health(spark, folder):
    health = streaming_health.LandingHealthStream(spark, new_run_folder(spark, "landing_health_stream"))
    health.process_available(stream_files.parquet_stream(spark, table_path(folder, "match_files")))
    return health.per_day()
