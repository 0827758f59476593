"""wicketlake: ball-by-ball T20 cricket analytics on Apache Spark.

The library turns landing folders of JSON match files into a replayable raw
document store, cleans and flattens the store into ``matches`` and
``deliveries`` tables, and computes team, toss, player, venue, season, finals
and phase statistics as DataFrame functions that Catalyst plans end to end.

Subpackages:

* ``functions``  -- Column-level helpers: exact ratios, cricket measures,
  team-name and city cleaning, schemas.
* ``sources``    -- landing-folder ingest, the raw store, table I/O and
  versioned warehouse publishing.
* ``operators``  -- document parsing, match and delivery flattening,
  constraint checks, deletions.
* ``plans``      -- the KPI queries and dashboard measures.
* ``streaming``  -- Structured Streaming variants of ingest and KPIs.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
