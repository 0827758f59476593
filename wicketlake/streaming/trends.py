"""Season trends kept current while balls arrive as a stream.

Each micro-batch is reduced to per-match partial totals (runs, fours,
sixes, legal balls) and written under its batch id.  Late balls simply add
another partial for their match.  The season table is the batch season
trends over the sum of all partials, joined with the fixed matches table,
so it equals the batch query whatever the batching or restarts.
``compact()`` folds the partials processed so far into a snapshot.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wicketlake.plans.seasons import balls_per_match, season_totals
from wicketlake.streaming.files import run_available
from wicketlake.streaming.log import BatchLog


class SeasonTrendsStream:
    """Streaming season trends with state under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.totals = BatchLog(spark, root)
        self.checkpoint = f"{self.totals.root}/checkpoint"

    def _write_batch(self, batch: DataFrame, batch_id: int) -> None:
        if batch_id > self.totals.last_commit():
            self.totals.write_batch(balls_per_match(batch), batch_id)
            self.totals.commit(batch_id)

    def process_available(self, balls: DataFrame) -> None:
        """Run the stream of ``balls`` over everything available, then stop."""
        run_available(balls.writeStream.foreachBatch(self._write_batch), self.checkpoint)

    def per_match(self) -> DataFrame:
        """Per-match totals of every ball processed so far."""
        names = ["runs", "fours", "sixes", "legal_balls"]
        none = self.totals.spark.createDataFrame([], f"match_id bigint, {', '.join(f'{n} bigint' for n in names)}")
        return reduce(DataFrame.unionByName, self.totals.parts(), none).groupBy("match_id").agg(*(F.sum(n).alias(n) for n in names))

    def compact(self) -> int | None:
        """Snapshot the per-match totals up to the last processed batch, so
        later reads skip the partials it covers.  Returns the batch id."""
        last = self.totals.last_commit()
        if last < 0:
            return None
        self.totals.write_snapshot(self.per_match(), last)
        return last

    def result(self, m: DataFrame) -> DataFrame:
        """Season trends over every ball processed so far and matches ``m``."""
        return season_totals(self.per_match(), m)
