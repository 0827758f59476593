"""Continuous ingest of landing files into the raw store, and table refresh.

The store is a base (the documents present when the stream started) plus
one folder per micro-batch holding that batch's winning files.  Every
stored entry carries its file's (modified_at, path); base documents rank
below every file.  The current document of an id is its highest-ranked
entry, a maximum that is the same whatever order or batch sizes the files
arrived in, and re-running a batch rewrites only its own folder.
Documents are never deleted.

The warehouse follows the same pattern: each batch writes the match and
delivery rows built from its loadable winning documents, tagged with the
document's rank; the current tables keep, per match id, only the rows of the
highest-ranked loadable document (or the base rows when there is none).

``compact()`` writes a snapshot of the current state up to the last
processed batch; later reads start from the snapshot and read only the
logs of later batches, so read cost does not grow with the stream's age.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wicketlake.functions.schemas import DELIVERY_COLUMNS, MATCH_COLUMNS
from wicketlake.operators.build import assign_delivery_ids, build_deliveries, build_matches, flatten_deliveries
from wicketlake.operators.documents import loadable_documents
from wicketlake.sources import landing
from wicketlake.streaming.files import batch_folder, run_available
from wicketlake.streaming.log import BatchLog


def _rank(ts: F.Column, path: F.Column) -> F.Column:
    """Rank of a landing file's entry: later (modified_at, path) ranks higher."""
    return F.struct(F.lit(True).alias("from_file"), ts.alias("modified_at"), path.alias("path"))


def _base_rank() -> F.Column:
    """Rank of entries present before the stream started: below every file."""
    return F.struct(
        F.lit(False).alias("from_file"),
        F.lit(0).cast("timestamp").alias("modified_at"),
        F.lit("").alias("path"),
    )


class _RankedLog(BatchLog):
    """Batches of rows with a ``rank``, on top of a base of rows that rank below them."""

    def __init__(self, spark: SparkSession, root: str, commits: str):
        super().__init__(spark, root, commits)
        self.base = f"{self.root}/base"

    def write_base(self, rows: DataFrame) -> None:
        if not self.exists(f"{self.base}/_SUCCESS"):
            rows.write.mode("overwrite").parquet(self.base)

    def rows(self, columns: list[str]) -> DataFrame:
        """Live rows (``columns`` plus rank) of the base, or of a snapshot, and of the batches since."""
        out = [part.select(*columns, "rank") for part in self.parts()]
        if self.snapshot() is None:
            out.append(self.spark.read.parquet(self.base).select(*columns, _base_rank().alias("rank")))
        return reduce(DataFrame.unionByName, out)


class StreamingRawStore:
    """The raw store fed by a stream of landing files, under ``root``."""

    COLUMNS = ["match_id", "source_file", "doc"]

    def __init__(self, spark: SparkSession, root: str, commits: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.entries = _RankedLog(spark, f"{self.root}/docs", commits or f"{self.root}/commits")
        self.rejects = f"{self.root}/rejects"
        self.checkpoint = f"{self.root}/checkpoint"

    def start_from(self, store: DataFrame) -> None:
        """Write the store as it is when the stream starts (once)."""
        self.entries.write_base(store.select(*self.COLUMNS))

    def current(self) -> DataFrame:
        """One row per id: match_id, source_file, doc, rank of the current document."""
        best = self.entries.rows(self.COLUMNS).groupBy("match_id").agg(
            F.max(F.struct("rank", "source_file", "doc")).alias("b")
        )
        return best.select("match_id", "b.source_file", "b.doc", "b.rank")

    def _apply(self, files: DataFrame, batch_id: int) -> None:
        if batch_id > self.entries.last_commit():
            self.write_batch(files, batch_id)
            self.entries.commit(batch_id)

    def write_batch(self, files: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch's rejects and winning documents; returns all its accepted files."""
        classified = landing.classify_files(files).checkpoint()
        classified.filter(F.col("reason").isNotNull()).select("path", "modified_at", "reason").write.mode(
            "overwrite"
        ).parquet(batch_folder(self.rejects, batch_id))
        accepted = landing.accepted_files(classified)
        winners = landing.winning_files(accepted)
        self.entries.write_batch(
            winners.select(
                "match_id",
                F.col("path").alias("source_file"),
                "doc",
                _rank(F.col("modified_at"), F.col("path")).alias("rank"),
            ),
            batch_id,
        )
        return accepted

    def process_available(self, files: DataFrame) -> None:
        """Ingest every landing file available now, then stop."""
        run_available(files.writeStream.foreachBatch(self._apply), self.checkpoint)

    def compact(self) -> int | None:
        """Snapshot the current store up to the last processed batch.

        Later reads start from the snapshot and skip the logs it covers.
        Run it between stream runs.  Returns the covered batch id.
        """
        last = self.entries.last_commit()
        if last < 0:
            return None
        self.entries.write_snapshot(self.current(), last)
        return last


def _largest_id(spark: SparkSession, path: str) -> int:
    return spark.read.parquet(path).agg(F.max("delivery_id")).first()[0] or 0


class StreamingWarehouse:
    """Matches and deliveries kept current from a stream of landing files."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        commits = f"{self.root}/commits"
        self.store = StreamingRawStore(spark, f"{self.root}/raw", commits)
        self.match_rows = _RankedLog(spark, f"{self.root}/matches", commits)
        self.ball_rows = _RankedLog(spark, f"{self.root}/deliveries", commits)
        self.checkpoint = f"{self.root}/checkpoint"

    def start_from(self, raw: DataFrame) -> None:
        """Store ``raw`` and build the starting tables from it (once)."""
        self.store.start_from(raw)
        docs = loadable_documents(raw.select("match_id", "doc"))
        self.match_rows.write_base(build_matches(docs))
        self.ball_rows.write_base(build_deliveries(docs))

    def _highest_id(self) -> int:
        """The largest delivery id given out so far, as noted with the newest commit."""
        noted = self.ball_rows.last_note()
        return int(noted) if noted else _largest_id(self.spark, self.ball_rows.base)

    def _write_batch(self, files: DataFrame, batch_id: int) -> None:
        """Write the store and both tables, then commit them together; a committed batch is skipped."""
        if batch_id <= self.store.entries.last_commit():
            return
        accepted = self.store.write_batch(files, batch_id)
        loadable = loadable_documents(accepted.select("match_id", "path", "modified_at", "doc")).checkpoint()
        # The newest file that loads, even if a newer one does not.
        newest = loadable.groupBy("match_id").agg(F.max(F.struct("modified_at", "path")).alias("n"))
        docs = loadable.join(newest.select("match_id", "n.modified_at", "n.path"), ["match_id", "modified_at", "path"], "left_semi").checkpoint()
        rank = docs.select("match_id", _rank(F.col("modified_at"), F.col("path")).alias("rank"))
        self.match_rows.write_batch(build_matches(docs).join(rank, "match_id"), batch_id)
        highest = self._highest_id()
        balls = assign_delivery_ids(flatten_deliveries(docs), start=highest).join(rank, "match_id")
        self.ball_rows.write_batch(balls, batch_id)
        newest_ids = _largest_id(self.spark, batch_folder(self.ball_rows.log, batch_id))
        self.store.entries.commit(batch_id, str(max(highest, newest_ids)))

    def process_available(self, files: DataFrame) -> None:
        """Apply every landing file available now, then stop."""
        run_available(files.writeStream.foreachBatch(self._write_batch), self.checkpoint)

    def _latest(self) -> DataFrame:
        """Per match id, the rank of the newest loadable document (base = lowest)."""
        return self.match_rows.rows(["match_id"]).groupBy("match_id").agg(F.max("rank").alias("rank"))

    def _current(self, log: _RankedLog, columns: list[str]) -> DataFrame:
        return log.rows(columns).join(self._latest(), ["match_id", "rank"], "left_semi")

    def matches(self) -> DataFrame:
        return self._current(self.match_rows, MATCH_COLUMNS).select(*MATCH_COLUMNS)

    def deliveries(self) -> DataFrame:
        return self._current(self.ball_rows, DELIVERY_COLUMNS).select(*DELIVERY_COLUMNS)

    def compact(self) -> int | None:
        """Snapshot the store and both tables up to the last processed batch."""
        upto = self.match_rows.last_commit()
        if upto < 0:
            return None
        self.store.compact()
        self.match_rows.write_snapshot(self._current(self.match_rows, MATCH_COLUMNS).checkpoint(), upto)
        self.ball_rows.write_snapshot(self._current(self.ball_rows, DELIVERY_COLUMNS).checkpoint(), upto)
        return upto
