"""Every version of each match document, and the raw store as it was at any time."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wicketlake.functions.json_text import with_match_id
from wicketlake.sources.tables import written


def document_history(store: DataFrame, accepted: DataFrame) -> DataFrame:
    """match_id, version, source_file, doc, valid_from, valid_to.

    An id's documents are the stored one, timed by ``stored_at``, and then its
    accepted landing files by ``modified_at`` and path. A document with the
    same content as the one before it makes no version; one that returns to an
    older content does. A version that is timed before the last one begins with it.

    Versions are told apart by content hashes, and only the documents that
    make one are read again.
    """
    stored = store.select("match_id", F.lit(0).alias("turn"), F.col("stored_at").alias("at"), "source_file", F.coalesce(with_match_id("doc", "match_id"), "doc").alias("doc"))
    landed = accepted.select("match_id", F.lit(1).alias("turn"), F.col("modified_at").alias("at"), F.col("path").alias("source_file"), "doc")
    documents = written(stored.union(landed), "documents")
    order = Window.partitionBy("match_id").orderBy("turn", "at", "source_file")
    texts = documents.select("match_id", "turn", "at", "source_file", F.sha2("doc", 256).alias("content"))
    changes = texts.withColumn("before", F.lag("content").over(order)).where("before is null or before <> content")
    dated = changes.withColumns({"version": F.row_number().over(order), "valid_from": F.max("at").over(order)})
    versions = dated.withColumn("valid_to", F.lead("valid_from").over(order)).drop("at", "content", "before")
    return versions.join(documents, ["match_id", "turn", "source_file"]).select("match_id", "version", "source_file", "doc", "valid_from", "valid_to")


def store_as_of(history: DataFrame, time: datetime) -> DataFrame:
    """The raw store at ``time``: match_id, source_file, doc, stored_at."""
    current = (F.col("valid_from") <= F.lit(time)) & (F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(time)))
    return history.where(current).select("match_id", "source_file", "doc", F.col("valid_from").alias("stored_at"))
