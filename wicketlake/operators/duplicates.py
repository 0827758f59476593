"""Matches that landed under several ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wicketlake.functions.schemas import DELIVERY_COLUMNS


def duplicate_matches(m: DataFrame, d: DataFrame) -> DataFrame:
    """match_id, kept_match_id, delivery_rows of every match that another id holds too.

    Two ids hold one match if both have balls, on the same date, and these are
    the same rows equally often. The smallest id stays. Each match is
    reduced to a digest of its sorted balls, so ids are compared without pairing them.
    """
    columns = [c for c in DELIVERY_COLUMNS if c not in ("delivery_id", "match_id")]
    balls = F.sort_array(F.collect_list(F.struct(*columns)))
    digests = d.groupBy("match_id").agg(F.count(F.lit(1)).alias("delivery_rows"), F.sha2(F.to_json(balls), 256).alias("balls"))
    dated = digests.join(m.select("match_id", "date"), "match_id")
    # The date is part of the key as text, in which a missing date equals another.
    keyed = dated.select("match_id", "delivery_rows", F.concat("balls", F.coalesce(F.col("date").cast("string"), F.lit("-"))).alias("key"))
    first = keyed.groupBy("key").agg(F.min("match_id").alias("kept_match_id"), F.count(F.lit(1)).alias("ids")).where("ids > 1")
    return keyed.join(first, "key").where("match_id <> kept_match_id").select("match_id", "kept_match_id", "delivery_rows")
