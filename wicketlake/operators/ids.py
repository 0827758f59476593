"""Dense surrogate keys without a global sort on one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def dense_offsets(counts: DataFrame, key: str, size: str, partitions: int) -> DataFrame:
    """Exclusive running sum of ``size`` in ``key`` order, as column ``offset``.

    ``counts`` has one row per ``key``.  A single ordered window would put
    every row on one task, so the sum is taken in two levels: the rows are
    range-partitioned by ``key`` into ``partitions`` ordered buckets, each
    bucket's running sum is a window within the bucket, and the bucket
    totals (one row per bucket, so at most ``partitions`` rows) are summed
    in order and broadcast back.  The bucketed counts are written to the
    session's checkpoint folder.
    """
    # Checkpointed so that both uses below, and any recomputation after a
    # lost executor, see the same bucket of every key.
    bucketed = (
        counts.repartitionByRange(partitions, key)
        .withColumn("_bucket", F.spark_partition_id())
        .checkpoint()
    )
    totals = bucketed.groupBy("_bucket").agg(F.sum(size).alias("_bucket_total"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select(
        "_bucket", F.coalesce(F.sum("_bucket_total").over(before), F.lit(0)).alias("_bucket_start")
    )
    inside = Window.partitionBy("_bucket").orderBy(key).rowsBetween(Window.unboundedPreceding, -1)
    local = bucketed.withColumn("_local", F.coalesce(F.sum(size).over(inside), F.lit(0)))
    return local.join(F.broadcast(starts), "_bucket").select(
        key, size, (F.col("_bucket_start") + F.col("_local")).cast("long").alias("offset")
    )
