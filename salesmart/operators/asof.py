"""As-of join: the version of a record that was valid when something happened."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUCKET = "hour"


def version_as_of(events: DataFrame, versions: DataFrame, key: str, event_time: str, valid_from: str, version: str, bucket: str = BUCKET) -> DataFrame:
    """`events` with the highest version of their key whose `valid_from` is not later than `event_time`, else NULL.

    Versions and events are laid on one time line for each key, and the highest
    version so far is carried along.  The line is cut into buckets of time: one
    pass carries versions within a bucket, another one from bucket to bucket, so
    that no key has all its events in one task and no event meets all versions.
    """
    event = F.struct(*events.columns)
    line = events.select(key, F.col(event_time).alias("_at"), F.lit(None).cast("int").alias("_version"), event.alias("_event")).unionByName(
        versions.select(key, F.col(valid_from).alias("_at"), F.col(version).cast("int").alias("_version")), allowMissingColumns=True
    ).withColumn("_bucket", F.date_trunc(bucket, "_at"))
    so_far = Window.partitionBy(key, "_bucket").orderBy("_at", F.col("_version").isNull()).rowsBetween(Window.unboundedPreceding, 0)
    within = line.withColumn("_now", F.max("_version").over(so_far)).where(F.col("_event").isNotNull())
    earlier = Window.partitionBy(key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    before = line.groupBy(key, "_bucket").agg(F.max("_version").alias("_last")).withColumn("_before", F.max("_last").over(earlier))
    return within.join(before.select(key, "_bucket", "_before"), [key, "_bucket"], "left").select("_event.*", F.coalesce("_now", "_before").alias(version))
