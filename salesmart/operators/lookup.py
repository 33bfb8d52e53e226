"""Equi-joins that stay balanced when a few keys hold a large share of the rows.

Retail data has hot keys by nature: the anonymous till account, the carrier
bag sold in a third of all baskets, the empty name key shared by every
nameless row.  A plain shuffle join sends each of those keys to one task.

`balanced_join` takes the set of hot keys of the large side (found by
`hot_keys`, a partially aggregated count over a cheap projection of the
landed input, so at most `rows / hot_rows` keys and a bounded broadcast),
spreads each hot key's rows over `salts` buckets by a deterministic hash of a
row id, and replicates only the matching rows of the small side into every
bucket.  Rows whose key is NULL can never match; they are spread the same way
instead of piling up in the partition of the NULL hash.

Broadcasting the small side as a whole is left to Spark: the planner and
adaptive execution broadcast it only when its measured size is under the
configured threshold and fall back to this shuffle join beyond it.
Adaptive skew-join splitting stays on as a second line of defence.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

HOT_ROWS_CONF = "salesmart.skew.hotRows"
SALTS_CONF = "salesmart.skew.salts"
DEFAULT_HOT_ROWS = 1_000_000
DEFAULT_SALTS = 32

_SALT = "_salt"
_HOT = "_hot"


def hot_rows_setting(spark: SparkSession) -> int:
    """Rows from which a key counts as hot (session setting `salesmart.skew.hotRows`)."""
    return int(spark.conf.get(HOT_ROWS_CONF, str(DEFAULT_HOT_ROWS)))


def salts_setting(spark: SparkSession) -> int:
    return int(spark.conf.get(SALTS_CONF, str(DEFAULT_SALTS)))


def hot_keys(keys: DataFrame, hot_rows: int) -> DataFrame:
    """Distinct non-NULL key tuples of `keys` that occur at least `hot_rows` times.

    The count is combined map-side, so even a key holding a third of the
    rows costs one row per map task; the result has at most
    `rows / hot_rows` entries, which bounds its broadcast.
    """
    cols = keys.columns
    present = F.lit(True)
    for c in cols:
        present = present & F.col(c).isNotNull()
    return keys.where(present).groupBy(*cols).count().where(F.col("count") >= hot_rows).select(*cols)


def _spread(cols: list[Column], salts: int) -> Column:
    return F.pmod(F.xxhash64(*cols), F.lit(salts)).cast("int")


def balanced_join(
    big: DataFrame,
    small: DataFrame,
    on: list[str],
    how: str = "left",
    spread_by: list[str] | None = None,
    hot: DataFrame | None = None,
    salts: int | None = None,
) -> DataFrame:
    """Join `big` to `small` on `on`, salting the hot keys of `big`.

    `how` is one of `left`, `inner`, `left_semi`, `left_anti`.  `spread_by`
    names columns of `big` that vary within a key (a row id); the salt is a
    hash of them, so recomputing a lost task reproduces the same buckets.
    `hot` holds the hot key tuples (columns `on`); without it only NULL keys
    are spread.
    """
    if how not in ("left", "inner", "left_semi", "left_anti"):
        raise ValueError(f"unsupported join type {how!r}")
    salts = salts or salts_setting(big.sparkSession)
    spread = _spread([F.col(c) for c in (spread_by or big.columns)], salts)

    null_key = F.lit(False)
    for k in on:
        null_key = null_key | F.col(k).isNull()

    if hot is None:
        big_salted = big.withColumn(_SALT, F.when(null_key, spread).otherwise(F.lit(0)))
        small_salted = small.withColumn(_SALT, F.lit(0))
    else:
        marks = F.broadcast(hot.select(*on, F.lit(True).alias(_HOT)))
        is_hot = F.coalesce(F.col(_HOT), F.lit(False))
        big_salted = (
            big.join(marks, on, "left")
            .withColumn(_SALT, F.when(is_hot | null_key, spread).otherwise(F.lit(0)))
            .drop(_HOT)
        )
        every_salt = F.sequence(F.lit(0), F.lit(salts - 1))
        small_salted = (
            small.join(marks, on, "left")
            .withColumn(_SALT, F.explode(F.when(is_hot, every_salt).otherwise(F.array(F.lit(0)))))
            .drop(_HOT)
        )
    return big_salted.join(small_salted, [*on, _SALT], how).drop(_SALT)
