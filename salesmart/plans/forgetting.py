"""Takes the names of long inactive customers out of the stored layers.

Each forgotten name gives way to a stand-in, the same for all spellings, so
that name matches link the same orders to the same customers as before, also
when silver and gold are rebuilt from bronze.  Only tables that hold such a name
are written anew; the large line tables are not touched.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import match_key, parse_date
from ..operators.lookup import balanced_join, hot_rows_setting
from ..schemas import GOLD_SCHEMAS, SILVER_SCHEMAS, bronze_schema
from ..sources.store import LayerStore
from ..workspace import materialize

log = logging.getLogger(__name__)

STAND_IN = r"^#\d{38}$"  # no letters, so no part of it is a word of a name

# Where customer names are stored: layer, table, schema, name column and row id.
# Bronze comes last: until it is published, a stopped run can be repeated.
NAMED = (
    ("gold", "dim_customer", GOLD_SCHEMAS["dim_customer"], "name", "customer_id"),
    ("silver", "customers", SILVER_SCHEMAS["customers"], "name", "customer_id"),
    ("silver", "orders", SILVER_SCHEMAS["orders"], "customer_name", "order_id"),
    ("bronze", "customers", bronze_schema("customers"), "name", "id"),
    ("bronze", "orders", bronze_schema("orders"), "customer_name", "id"),
)


def stand_in(key: str, secret: str) -> Column:
    """`#` and 38 digits drawn from the match key of a name; who lacks the secret can't test whether it stands for a given name."""
    digest = F.sha2(F.concat(F.lit(secret), F.lit("\n"), F.col(key)), 256)
    digits = [F.lpad(F.conv(F.substring(digest, start, 15), 16, 10), 19, "0") for start in (1, 16)]
    return F.concat(F.lit("#"), *digits)


def name_activity(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """(match_key, last_active, uses) of every typed name: its latest readable registration or order day, and its bronze rows."""
    registered = customers.select(match_key("name").alias("match_key"), parse_date("registration_date").alias("day"))
    ordered = orders.select(match_key("customer_name").alias("match_key"), parse_date("date").alias("day"))
    return registered.unionByName(ordered).groupBy("match_key").agg(F.max("day").alias("last_active"), F.count(F.lit(1)).alias("uses"))


def forget_inactive_customers(store: LayerStore, inactive_since: dt.date, secret: str | None = None) -> DataFrame:
    """Replaces the names last active before `inactive_since` in all stored tables, and reports the change of each.

    Names without any readable date stay, as do blank ones and stand-ins, so a
    second run changes nothing.  Without a `secret`, one is drawn for this run and
    thrown away; a caller who wants to repeat a run that stopped midway keeps
    one until it has ended.  Stored copies that the new ones replace still hold
    the names; they are logged, for the owner of the warehouse to remove.
    Stored reports are to be refreshed afterwards.

    Returns (layer, table_name, rows_changed, names_removed).
    """
    run, secret = f"run-{uuid.uuid4().hex}", secret or uuid.uuid4().hex
    stored = {(layer, table): store.scan(layer, table, schema) for layer, table, schema, _, _ in NAMED}
    names = materialize(name_activity(stored["bronze", "customers"], stored["bronze", "orders"]))
    hot = names.where(F.col("uses") >= hot_rows_setting(store.spark)).select("match_key")
    old = (F.col("last_active") < F.lit(inactive_since)) & (F.col("match_key") != "") & ~F.col("match_key").rlike(STAND_IN)
    forgotten = materialize(names.where(old).select("match_key", stand_in("match_key", secret).alias("_stand_in")))

    report, changed = [], {}
    try:
        for layer, table, _, text, row_id in NAMED:
            rows = stored[layer, table]
            used = rows.groupBy(match_key(text).alias("match_key")).count().join(forgotten, "match_key", "left_semi")
            cells, removed = used.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count(F.lit(1))).first()
            report.append((layer, table, cells, removed))
            if cells:
                marked = balanced_join(rows.withColumn("match_key", match_key(text)), forgotten, ["match_key"], "left", spread_by=[row_id], hot=hot)
                kept = marked.withColumn(text, F.coalesce("_stand_in", text)).select([F.col(f"`{c}`") for c in rows.columns])
                LayerStore(store.spark, f"{store.root}/{layer}").overwrite(run, table, kept)
                changed.setdefault(layer, []).append(table)
    except BaseException:
        for layer in dict.fromkeys(entry[0] for entry in NAMED):
            store.remove_own(f"{store.root}/{layer}/{run}")
        raise
    for layer, tables in changed.items():
        for table in tables:
            log.warning("forgotten names remain in the replaced copy %s", store.path(layer, table))
        store.publish(layer, run, tables)
    return store.spark.createDataFrame(report, "layer string, table_name string, rows_changed long, names_removed long")
