"""Hot join keys of the warehouse, found from cheap projections of stored inputs.

Each set is a scan of one column with a map-side combined count.  Over
landed tables the scan is independent of the silver and gold plans, so
finding hot keys never recomputes a join or window; over stored silver
tables it reads one stored column.
"""

from __future__ import annotations

from functools import cached_property
from types import SimpleNamespace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import match_key, na_to_null, packed_keys
from ..operators.lookup import hot_keys
from ..schemas import SOURCE_ID


class HotKeys:
    """Hot key sets, or None where the table is too small for any key to reach `hot_rows`.

    A key can only be hot in a table of at least `hot_rows` rows, so one
    row count per input decides whether salting is planned at all; small
    inputs get plain joins (NULL keys are still spread).
    """

    def __init__(self, warehouse, hot_rows: int):
        self.wh = warehouse
        self.hot_rows = hot_rows
        self._rows: dict[str, int] = {}

    def _large(self, table: str) -> bool:
        if table not in self._rows:
            if self.wh.stored_silver:
                source = self.wh.stored_silver[table]
            else:
                source = self.wh.bronze[table]
            self._rows[table] = source.count()
        return self._rows[table] >= self.hot_rows

    def source_id(self, table: str) -> bool:
        """Whether an id of a landed table is hot, as a sketch of bounded size tells; True for small tables, which are not searched."""
        if not self._large(table):
            return True
        cell = na_to_null(SOURCE_ID[table])
        ids = self.wh.bronze[table].where(cell.isNotNull()).select(F.xxhash64(cell).alias("id"))
        top = ids.agg(F.expr("approx_top_k(id, 1, 10000)").alias("top")).first()["top"]
        return bool(top) and top[0]["count"] >= self.hot_rows

    @cached_property
    def customer_names(self) -> DataFrame:
        """Name match keys typed on many orders (the walk-in account, blank names)."""
        if not self._large("orders"):
            return None
        names = self.wh.bronze["orders"].select(match_key("customer_name").alias("match_key"))
        return hot_keys(names, self.hot_rows)

    @cached_property
    def product_texts(self) -> DataFrame:
        """Product match keys typed on many order lines (the carrier bag)."""
        if not self._large("order_items"):
            return None
        texts = self.wh.bronze["order_items"].select(match_key("product").alias("match_key"))
        return hot_keys(texts, self.hot_rows)

    @cached_property
    def product_ids(self) -> DataFrame:
        """Keys of products on many lines."""
        if not self._large("order_items"):
            return None
        if self.wh.stored_silver:
            return hot_keys(self.wh.order_items.select("product_id"), self.hot_rows)
        keyed = self.wh.products.select(match_key("title").alias("match_key"), "product_id")
        return keyed.join(F.broadcast(self.product_texts), "match_key", "left_semi").select("product_id")

    @cached_property
    def customer_ids(self) -> DataFrame:
        """Keys of customers on many orders."""
        if not self._large("orders"):
            return None
        if self.wh.stored_silver:
            return hot_keys(self.wh.orders.select("customer_id"), self.hot_rows)
        keyed = self.wh.customers.select(match_key("name").alias("match_key"), "customer_id")
        return keyed.join(F.broadcast(self.customer_names), "match_key", "left_semi").select("customer_id")

    def packed(self) -> SimpleNamespace:
        """The hot customer and product keys, packed."""
        pack = lambda keys: None if keys is None else packed_keys(keys)
        return SimpleNamespace(customer_ids=pack(self.customer_ids), product_ids=pack(self.product_ids))
