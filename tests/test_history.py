"""Customer versions, corrections and later deliveries, on small made-up tables."""

import datetime as dt
from salesmart.operators.asof import version_as_of
from salesmart.plans import history
from salesmart.schemas import bronze_schema


def at(minute):
    return dt.datetime(2025, 1, 6, 2, 0) + dt.timedelta(minutes=minute)


def table(spark, name, rows):
    return spark.createDataFrame([(i, *row, at(i)) for i, row in rows], bronze_schema(name))


def customers(spark):
    return table(spark, "customers", [
        (1, ("7", "Ada Ro", "Ulm", "2023-01-02", "premium")),
        (2, ("7.0", "Ada Ro", "Ulm", "2.1.2023", " PREMIUM ")),  # the same once typed
        (3, ("7", "Ada Ro", "Bonn", "2023-01-02", "premium")),
        (5, ("8", None, None, None, None)),
        (9, ("7", "Ada Ro", "Ulm", "2023-01-02", "premium")),  # back again
        (10, (None, "No Key", "Ulm", None, None)),
    ])


def test_versions_start_where_a_value_changes(spark, monkeypatch):
    for stretch in (history.STRETCH, 4):
        monkeypatch.setattr(history, "STRETCH", stretch)
        rows = history.customer_history(customers(spark)).orderBy("customer_id", "version").collect()
        got = [(r.version, r.city, r.valid_from, r.valid_to, r.is_current) for r in rows if r.name]
        assert got == [(1, "Ulm", at(1), at(3), False), (2, "Bonn", at(3), at(9), False), (3, "Ulm", at(9), None, True)]
        assert [tuple(r)[1:] for r in rows if not r.name] == [(1, None, None, None, None, at(5), None, True)]


def test_as_of_on_period_borders(spark):
    versions = spark.createDataFrame([("a", at(0), 1), ("a", at(70), 2), ("a", at(71), 3), ("b", at(500), 1)], "k string, since timestamp, v int")
    events = [("a", at(m), m) for m in (-1, 0, 69, 70, 71, 4000)] + [("b", at(499), 499), ("b", at(500), 500), ("b", None, -5), ("c", at(1), 1)]
    dated = version_as_of(spark.createDataFrame(events, "k string, t timestamp, m int"), versions, "k", "t", "since", "v")
    got = {(r.k, r.m): r.v for r in dated.collect()}
    assert got == {
        ("a", -1): None, ("a", 0): 1, ("a", 69): 1, ("a", 70): 2, ("a", 71): 3, ("a", 4000): 3,
        ("b", 499): None, ("b", 500): 1, ("b", -5): None, ("c", 1): None,
    }


def orders(spark):
    return table(spark, "orders", [
        (1, ("1", "ro ada", "1", "2024-01-05", "Completed")), (2, ("2", "Eve Late", "1", "2024-01-06", None)),
        (8, ("1", "ro ada", "1", "2024-01-05", "returned")), (9, ("3", "", "1", "2024-02-01", "completed")),
    ])


def items(spark):
    return table(spark, "order_items", [
        (1, ("1", "1", "Lamp", "1", "10")), (2, ("2", "1", "New Chair", "2", "5")), (3, ("3", "3", "Lamp", "1", "7")),
        (8, ("1", "2", "Lamp", "3", "10")), (9, ("4", "9", "Lamp", "1", "x")),
    ])


def test_corrections_move_orders_and_revenue(spark):
    got = {tuple(r)[:2]: tuple(None if v is None else float(v) for v in r[2:]) for r in history.late_corrections(orders(spark), items(spark)).collect()}
    assert got == {("completed", "returned"): (1, 20.0, 10.0), (None, None): (1, None, 30.0), ("completed", "completed"): (1, 7.0, 7.0)}


def warehouse_tables(spark):
    late = table(spark, "customers", [(1, ("7", "Ada Ro", "Ulm", None, None)), (6, ("8", "Late Eve", "Bonn", None, None)), (7, ("9", "Eve Late", "Köln", None, None))])
    products = table(spark, "products", [(1, ("1", "Lamp", "light", "4")), (7, ("2", "chair NEW", None, "2")), (8, ("1", "Old Lamp", "light", "9"))])
    stores = table(spark, "stores", [(1, ("1", "Depot Nord", "Kiel", None))])
    return {"customers": late, "stores": stores, "products": products, "orders": orders(spark), "order_items": items(spark)}
