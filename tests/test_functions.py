"""Column rules on edge values."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from salesmart.functions import (
    calendar_columns,
    date_key,
    match_key,
    na_to_null,
    packed_keys,
    parse_date,
    parse_money,
    parse_quantity,
    strip,
    surrogate_key,
    text_keys,
    title_case,
    with_surrogate_key,
)
from salesmart.plans.silver import backfill_region


def column(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_na_tokens(spark):
    values = ["", "NA", "None", "null", "N/A", "#N/A N/A", "none", " ", "x"]
    assert column(spark, values, na_to_null) == [None, None, None, None, None, None, "none", " ", "x"]


def test_dates(spark):
    good = ["2024-01-05", "2024-1-5", "5.1.2024", "05/01/2024", " 2024-01-05 "]
    bad = ["01/13/2024", "31.02.2024", "05.01.24", "2024/01/05", "2024-01-05 10:00:00", "0000-01-01", "2024-001-05", "NA", None]
    assert column(spark, good, parse_date) == [dt.date(2024, 1, 5)] * len(good)
    assert column(spark, bad, parse_date) == [None] * len(bad)
    assert column(spark, ["03/04/2023"], parse_date) == [dt.date(2023, 4, 3)]


def test_money(spark):
    values = ["$1,299.50", "12,50", "1e3", "2.665", "-2.665", "-$5", "€5", "(5)", "NaN", "100000000", "99999999.994"]
    expected = [Decimal("1299.50"), Decimal("1250.00"), Decimal("1000.00"), Decimal("2.67"), Decimal("-2.67"),
                Decimal("-5.00"), None, None, None, None, Decimal("99999999.99")]
    assert column(spark, values, parse_money) == expected


def test_quantity(spark):
    values = ["2.9", "-2.9", "1e2", "0", ".5", "1.0", " 3 ", None, "abc", "2d", "1,000", "", "NA", "1e10"]
    assert column(spark, values, parse_quantity) == [2, -2, 100, 0, 0, 1, 3, 1, 1, 1, 1, 1, 1, None]


def test_title_case_and_strip(spark):
    values = ["north-east", "b2b", "o'neil's", "3d printer", " STANDARD ", "home & garden", None, "   "]
    cleaned = column(spark, values, lambda c: title_case(strip(na_to_null(c))))
    assert cleaned == ["North-East", "B2B", "O'Neil'S", "3D Printer", "Standard", "Home & Garden", None, ""]
    assert column(spark, [" x ", "\x1cy\x1f"], strip) == ["x", "y"]
    codes = (*range(1, 0x100), *range(0x1680, 0x1690), *range(0x2000, 0x2070), 0x3000, 0xFEFF)
    texts = [f"{chr(c)}a{chr(c)}b{chr(c)}" for c in codes]
    assert column(spark, texts, strip) == [text.strip() for text in texts]


def test_match_keys(spark):
    values = ["Müller  Anna", "anna MÜLLER", "Müller, Anna", None, "  ", "NA"]
    assert column(spark, values, match_key) == ["anna müller", "anna müller", "anna müller,", "", "", ""]


def test_surrogate_keys(spark):
    values = ["1", "1.0", " 1 ", "2", "3", "4", "01", "ü", " ", ".0", "{919446EE104D506E9EAC20CA0F91AFAE}", None, ""]
    expected = [
        "919446ee-104d-506e-9eac-20ca0f91afae", "919446ee-104d-506e-9eac-20ca0f91afae",
        "919446ee-104d-506e-9eac-20ca0f91afae", "c6fb4152-ebda-5123-92c4-f5dba588365c",
        "537af812-65b4-51b7-b91b-315c9c8dca33", "34e33749-8cf2-5961-ac91-b108cff6efee",
        "11ecb395-466f-5186-a3db-963d06097c75", "e15af2f2-79ea-5934-8f7d-c62b1d7aaa3a",
        "f7f99bcb-e70d-5dfb-bd5e-c3b1d8763850", "f7f99bcb-e70d-5dfb-bd5e-c3b1d8763850",
        "919446ee-104d-506e-9eac-20ca0f91afae", None, None,
    ]
    assert column(spark, values, surrogate_key) == expected


def test_surrogate_key_matches_python_uuid5(spark):
    import uuid

    ns = uuid.UUID("550e8400-e29b-41d4-a716-446655440000")
    values = ["abc", "Zürich-7", "10000000", "x" * 50, "日本"]
    assert column(spark, values, surrogate_key) == [str(uuid.uuid5(ns, v)) for v in values]


def test_calendar(spark):
    df = spark.createDataFrame([(dt.date(2021, 1, 3),), (dt.date(2024, 12, 30),)], "d date")
    cols = calendar_columns("d")
    rows = df.select(date_key("d").alias("k"), *[c.alias(n) for n, c in cols.items()]).collect()
    assert [tuple(r) for r in rows] == [(20210103, 2021, 1, 1, 53, 7, 3), (20241230, 2024, 4, 12, 1, 1, 30)]


def test_region_backfill(spark):
    rows = [("Shop West", None), ("Shop West", "None"), ("Shop West", ""), (None, None), ("", None), ("Shop West", "South")]
    df = spark.createDataFrame(rows, "title string, region string")
    got = [r[0] for r in df.select(backfill_region("title", "region")).collect()]
    assert got == ["West", "West", "", None, None, "South"]


def test_packed_keys_spell_out_the_same_keys_in_the_same_order(spark):
    ids = ["1", " 1.0 ", "01", "é", "{550E8400-e29b-41d4-a716-446655440000}", "urn:uuid:550e8400e29b41d4a716446655440001", "NA", None]  # made up for this test
    rows = with_surrogate_key(spark.createDataFrame([(i,) for i in ids], "source string"), "source", "text_id")
    both = with_surrogate_key(rows, "source", "key_id", packed=True)
    assert dict(both.dtypes)["key_id"] == "binary"
    assert all(r.key_id == r.text_id for r in text_keys(both).collect())
    found = both.select("text_id", "key_id").where("text_id IS NOT NULL").collect()
    assert [r.text_id for r in sorted(found, key=lambda r: bytes(r.key_id))] == sorted(r.text_id for r in found)
    assert text_keys(packed_keys(rows)).collect() == rows.collect()
