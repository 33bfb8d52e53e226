"""Buying patterns, misspelt names and forecasts, compared with trying everything on small made-up data."""

import datetime as dt
import random
from collections import Counter
from itertools import combinations, product

import pytest

from salesmart.operators.spelling import one_error_apart
from salesmart.plans import patterns

TITLES = ["Bag", "Lamp", "Chair", "Tent", "Mug"]
PRODUCTS = [(str(i), t) for i, t in enumerate([*TITLES, "Bag", None])]  # two products share a title, one has none


@pytest.fixture(scope="module")
def dim_product(spark):
    return spark.createDataFrame(PRODUCTS, "product_id string, title string")


def sold(rng, orders):
    """(order, customer, day, product): some orders repeat a product, a few lack an order id or a customer."""
    rows = []
    for o in range(orders):
        customer, day = rng.choice([None, *range(12)]), 20240100 + rng.randint(1, 28)
        rows += [(None if o == 3 else o, customer, day, str(rng.randrange(7))) for _ in range(rng.randint(1, 6))]
    return rows


def fact(spark, rows):
    return spark.createDataFrame(rows, "order_id long, customer_id long, date_key int, product_id string")


def test_rules_equal_brute_force(spark, dim_product):
    rows, titles = sold(random.Random(1), 80), dict(PRODUCTS)
    baskets = {}
    for order, _, _, p in rows:
        if order is not None and titles[p]:
            baskets.setdefault(order, set()).add(titles[p])
    count = Counter(frozenset(c) for b in baskets.values() for k in range(1, 6) for c in combinations(sorted(b), k))
    expected = {}
    for items, n in count.items():
        if n >= 10 and len(items) > 1:
            for c in items:
                confidence = n / count[items - {c}]
                expected[tuple(sorted(items - {c})), c] = (n, confidence, confidence / (count[frozenset([c])] / len(baskets)))
    got = {(tuple(r.antecedent), r.consequent): (r.orders, r.confidence, r.lift) for r in patterns.association_rules(fact(spark, rows), dim_product).collect()}
    assert max(len(a) for a, _ in expected) >= 2 and got.keys() == expected.keys()
    assert all(got[k] == pytest.approx(expected[k]) for k in got)


def follows(days, pattern):
    at = 0
    for want in pattern:
        while at < len(days) and not want <= days[at]:
            at += 1
        if at == len(days):
            return False
        at += 1
    return True


def test_next_purchases_equal_brute_force(spark, dim_product, monkeypatch):
    monkeypatch.setattr(patterns.support, "__defaults__", (4,))
    rows, titles = sold(random.Random(2), 60), dict(PRODUCTS)
    rows += [(1000, 1, 20240101, "0"), (1000, 2, 20240101, "0")]  # an order that matches two customers
    history = {}
    for order, customer, day, p in rows:
        if None not in (order, customer, titles[p]) and order != 1000:
            history.setdefault(customer, {}).setdefault(day, set()).add(titles[p])
    histories = [[d[k] for k in sorted(d)] for d in history.values()]
    sets = [frozenset(c) for k in (1, 2, 3) for c in combinations(TITLES, k)]
    expected, level = {}, [((s,), sum(follows(h, (s,)) for h in histories)) for s in sets]
    while level := [(p, n) for p, n in level if n >= 4]:
        expected |= {tuple(tuple(sorted(s)) for s in p): n for p, n in level if len(p) > 1}
        level = [(q, sum(follows(h, q) for h in histories)) for (p, _), s in product(level, sets) for q in [(*p, s)]]
    got = {tuple(map(tuple, r.pattern)): r.customers for r in patterns.next_purchases(fact(spark, rows), dim_product).collect()}
    assert expected and got == expected


def test_patterns_of_nothing(spark, dim_product):
    assert patterns.association_rules(fact(spark, []), dim_product).collect() == []
    assert patterns.next_purchases(fact(spark, [(1, 1, 20240101, "1")]), dim_product).collect() == []


def one_edit(a, b):
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def test_keys_one_error_apart_equal_brute_force(spark):
    rng = random.Random(4)
    keys = [" ".join(sorted("".join(rng.choice("abé") for _ in range(rng.randint(1, 3))) for _ in range(rng.randint(1, 3)))) for _ in range(150)]
    typed, known = set(keys[:75]) | {""}, set(keys[75:]) | {"", "a"}

    def near(a, b):
        left, right = Counter(a.split()), Counter(b.split())
        x, y = list((left - right).elements()), list((right - left).elements())
        return len(x) == len(y) == 1 and one_edit(x[0], y[0])

    expected = {(a, b) for a in typed for b in known if near(a, b)}
    got = one_error_apart(spark.createDataFrame([(k,) for k in typed], "typed_key string"), spark.createDataFrame([(k,) for k in known], "known_key string"))
    assert len(expected) > 20 and {tuple(r) for r in got.collect()} == expected
