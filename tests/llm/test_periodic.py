"""Periodic runs, compared with trying every period at every place."""

import random

from salesmart.llm import periodic


def all_runs(words, repeats, least):
    found = []
    for p in range(1, len(words) // repeats + 1):
        i = 0
        while i + p < len(words):
            j = i
            while j + p < len(words) and words[j] == words[j + p]:
                j += 1
            length, run = j - i + p, words[i : j + p]
            if j > i and length >= max(least, repeats * p) and all(run[q:] != run[:-q] for q in range(1, p)):
                found.append((i, p, length))
            i = max(j, i + 1)
    return sorted(found)


def random_words(rng):
    words = [str(rng.randrange(rng.choice([1, 2, 3, 5, 20]))) for _ in range(rng.randint(0, 60))]
    if len(words) > 5 and rng.random() < 0.7:
        start = rng.randrange(len(words))
        period = rng.randint(1, max(1, (len(words) - start) // 3))
        words = [w if i < start else words[start + (i - start) % period] for i, w in enumerate(words)]
    return words


def test_runs_equal_brute_force():
    rng = random.Random(5)
    for _ in range(1500):
        words = random_words(rng)
        assert [tuple(r) for r in periodic.word_runs(words).tolist()] == all_runs(words, 4, 6), words
        if words:
            codes = periodic.pd.factorize(periodic.np.array(words, object))[0] + 1
            assert [tuple(r) for r in periodic.runs_in(codes, 2, 2).tolist()] == all_runs(words, 2, 2), words


def test_documents(spark):
    loop = "Home News Sport " * 5 + "End"
    rows = [(1, loop, 0), (1, loop, 0), (2, None, 0), (3, " \n", 0), (4, "no no no no no no", 0), (5, "a b c d", 0), (None, "x", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs int")
    got = sorted((tuple(r) for r in periodic.without_runs(docs).collect()), key=str)
    menu = (1, 16, [(0, 3, 15)], "Home News Sport End")
    assert got == sorted([menu, menu, (2, 0, [], ""), (3, 0, [], ""), (4, 6, [(0, 1, 6)], "no"), (5, 4, [], "a b c d"), (None, 1, [], "x")], key=str)
    assert periodic.without_runs(docs.limit(0)).collect() == []


def test_long_text():
    words = [str(i % 977) for i in range(60_000)]
    assert periodic.word_runs(["start", *words]).tolist() == [(1, 977, 60_000)]
