"""Hierarchical Pitman-Yor language model, trained and applied as Spark jobs.

The context of a word is the word before it.  Each context is a restaurant, all
of whose tables are customers of one shared parent restaurant; the base of the
parent is uniform over the known words and one unknown.  Gibbs sweeps seat the
customers of every word anew; the predictive probabilities of several sweeps are
averaged.  Contexts are hashed to CONTEXTS restaurants, so that their totals have
a bounded size; rare words of a very large vocabulary share one.

A word's customers in all contexts lie in one part of the hash range.  Those of
common words are spread by context, and their customers in the parent are among
the totals that pass between the parts after each sweep.  Seats are drawn by a
hash of word, context and sweep, so results don't depend on the number of parts,
and a part repeats earlier sweeps from their totals instead of storing them.
Pairs of words that make up much of the text are scored where their documents are.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.repeats import runs
from salesmart.llm.search import terms
from salesmart.workspace import materialize

FREQUENT = 1 / 2000  # share of the training tokens that makes a word common, or a pair of words
WARM_UP, SAMPLES = 2, 3
STRENGTH = 1.0
EXACT_SEATS = 64
CONTEXTS = 1 << 20
CONTEXT_BITS = np.uint64(CONTEXTS - 1)
END = np.uint64(0xE4D * CONTEXTS)
SLICES = 16
COUNT = np.dtype([("key", "<u8"), ("n", "<u4")])
ENTRY = np.dtype([("key", "<u8"), ("document", "<u8"), ("n", "<u4")])
SCORE = np.dtype([("document", "<u8"), ("tokens", "<u4"), ("known", "<u4"), ("base", "<f8"), ("score", "<f8")])
TOGETHER = 1 << 18  # records scored at once
TEXT = 1 << 22  # characters whose words are looked up at once


class Corpus(NamedTuple):
    """What all parts need to know of the training text: tokens, distinct ones, discounts of contexts and parent, common words and their counts, and customers of each context."""

    tokens: int
    words: int
    discount: float
    parent_discount: float
    common: np.ndarray
    seen: np.ndarray
    customers: np.ndarray


class Totals(NamedTuple):
    """After a sweep: tables of each context, customers of the common words in the parent, all tables of the parent and the customers seated there."""

    tables: np.ndarray
    common: np.ndarray
    parent_tables: int
    parent_customers: int


class Shared:
    """A value that tasks of several jobs read.  It is broadcast once and compressed, since every executor keeps it on disk."""

    def __init__(self, value):
        self._sent = SparkSession.active().sparkContext.broadcast(zstandard.compress(pickle.dumps(value), 3))

    def get(self):
        return pickle.loads(zstandard.decompress(self._sent.value))


def keys(text: str | None) -> np.ndarray:
    """A key for each word and one for the end: a hash of the word above that of the word before it; 0 is the context at the start."""
    words = np.append(terms(text).view(np.uint64) & ~CONTEXT_BITS, END)
    return words | np.append(np.uint64(0), words[:-1] >> np.uint64(44))


def find(sorted_: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each value is in a sorted array, and whether it is there at all; the place of a missing one is 0."""
    at = np.searchsorted(sorted_, wanted)
    found = np.append(sorted_, np.uint64(0))[at] == wanted
    found &= at < len(sorted_)
    return np.where(found, at, 0), found


def mixed(values: np.ndarray) -> np.ndarray:
    """64-bit values whose bits all depend on all bits of the given ones."""
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values = (values ^ (values >> np.uint64(shift))) * np.uint64(factor)
    return values ^ (values >> np.uint64(31))


def part_of(key: np.ndarray, common: np.ndarray, parts: int) -> np.ndarray:
    """The part of each key: by its word, or by word and context for common words."""
    word = key & ~CONTEXT_BITS
    return (mixed(np.where(find(common, word)[1], key, word)) % np.uint64(parts)).astype(np.int64)


def pack(rows: np.ndarray, part: np.ndarray) -> pd.DataFrame:
    """A row for each part, with its records in one compressed value: columns apart, keys as differences, bytes of one rank together."""
    order = np.argsort(part, kind="stable")
    rows, part = rows[order], part[order]
    starts, zstd, blocks = np.flatnonzero(np.diff(part, prepend=-1)), zstandard.ZstdCompressor(level=1), []
    for a, b in zip(starts, [*starts, len(rows)][1:], strict=True):
        columns = [np.diff(rows[c][a:b], prepend=rows[c].dtype.type(0)) if c in ("key", "document") else rows[c][a:b].copy() for c in rows.dtype.names]
        blocks.append(zstd.compress(b"".join(c.view(np.uint8).reshape(b - a, -1).T.tobytes() for c in columns)))
    return pd.DataFrame({"part": part[starts], "records": blocks})


def unpack(blocks: list[bytes], dtype: np.dtype) -> np.ndarray:
    """The records of all blocks."""
    found = [np.zeros(0, dtype)]
    for block in blocks:
        data = np.frombuffer(zstandard.ZstdDecompressor().decompress(block), np.uint8)
        rows, offset = np.empty(len(data) // dtype.itemsize, dtype), 0
        for name in dtype.names:
            width = dtype[name].itemsize * len(rows)
            column = np.ascontiguousarray(data[offset : offset + width].reshape(-1, len(rows)).T).view(dtype[name]).ravel()
            rows[name] = np.cumsum(column, dtype=np.uint64) if name in ("key", "document") else column
            offset += width
        found.append(rows)
    return np.concatenate(found)


def common_words(docs: DataFrame) -> np.ndarray:
    """Sorted hashes of the words that make up a share of FREQUENT of the text; there are at most 1 / FREQUENT of them."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            every = np.concatenate([np.zeros(0, np.uint64), *[keys(t) & ~CONTEXT_BITS for t in batch["text"]]])
            word, n = np.unique(every, return_counts=True)
            often = n >= FREQUENT / 8 * len(every)  # what is rarer in a batch hardly adds to a common word
            yield pd.DataFrame({"word": pd.array([*word[often].view(np.int64), None], "Int64"), "n": [*n[often], len(every)]})

    counts = materialize(docs.select("text").mapInPandas(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")))
    total = counts.where("word IS NULL").first()
    found = counts.where((F.col("word").isNotNull()) & (F.col("n") >= FREQUENT * (total["n"] if total else 0))).collect()
    return np.sort(np.array([r["word"] for r in found], np.int64).view(np.uint64))


def count_words(docs: DataFrame, common: np.ndarray, parts: int) -> DataFrame:
    """COUNT records of all words in their contexts, one row for each part, with totals for the discounts."""

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            key, n = np.unique(np.concatenate([np.zeros(0, np.uint64), *[keys(t) for t in batch["text"]]]), return_counts=True)
            rows = np.empty(len(key), COUNT)
            rows["key"], rows["n"] = key, n
            yield pack(rows, part_of(key, common, parts))

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, blocks = 0, []
        for batch in batches:
            part, blocks = batch["part"].iloc[0], blocks + batch["records"].tolist()
        rows = unpack(blocks, COUNT)
        rows = rows[np.argsort(rows["key"], kind="stable")]
        starts, _ = runs(rows["key"])
        if len(starts):
            n, rows = np.add.reduceat(rows["n"], starts), rows[starts]
            rows["n"] = n
            words, _ = runs(rows["key"] & ~CONTEXT_BITS)
            held = np.diff(words, append=len(rows))[~find(common, rows["key"][words] & ~CONTEXT_BITS)[1]]  # contexts of each word that is whole here
            yield pack(rows, np.full(len(rows), part)).assign(tokens=int(n.sum()), words=len(held), ones=int((n == 1).sum()), twos=int((n == 2).sum()), parent_ones=int((held == 1).sum()), parent_twos=int((held == 2).sum()))

    sent = docs.select("text").mapInPandas(send, "part int, records binary").repartitionById(parts, "part")
    return materialize(sent.mapInPandas(add, "part int, records binary, tokens long, words long, ones long, twos long, parent_ones long, parent_twos long"))


def seat(n: np.ndarray, opening: np.ndarray, discount: float, key: np.ndarray, turn: int) -> np.ndarray:
    """Tables taken by n customers who arrive one by one; `opening` is the weight of a new table, `key` and `turn` decide the draw.

    Beyond EXACT_SEATS they arrive in groups of an eighth of those seated.  A group
    opens the expected number of tables at the odds of its first, rounded up or down at random.
    """
    tables, seated, open_ = np.ones(len(n), np.int64), 1, np.flatnonzero(n > 1)
    while len(open_):
        step = max(1, seated // 8) if seated >= EXACT_SEATS else 1
        weight, taken = opening[open_], tables[open_]
        draw = mixed(key[open_] + mixed(np.array([seated * 64 + turn], np.uint64))) / 2.0**64
        expected = np.minimum(step, n[open_] - seated) * weight / (weight + seated - discount * taken)
        tables[open_] += np.floor(expected + draw).astype(np.int64)
        seated += step
        open_ = open_[n[open_] > seated]
    return tables


def seat_parent(word: np.ndarray, customers: np.ndarray, totals: Totals, corpus: Corpus, turn: int) -> np.ndarray:
    """Tables of some words in the parent, in the sweep after `totals`."""
    opening = (STRENGTH + corpus.parent_discount * totals.parent_tables) / (corpus.words + 1)
    return np.where(customers > 0, seat(customers, np.full(len(word), opening), corpus.parent_discount, word, turn), 0)


def parent_probability(customers: np.ndarray, tables: np.ndarray, all_customers: int, all_tables: int, corpus: Corpus) -> np.ndarray:
    new = (STRENGTH + corpus.parent_discount * all_tables) / (corpus.words + 1)
    return (customers - corpus.parent_discount * tables + new) / (STRENGTH + all_customers)


class Restaurants:
    """The customers of one part's words in their contexts and in the parent."""

    def __init__(self, counts: np.ndarray, corpus: Corpus):
        self.corpus, self.key, self.n = corpus, counts["key"].copy(), counts["n"].astype(np.int32)
        self.context = (self.key & CONTEXT_BITS).astype(np.int32)
        self.starts, word = runs(self.key & ~CONTEXT_BITS)
        self.words = self.key[self.starts] & ~CONTEXT_BITS
        self._many = np.flatnonzero(self.n > 1)  # a single customer has no choice of tables
        self._word = word[self._many]
        self._place, self.common = find(corpus.common, self.words)
        self.tables = np.ones(len(self.key), np.int32)
        self.parent_customers, self.parent_tables = self._sums(self.tables), np.ones(len(self.words), np.int64)
        self.common_customers = self.common_tables = np.zeros(len(corpus.common), np.int64)

    def _sums(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, self.starts, dtype=np.int64) if len(self.starts) else np.zeros(0, np.int64)

    def _whole(self, own: np.ndarray, of_common: np.ndarray) -> np.ndarray:
        """Values of the words held here, those of common words taken from all parts."""
        return np.where(self.common, np.append(of_common, 0)[self._place], own)

    def seen(self) -> np.ndarray:
        """How often each word held here was seen in all parts."""
        return self._whole(self._sums(self.n), self.corpus.seen)

    def sweep(self, totals: Totals, turn: int) -> None:
        """Seats all customers anew, given the totals of the sweep before."""
        self.common_customers = totals.common
        self.common_tables = seat_parent(self.corpus.common, totals.common, totals, self.corpus, turn)
        self.parent_customers = self._whole(self._sums(self.tables), totals.common)
        self.parent_tables = self._whole(seat_parent(self.words, self.parent_customers, totals, self.corpus, turn), self.common_tables)
        below = parent_probability(self.parent_customers, self.parent_tables, int(totals.tables.sum()), totals.parent_tables, self.corpus)
        many = self._many
        opening = (STRENGTH + self.corpus.discount * totals.tables[self.context[many]]) * below[self._word]
        self.tables = np.ones(len(self.key), np.int32)
        self.tables[many] = seat(self.n[many], opening, self.corpus.discount, self.key[many], turn)

    def sums(self) -> np.ndarray:
        """What this part adds to the totals: tables of each context, customers of common words in the parent, tables of other words there."""
        common = np.bincount(self._place[self.common], self._sums(self.tables)[self.common], len(self.corpus.common))
        return np.concatenate([np.bincount(self.context, self.tables, CONTEXTS), common, [self.parent_tables[~self.common].sum()]]).astype(np.int64)


class Predictor:
    """Predictive probabilities averaged over the sweeps after the warm-up."""

    def __init__(self, rooms: Restaurants, history: list[Shared]):
        self._rooms, self._samples = rooms, []
        after = history[0].get()
        for turn, totals in enumerate(history[1:], 1):
            rooms.sweep(after, turn)
            after = totals.get()
            if turn > WARM_UP:
                below = lambda customers, tables, after=after: parent_probability(customers, tables, after.parent_customers, after.parent_tables, rooms.corpus)
                self._samples.append((after.tables, rooms.tables, below(rooms.parent_customers, rooms.parent_tables), below(rooms.common_customers, rooms.common_tables), below(0, 0)))

    def __call__(self, key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How often the word of each key was seen in training, and its probability in its context; an unknown word has that of one unseen dish."""
        rooms, corpus, word = self._rooms, self._rooms.corpus, key & ~CONTEXT_BITS
        context = (key & CONTEXT_BITS).astype(np.int64)
        (here, seated), (at, known), (place, common) = find(rooms.key, key), find(rooms.words, word), find(corpus.common, word)
        pick = lambda own, of_common, other: np.where(common, np.append(of_common, 0)[place], np.where(known, np.append(own, 0)[at], other))
        n, mean = np.where(seated, np.append(rooms.n, 0)[here], 0), np.zeros(len(key))
        for tables, own, below, below_common, below_new in self._samples:
            kept = n - corpus.discount * np.where(seated, np.append(own, 0)[here], 0)
            mean += kept + (STRENGTH + corpus.discount * tables[context]) * pick(below, below_common, below_new)
        return pick(rooms.seen(), corpus.seen, 0), mean / (len(self._samples) * (STRENGTH + corpus.customers[context]))


def summed(counted: DataFrame, values_of) -> np.ndarray:
    """The sum over all parts of an array that `values_of` makes of a part's COUNT records; its length doesn't depend on the data."""

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for block in batch["records"]:
                pieces = np.array_split(values_of(unpack([block], COUNT)), SLICES)
                yield pd.DataFrame({"slice": range(SLICES), "sums": [zstandard.compress(p.view(np.uint8).reshape(-1, 8).T.tobytes(), 1) for p in pieces]})

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for at, block in zip(batch["slice"], batch["sums"], strict=True):
                values = np.ascontiguousarray(np.frombuffer(zstandard.decompress(block), np.uint8).reshape(8, -1).T).view(np.int64).ravel()
                sums[at] = sums[at] + values if at in sums else values
        yield pd.DataFrame({"slice": list(sums), "sums": [s.tobytes() for s in sums.values()]})

    sent = counted.select("records").mapInPandas(send, "slice int, sums binary").repartitionById(SLICES, "slice")
    found = {r["slice"]: np.frombuffer(r["sums"], np.int64) for r in sent.mapInPandas(add, "slice int, sums binary").collect()}
    return np.concatenate([found[at] for at in range(SLICES)]) if found else values_of(np.zeros(0, COUNT))


def describe(counted: DataFrame, common: np.ndarray) -> Corpus:
    """What count_words found, with the customers of all contexts and of the common words from all parts."""
    sums = counted.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in counted.columns[2:]]).first()

    def customers(rows: np.ndarray) -> np.ndarray:
        place, found = find(common, rows["key"] & ~CONTEXT_BITS)
        customers = np.bincount((rows["key"] & CONTEXT_BITS).astype(np.int64), rows["n"], CONTEXTS)
        seen, contexts = np.bincount(place[found], rows["n"][found], len(common)), np.bincount(place[found], minlength=len(common))
        return np.concatenate([customers, seen, contexts]).astype(np.int64)

    held, seen, contexts = np.split(summed(counted, customers), [CONTEXTS, CONTEXTS + len(common)])
    share = lambda ones, twos: min(0.95, max(0.05, ones / max(1, ones + 2 * twos)))
    parent = share(sums["parent_ones"] + (contexts == 1).sum(), sums["parent_twos"] + (contexts == 2).sum())
    return Corpus(sums["tokens"], sums["words"] + len(common), share(sums["ones"], sums["twos"]), float(parent), common, seen, held)


def sample(counted: DataFrame, known: Shared) -> list[Shared]:
    """Totals before the first sweep and after each one."""
    history: list[Shared] = []
    corpus, last = known.get(), None
    for turn in range(WARM_UP + SAMPLES + 1):

        def values(rows: np.ndarray) -> np.ndarray:
            rooms = Restaurants(rows, known.get())
            for at, before in enumerate(history, 1):
                rooms.sweep(before.get(), at)
            return rooms.sums()

        sums = summed(counted, values)
        tables, common, others = sums[:CONTEXTS].astype(np.int32), sums[CONTEXTS:-1], int(sums[-1])
        of_common = seat_parent(corpus.common, last.common, last, corpus, turn).sum() if last else len(common)
        last = Totals(tables, common, others + int(of_common), int((last or Totals(tables, common, 0, 0)).tables.sum()))
        history = [*history, Shared(last)]
    return history


class Frequent(NamedTuple):
    """Sorted keys of frequent pairs, how often their word was seen, and its probability."""

    key: np.ndarray
    seen: np.ndarray
    probability: np.ndarray


def frequent_pairs(counted: DataFrame, known: Shared, history: list[Shared]) -> Frequent:
    """What scores the pairs of words with a share of FREQUENT of the training text; there are at most 1 / FREQUENT of them."""

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        corpus = known.get()
        for batch in batches:
            for block in batch["records"]:
                rows = unpack([block], COUNT)
                often = rows["key"][rows["n"] >= FREQUENT * corpus.tokens]
                if len(often):
                    seen, probability = Predictor(Restaurants(rows, corpus), history)(often)
                    yield pd.DataFrame({"key": often.view(np.int64), "seen": seen, "probability": probability})

    found = counted.select("records").mapInPandas(score, "key long, seen long, probability double").collect()
    key = np.array([r["key"] for r in found], np.int64).view(np.uint64)
    order = np.argsort(key)
    return Frequent(key[order], np.array([r["seen"] for r in found], np.int64)[order], np.array([r["probability"] for r in found], np.float64)[order])


def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The same rows in pieces of at most TEXT characters, or of one longer text, as a word takes many times its size in memory."""
    for batch in batches:
        start, held = 0, 0
        for at, n in enumerate(len(t or "") for t in batch["text"]):
            if held and held + n > TEXT:
                yield batch.iloc[start:at]
                start, held = at, 0
            held += n
        if start < len(batch):
            yield batch.iloc[start:]


def entries_of(batch: pd.DataFrame) -> np.ndarray:
    """ENTRY records of all words of some documents."""
    found = [np.unique(keys(t), return_counts=True) for t in batch["text"]]
    rows = np.empty(sum(len(k) for k, _ in found), ENTRY)
    if found:
        rows["key"], rows["n"] = (np.concatenate(x) for x in zip(*found, strict=True))
        rows["document"] = np.repeat(batch["document"].to_numpy().view(np.uint64), [len(k) for k, _ in found])
    return rows


def document_scores(rows: np.ndarray, seen: np.ndarray, probability: np.ndarray, corpus: Corpus) -> np.ndarray:
    """SCORE records of the documents that ENTRY records belong to."""
    scored = np.empty(len(rows), SCORE)
    scored["document"], scored["tokens"], scored["known"] = rows["document"], rows["n"], rows["n"] * (seen > 0)
    scored["base"] = rows["n"] * np.log10((seen + 1) / (corpus.tokens + corpus.words + 1))
    scored["score"] = rows["n"] * np.log10(probability)
    return added(scored)


def score_documents(docs: DataFrame, training: DataFrame) -> DataFrame:
    """Scores all `docs` with a model of all `training` documents.

    Returns doc_id, n_tokens (words and one end), n_known (tokens seen in
    training), train_tokens, base_score (add-one unigram model) and score, both
    log10 probabilities of the whole text.  NULL texts are empty, repeated rows
    are scored alike; without training documents every token is unknown.
    """
    parts = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), docs.rdd.getNumPartitions())
    common = common_words(training)
    counted = count_words(training, common, parts)
    corpus = describe(counted, common)
    train_tokens, known = corpus.tokens, Shared(corpus)
    history = sample(counted, known)
    frequent = frequent_pairs(counted, known, history)
    document_part = lambda rows: (rows["document"] % np.uint64(parts)).astype(np.int64)

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        corpus = known.get()
        for batch in pieces(batches):
            rows = entries_of(batch)
            at, often = find(frequent.key, rows["key"])
            scored = document_scores(rows[often], frequent.seen[at[often]], frequent.probability[at[often]], corpus)
            rows = rows[~often]
            yield pack(rows, part_of(rows["key"], common, parts)).assign(counts=None, scored=None)
            yield pack(scored, document_part(scored)).rename(columns={"records": "scored"}).assign(records=None, counts=None)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        corpus, blocks, counts = known.get(), [], []
        for batch in batches:
            blocks += batch["records"].dropna().tolist()
            counts += batch["counts"].dropna().tolist()
            yield batch.loc[batch["scored"].notna(), ["part", "scored"]].rename(columns={"scored": "records"})
        predict, waiting = Predictor(Restaurants(unpack(counts, COUNT), corpus), history), []
        while blocks or waiting:
            if blocks:
                waiting.append(unpack([blocks.pop()], ENTRY))
            if not blocks or sum(map(len, waiting)) >= TOGETHER:
                rows, waiting = np.concatenate(waiting), []
                scored = document_scores(rows, *predict(rows["key"]), corpus)
                yield pack(scored, document_part(scored))

    def total(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = added(unpack([b for batch in batches for b in batch["records"]], SCORE))
        yield pd.DataFrame({name: rows[name].view(np.int64) if name == "document" else rows[name] for name in SCORE.names})

    keyed = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("document"), "text")
    entries = keyed.select("document", "text").mapInPandas(send, "part int, records binary, counts binary, scored binary")
    learned = counted.select("part", F.lit(None).cast("binary").alias("records"), F.col("records").alias("counts"), F.lit(None).cast("binary").alias("scored"))
    scores = entries.union(learned).repartitionById(parts, "part").mapInPandas(score, "part int, records binary")
    scores = scores.repartitionById(parts, "part").mapInPandas(total, "document long, tokens long, known long, base double, score double")
    rows = keyed.select("doc_id", "document")
    copies = rows.groupBy("document").agg(F.count("*").alias("copies"))  # repeated rows were added up
    each = scores.join(copies, "document").select("document", *[(F.col(c) / F.col("copies")).alias(c) for c in ("tokens", "known", "base", "score")])
    return rows.join(each, "document").select(
        "doc_id", F.col("tokens").cast("long").alias("n_tokens"), F.col("known").cast("long").alias("n_known"), F.lit(train_tokens).cast("long").alias("train_tokens"), F.col("base").alias("base_score"), "score"
    )


def added(rows: np.ndarray) -> np.ndarray:
    """One SCORE record for each document, with the sums of its records."""
    rows = rows[np.argsort(rows["document"], kind="stable")]
    starts, _ = runs(rows["document"])
    sums = rows[starts]
    for name in SCORE.names[1:] if len(starts) else ():
        sums[name] = np.add.reduceat(rows[name], starts)
    return sums
