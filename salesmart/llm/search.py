"""Exact BM25 search for the best k documents, with block-max pruning.

Documents are dealt into shards, each small enough to be indexed in memory.  All
queries visit every shard; term statistics are those of the whole corpus, so
the shards' best lists merge into the exact result.  A task takes its shards one
after another and gets the queries once, so the copies of the queries grow with
the cores and not with the documents.

In a shard, frequent terms have their largest contribution stored for every
block of documents.  Together with the rare terms, which are summed exactly,
this bounds the score of each block.  The blocks with a query's highest bounds
are scored first; of the others, only those whose bound reaches the score of
the k-th best document so far.  Many queries visit a block together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm.repeats import word_hashes
from salesmart.llm.simhash import LOWER
from salesmart.workspace import materialize

K1, B = 1.2, 0.75
SHARD_DOCUMENTS = 16_000
TASKS_PER_CORE = 2
BLOCK, FIRST_BLOCKS = 64, 4
QUERIES_AT_ONCE = 128
FREQUENT = 1 / 16
DECIMALS = 6


def terms(text: str | None) -> np.ndarray:
    """A hash for each word, without regard to the case of A-Z."""
    return word_hashes((text or "").encode("utf-8", "surrogatepass").translate(LOWER).decode("utf-8", "surrogatepass")).view(np.int64)


class Shard:
    """Index of some documents for queries with the statistics of the whole corpus."""

    def __init__(self, ids: list[int | None], found: list[tuple[np.ndarray, np.ndarray]], mean_length: float):
        """`found` has the distinct terms of each document and how often each occurs."""
        sizes, lengths = [len(t) for t, _ in found], np.array([c.sum() for _, c in found], np.float32)
        self._terms, term = np.unique(np.concatenate([t for t, _ in found]), return_inverse=True)
        term = term.astype(np.int32)  # these arrays have an entry for each posting, so they are kept narrow
        # Alike documents share blocks, which keeps the bounds low: first by the most frequent word, then by length.
        commonest = np.array([t[c.argmax()] if len(t) else 0 for t, c in found])
        place = np.empty(len(found), np.int32)
        place[np.lexsort((lengths, commonest))] = np.arange(len(found))
        document = np.repeat(place, sizes)
        gain = np.concatenate([c for _, c in found]).astype(np.float32)
        gain *= (K1 + 1) / (gain + np.repeat((K1 * (1 - B + B * lengths / mean_length)).astype(np.float32), sizes))
        self.size = -(-len(found) // BLOCK) * BLOCK
        self.ids = np.full(self.size, None, object)
        self.ids[place] = ids
        self.documents = len(found)
        held = np.bincount(term, minlength=len(self._terms))
        frequent = np.flatnonzero(held > FREQUENT * len(found))
        self._column = np.full(len(self._terms), -1)
        self._column[frequent] = np.arange(len(frequent))
        dense = self._column[term] >= 0
        self._dense = np.zeros((self.size, len(frequent)), np.float32)
        self._dense[document[dense], self._column[term[dense]]] = gain[dense]
        self._bounds = self._dense.reshape(-1, BLOCK, len(frequent)).max(axis=1)
        order = np.argsort(term[~dense], kind="stable")
        self._documents, self._gains = document[~dense][order], gain[~dense][order]
        self._starts = np.append(0, np.cumsum(np.where(self._column < 0, held, 0)))

    def best(self, queries: list[tuple[np.ndarray, np.ndarray]], k: int, reached_before: np.ndarray | None = None) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each query, its terms and their weights, the places and scores of all documents that may be among the best k.

        Documents with less than `reached_before`, a score for each query, may be left out.
        """
        weights, rare = np.zeros((len(queries), self._dense.shape[1]), np.float32), np.zeros((len(queries), self.size))
        for i, (term, weight) in enumerate(queries):
            at = np.minimum(np.searchsorted(self._terms, term), max(0, len(self._terms) - 1))
            known = self._terms[at] == term if len(self._terms) else np.zeros(len(term), bool)
            at, weight = at[known], weight[known]
            column = self._column[at]
            weights[i, column[column >= 0]] = weight[column >= 0]
            at, weight = at[column < 0], weight[column < 0]
            held = self._starts[at + 1] - self._starts[at]
            listed = np.arange(held.sum()) + np.repeat(self._starts[at] - np.cumsum(held) + held, held)
            rare[i] = np.bincount(self._documents[listed], self._gains[listed] * np.repeat(weight.astype(float), held), self.size)
        slack = weights.sum(axis=1, dtype=float) * (K1 + 1) * max(1, weights.shape[1]) * np.finfo(np.float32).eps  # rounding of 32-bit sums
        blocks = (len(queries), -1, BLOCK)
        bounds = weights @ self._bounds.T + rare.reshape(blocks).max(axis=2) + slack[:, None]
        scores, least = np.full(rare.shape, -np.inf), np.zeros((len(queries), 1))
        if reached_before is not None:
            least = np.maximum(least, reached_before[:, None] - 10.0**-DECIMALS)  # scores are rounded
        first = np.argpartition(-bounds, min(FIRST_BLOCKS, bounds.shape[1]) - 1, axis=1)[:, :FIRST_BLOCKS]
        wanted = np.zeros(bounds.shape, bool)
        np.put_along_axis(wanted, first, True, axis=1)
        wanted &= bounds >= least - slack[:, None]
        self._score(wanted, weights, rare, scores)
        reached = np.take_along_axis(scores.reshape(blocks), first[:, :, None], axis=1).reshape(len(queries), -1)
        if k <= reached.shape[1]:
            least = np.maximum(least, np.partition(reached, -k, axis=1)[:, -k, None])
        self._score(~wanted & (bounds >= least - slack[:, None]), weights, rare, scores)
        found = []
        for i in range(len(queries)):
            places, used = np.flatnonzero(scores[i] >= least[i] - 2 * slack[i]), np.flatnonzero(weights[i])
            if len(places) > k:
                places = places[scores[i, places] >= np.partition(scores[i, places], -k)[-k] - 2 * slack[i]]
            exact = (self._dense[np.ix_(places, used)].astype(float) * weights[i, used]).sum(axis=1) + rare[i, places]
            found.append((places[exact > 0], exact[exact > 0].round(DECIMALS)))
        return found

    def _score(self, wanted: np.ndarray, weights: np.ndarray, rare: np.ndarray, scores: np.ndarray) -> None:
        """Fills in the scores of the blocks that each query wants."""
        for block in np.flatnonzero(wanted.any(axis=0)):
            asking, places = np.flatnonzero(wanted[:, block]), slice(block * BLOCK, min((block + 1) * BLOCK, self.documents))
            scores[asking, places] = weights[asking] @ self._dense[places].T + rare[asking, places]


def term_counts(docs: DataFrame) -> DataFrame:
    """Number of documents that hold each term, and under term NULL the number of all documents and of all words."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [terms(t) for t in batch["text"]]
            held, n = np.unique(np.concatenate([np.unique(t) for t in found]) if found else np.zeros(0, np.int64), return_counts=True)
            yield pd.DataFrame({"term": pd.array(held, "Int64"), "documents": n, "words": 0})
            yield pd.DataFrame({"term": pd.array([None], "Int64"), "documents": len(found), "words": sum(map(len, found))})

    return docs.select("text").mapInPandas(count, "term long, documents long, words long").groupBy("term").agg(F.sum("documents").alias("documents"), F.sum("words").alias("words"))


def weighted_queries(queries: DataFrame, counts: DataFrame, documents: int) -> DataFrame:
    """Distinct terms of each query_id with their BM25 weights; rows that share a query_id are one query."""

    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [np.unique(terms(t)) for t in batch["text"]]
            yield pd.DataFrame({"query_id": np.repeat(batch["query_id"], [len(t) for t in found]), "term": np.concatenate([*found, np.zeros(0, np.int64)])})

    held = queries.select("query_id", "text").mapInPandas(split, "query_id long, term long").distinct().join(counts, "term")
    weight = F.log(1 + (documents - F.col("documents") + 0.5) / (F.col("documents") + 0.5))
    return held.groupBy("query_id").agg(F.sort_array(F.collect_list(F.struct("term", weight.cast("float").alias("weight")))).alias("terms")).select("query_id", "terms.term", "terms.weight")


def dealing(documents: int, cores: int) -> tuple[int, int]:
    """Numbers of tasks and of shards; each task has equally many shards."""
    least = max(1, -(-documents // SHARD_DOCUMENTS))
    tasks = min(least, TASKS_PER_CORE * cores)
    return tasks, -(-least // tasks) * tasks


def search(docs: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The k documents with the highest BM25 score for each query, as query_id, rank (from 1), doc_id and score.

    `queries` has query_id and text.  Equal scores are ordered by doc_id.
    Documents that share no word with a query are not found by it; NULL texts
    have no words; repeated rows are found as often as they occur.
    """
    counts = materialize(term_counts(docs))
    total = counts.where("term IS NULL").first()
    n, words = (total["documents"], total["words"]) if total else (0, 0)
    tasks, shards = dealing(n, docs.sparkSession.sparkContext.defaultParallelism)
    asked = weighted_queries(queries.where("query_id IS NOT NULL"), counts.where("term IS NOT NULL"), n)
    everywhere = asked.withColumn("task", F.explode(F.sequence(F.lit(0), F.lit(tasks - 1)))).select("task", F.lit(-1).alias("shard"), F.col("query_id").alias("id"), F.lit(None).cast("string").alias("text"), "term", "weight")
    none = [F.lit(None).cast(t).alias(c) for c, t in (("term", "array<long>"), ("weight", "array<float>"))]
    dealt = docs.withColumn("shard", F.pmod(F.xxhash64("doc_id", "text", F.monotonically_increasing_id()), F.lit(shards)).cast("int"))
    dealt = dealt.select((F.col("shard") % tasks).alias("task"), "shard", F.col("doc_id").alias("id"), "text", *none)

    def answers(asked: list[pd.DataFrame], ids: list, held: list, best: pd.DataFrame) -> pd.DataFrame:
        """The best of one more shard and of those before, for each query."""
        index, found, first = Shard(ids, held, words / n), [best], 0
        full = best.groupby("query")["score"].agg(["size", "min"]).query("size == @k")["min"]
        least = np.zeros(sum(map(len, asked)))
        least[full.index] = full
        for batch in asked:
            for start in range(0, len(batch), QUERIES_AT_ONCE):
                some, rows = batch.iloc[start : start + QUERIES_AT_ONCE], []
                better = index.best(list(zip(some["term"], some["weight"], strict=True)), k, least[first : first + len(some)])
                for query, (places, scores) in enumerate(better, first):
                    rows += sorted(((query, index.ids[p], s) for p, s in zip(places, scores, strict=True)), key=lambda r: (-r[2], r[1] is None, r[1] or 0))[:k]
                found.append(pd.DataFrame(rows, columns=best.columns).astype(best.dtypes))
                first += len(some)
        return pd.concat(found, ignore_index=True).sort_values(["query", "score", "doc_id"], ascending=[True, False, True]).groupby("query").head(k)

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        asked, ids, held, at = [], [], [], None
        best = pd.DataFrame(columns=["query", "doc_id", "score"]).astype({"query": "int64", "doc_id": "Int64", "score": "float64"})
        for batch in batches:  # the queries come first, then shard after shard
            for shard, part in batch.groupby("shard"):
                if shard < 0:
                    asked.append(part[["id", "term", "weight"]])
                    continue
                if shard != at and held and asked:
                    best = answers(asked, ids, held, best)
                if shard != at:
                    at, ids, held = shard, [], []
                ids += part["id"].astype("Int64").astype(object).where(part["id"].notna(), None).tolist()
                held += [(term, n.astype(np.int32)) for term, n in (np.unique(terms(t), return_counts=True) for t in part["text"])]
        if asked and held:
            best = answers(asked, ids, held, best)
            names = np.concatenate([part["id"].to_numpy("int64") for part in asked])
            yield pd.DataFrame({"query_id": names[best["query"]], "doc_id": best["doc_id"].array, "score": best["score"].array})

    found = dealt.union(everywhere).repartitionById(tasks, "task").sortWithinPartitions("shard").mapInPandas(find, "query_id long, doc_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "doc_id", "score")
