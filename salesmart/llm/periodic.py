"""Finds stretches of a text that repeat with a period, such as looping menus or stuck generators.

A run is a stretch that repeats its first words several times and cannot be
longer.  Each run holds a Lyndon root, the smallest rotation of its period in
the order of the words or in the reverse order, and every place starts one
candidate in each order.  A candidate is extended both ways by the longest
common extension of two places, which is the depth of the lowest common
ancestor of two leaves: one suffix tree answers for the document, one for its
reversal, and after an Euler tour each answer takes constant time.

Building trees is slow in Python, so words that cannot lie in any run are cut
out before: within a run, every three words in a row come back often.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

REPEATS, LENGTH = 4, 6
RUN = np.dtype([("start", np.int64), ("period", np.int64), ("length", np.int64)])


class SuffixTree:
    """Suffix tree of `text`, whole numbers from 1 on, built from left to right by Ukkonen's method."""

    def __init__(self, text: np.ndarray):
        self.n = n = len(text) + 1
        self.symbols = width = int(text.max(initial=0)) + 1
        text = [*text.tolist(), 0]
        start, end, link, go, leaves = [0], [0], [0], {}, []
        node, edge, length, waiting = 0, 0, 0, 0  # where the next suffix is inserted, and how many are due
        for i, symbol in enumerate(text):
            waiting += 1
            unlinked = 0
            while waiting:
                if not length:
                    edge = i
                key = node * width + text[edge]
                child = go.get(key)
                if child is None:
                    go[key] = len(start)
                    leaves.append(len(start))
                    start.append(i)
                    end.append(n)
                    link.append(0)
                    if unlinked:
                        link[unlinked] = node
                    unlinked = 0
                else:
                    at = start[child]
                    size = end[child] - at
                    if length >= size:
                        edge += size
                        length -= size
                        node = child
                        continue
                    if text[at + length] == symbol:
                        length += 1
                        if unlinked:
                            link[unlinked] = node
                        break
                    inner = len(start)
                    start += at, i
                    end += at + length, n
                    link += 0, 0
                    go[key] = inner
                    go[inner * width + symbol] = inner + 1
                    go[inner * width + text[at + length]] = child
                    leaves.append(inner + 1)
                    start[child] = at + length
                    if unlinked:
                        link[unlinked] = inner
                    unlinked = inner
                waiting -= 1
                if node:
                    node = link[node]
                elif length:
                    length -= 1
                    edge = i - waiting + 1
        self._leaves, self._sizes = leaves, (np.array(end) - np.array(start)).tolist()
        keys = np.fromiter(go.keys(), np.int64, len(go))
        order = np.argsort(keys)
        self._children = np.fromiter(go.values(), np.int64, len(go))[order].tolist()
        self._first = np.searchsorted(keys[order], np.arange(len(start) + 1) * width).tolist()
        self._end = int(keys[order[0]]) == 0  # the root's first child is the end of the text

    def tour(self, falling: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """Rank of each suffix, and the depth at which each leaf of the tour parts from the one before; the end comes first in either order."""
        children, first, sizes = self._children, self._first, self._sizes
        count = len(sizes)
        depth, parting, place, ends = [0] * count, [0] * count, [0] * count, set()
        if falling:
            ends = {c for c in self._leaves if sizes[c] == 1}
        stack, seen = [0], 0
        while stack:
            node = stack.pop()
            own = children[first[node] : first[node + 1]]
            if not own:
                place[node] = seen
                seen += 1
                continue
            if falling:
                own.reverse()
                if own[-1] in ends:
                    own.insert(0, own.pop())
            below, before = depth[node], parting[node]
            for child in own:
                depth[child] = below + sizes[child]
                parting[child] = before
                before = below
            own.reverse()
            stack += own
        leaves = np.array(self._leaves)
        ranks = np.array(place)[leaves]
        partings = np.empty(self.n, np.int64)
        partings[ranks] = np.array(parting)[leaves]
        return ranks, partings


class Extensions:
    """Longest common extensions of pairs of places: the least depth between their leaves in the tour."""

    def __init__(self, ranks: np.ndarray, partings: np.ndarray):
        self._ranks, self._least = ranks, [partings.astype(np.int32)]
        while 2 << len(self._least) - 1 <= len(partings):
            half, last = 1 << len(self._least) - 1, self._least[-1]
            self._least.append(np.minimum(last[:-half], last[half:]))

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """For pairs of different places."""
        x, y = self._ranks[a], self._ranks[b]
        low, high = np.minimum(x, y) + 1, np.maximum(x, y)
        level = np.frexp(high - low + 1)[1] - 1
        out = np.empty(len(a), np.int64)
        for k in np.unique(level).tolist():
            here, least = level == k, self._least[k]
            out[here] = np.minimum(least[low[here]], least[high[here] - (1 << k) + 1])
        return out


def next_smaller(ranks: np.ndarray) -> np.ndarray:
    """For each suffix, the next place whose suffix is smaller: the longest Lyndon word from a place ends there."""
    values = ranks.tolist()
    following = [len(values)] * len(values)
    for i in range(len(values) - 2, -1, -1):
        j, own = i + 1, values[i]
        while values[j] > own:
            j = following[j]
        following[i] = j
    return np.array(following)


def runs_in(text: np.ndarray, repeats: int = REPEATS, length: int = LENGTH) -> np.ndarray:
    """All runs of `text` (whole numbers from 1 on) that are at least `repeats` periods and `length` long."""
    n = len(text)
    tree = SuffixTree(text)
    rising, partings = tree.tour()
    falling, _ = tree.tour(falling=True)
    ahead, behind = Extensions(rising, partings), Extensions(*SuffixTree(text[::-1]).tour())
    start = np.tile(np.arange(n), 2)
    end = np.concatenate([next_smaller(r)[:n] for r in (rising, falling)])
    period = end - start
    last = n - 1
    left, right = np.zeros(2 * n, np.int64), np.zeros(2 * n, np.int64)
    right[end < n] = ahead(start[end < n], end[end < n])
    left[start > 0] = behind(last - (start[start > 0] - 1), last - (end[start > 0] - 1))
    runs = np.empty(2 * n, RUN)
    runs["start"], runs["period"], runs["length"] = start - left, period, left + period + right
    return np.unique(runs[runs["length"] >= np.maximum(length, repeats * period)])


def repeating(codes: np.ndarray, repeats: int, length: int) -> np.ndarray:
    """Which words may lie in a run.

    Any three neighbouring words of a run occur `repeats` - 1 times or more in
    it, so words that no such three cover part the text.  What is left between
    them is judged again until nothing changes.
    """
    part, left = np.zeros(len(codes), np.int64), np.ones(len(codes), bool)
    while True:
        at = np.flatnonzero(left)
        at = at[:-2][(at[2:] - at[:-2] == 2)]
        if not len(at):
            return np.zeros(len(codes), bool)
        triple = ((part[at] * 0x9E3779B1 + codes[at]) * 0x85EBCA77 + codes[at + 1]) * 0xC2B2AE3D + codes[at + 2]
        _, inverse, counts = np.unique(triple, return_inverse=True, return_counts=True)
        at = at[counts[inverse] >= repeats - 1]
        now = np.zeros(len(codes), bool)
        now[at] = now[at + 1] = now[at + 2] = True
        edges = np.flatnonzero(np.diff(now, prepend=False, append=False))
        for a, b in zip(edges[::2].tolist(), edges[1::2].tolist(), strict=True):
            if b - a < length:
                now[a:b] = False
        if (now == left).all():
            return now
        left, part = now, np.cumsum(np.diff(now, prepend=False))


def word_runs(words: list, repeats: int = REPEATS, length: int = LENGTH) -> np.ndarray:
    """Runs of a list of words, by start and period."""
    codes = pd.factorize(np.array(words, object))[0] + 1 if words else np.zeros(0, np.int64)
    left = repeating(codes, repeats, length)
    if not left.any():
        return np.empty(0, RUN)
    kept = left | np.append(False, left[:-1])  # one word stays behind each stretch and parts it from the next
    places = np.flatnonzero(kept)
    text = codes[places]
    marks = ~left[places]
    text[marks] = len(codes) + 1 + np.arange(marks.sum())
    runs = runs_in(np.unique(text, return_inverse=True)[1] + 1, repeats, length)
    runs["start"] = places[runs["start"]]
    return runs


def without_runs(docs: DataFrame, repeats: int = REPEATS, length: int = LENGTH) -> DataFrame:
    """(doc_id, n_words, runs, collapsed_text) of every document.

    Words are runs without ASCII white space.  `runs` are the stretches of at
    least `length` words that repeat their first `period` words `repeats` times
    or more and that no neighbouring word extends, ordered by start and period.
    In the collapsed text each run keeps its first period only, and words are
    joined by one space.  NULL and empty texts have no words and no runs.
    Repeated rows are judged each for itself, other columns are ignored, and an
    empty table gives an empty one.  Texts are worked on one by one in memory: a
    million repeating words take about half a gigabyte.
    """

    def judged(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                words = (text or "").encode("utf-8", "surrogatepass").split()
                runs = word_runs(words, repeats, length)
                kept = words
                if len(runs):
                    gone = np.zeros(len(words) + 1, np.int64)
                    np.add.at(gone, runs["start"] + runs["period"], 1)
                    np.add.at(gone, runs["start"] + runs["length"], -1)
                    kept = [w for w, covered in zip(words, np.cumsum(gone).tolist(), strict=False) if not covered]
                found = [dict(zip(RUN.names, run, strict=True)) for run in runs.tolist()]
                rows.append((len(words), found, b" ".join(kept).decode("utf-8", "surrogatepass")))
            out = pd.DataFrame(rows, columns=["n_words", "runs", "collapsed_text"])
            yield out.assign(doc_id=batch["doc_id"].to_numpy())

    kind = dict(docs.dtypes)["doc_id"]
    schema = f"doc_id {kind}, n_words long, runs array<struct<start:long,period:long,length:long>>, collapsed_text string"
    return docs.select("doc_id", "text").mapInPandas(judged, schema)
