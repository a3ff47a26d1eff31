"""Passages that repeat themselves over and over, and texts without the repeats.

A run is a stretch of words with a period: words so far apart are equal, for as long as
it goes.  Each run starts, up to a rotation, with a Lyndon word, one that is smaller than all
its own ends; so the longest Lyndon word at each place, in the order of the words and in
the opposite one, gives every run's period.  How far it reaches to either side is the
longest common extension of two places: the depth of their lowest common ancestor in the
suffix tree of the text, and in that of the reversed text.
"""

from __future__ import annotations

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEAST_WORDS = 6  # shortest run
LEAST_PERIODS = 4  # times that a run has its period, at least
_WORD = re.compile(r"[^\x20\x09-\x0D]+")


class Run(NamedTuple):
    start: int
    length: int
    period: int


class SuffixTree:
    """Ukkonen's suffix tree of positive numbers, with longest common extensions in constant time."""

    def __init__(self, symbols: list[int]):
        self.n = len(symbols)
        text = [*symbols, 0]  # the end is smaller than any symbol
        self.width = max(text) + 1
        self.child: dict[int, int] = {}  # by node * width + first symbol
        self.size = self._build(text)
        self.order, heights = self._walk(up=True)
        self.rank = np.empty(self.n + 1, np.int64)
        self.rank[self.order] = np.arange(self.n + 1)
        # On a walk round the tree, the lowest turn between two leaves is at their common ancestor.
        self.lowest = [np.array(heights)]
        while 2 << len(self.lowest) - 1 <= self.n + 1:
            last, step = self.lowest[-1], 1 << len(self.lowest) - 1
            self.lowest.append(np.minimum(last[:-step], last[step:]))

    def _build(self, text: list[int]) -> list[int]:
        """Fill ``child`` and return the number of symbols on the edge to each node."""
        child, width, n = self.child, self.width, len(text)
        start, stop, link = [0], [0], [0]
        node = edge = along = waiting = 0
        for i, symbol in enumerate(text):
            waiting += 1
            unlinked = 0
            while waiting:
                if not along:
                    edge = i
                key = node * width + text[edge]
                below = child.get(key)
                if below is None:
                    child[key] = len(start)
                    link[unlinked] = node if unlinked else 0
                    unlinked = 0
                else:
                    size = stop[below] - start[below]
                    if along >= size:
                        edge, along, node = edge + size, along - size, below
                        continue
                    middle = start[below] + along
                    if text[middle] == symbol:
                        link[unlinked] = node if unlinked else 0
                        along += 1
                        break
                    made = child[key] = len(start)
                    start.append(start[below])
                    stop.append(middle)
                    link.append(0)
                    start[below] = middle
                    child[made * width + text[middle]] = below
                    child[made * width + symbol] = made + 1
                    link[unlinked] = made if unlinked else 0
                    unlinked = made
                start.append(i)
                stop.append(n)
                link.append(0)
                waiting -= 1
                if node:
                    node = link[node]
                elif along:
                    along -= 1
                    edge = i - waiting + 1
        return [b - a for a, b in zip(start, stop, strict=True)]

    def _walk(self, up: bool) -> tuple[list[int], list[int]]:
        """Suffixes in order, and how deep the walk was where it turned to each of them.

        Not ``up``, larger symbols come first, but the end of the text still does before them.
        """
        keys = np.fromiter(self.child.keys(), np.int64, len(self.child))
        nodes = np.fromiter(self.child.values(), np.int64, len(self.child))
        parent, symbol = np.divmod(keys, self.width)
        by_symbol = np.lexsort((symbol if up else -symbol % self.width, parent))
        bounds = np.searchsorted(parent[by_symbol], np.arange(len(self.size) + 1)).tolist()
        children = nodes[by_symbol].tolist()
        size, n = self.size, self.n + 1
        order, heights = [], []
        ahead = [(0, 0, 0)]
        while ahead:
            node, depth, turn = ahead.pop()
            first, last = bounds[node], bounds[node + 1]
            if first == last:
                order.append(n - depth)
                heights.append(turn)
                continue
            for i in range(last - 1, first, -1):
                ahead.append((children[i], depth + size[children[i]], depth))
            ahead.append((children[first], depth + size[children[first]], turn))
        return order, heights

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many symbols from place ``a`` and from the different place ``b`` on are equal."""
        a, b = self.rank[a], self.rank[b]
        low, high = np.minimum(a, b) + 1, np.maximum(a, b)
        level = np.frexp(high - low + 1)[1] - 1
        out = np.empty(len(a), np.int64)
        for k in np.unique(level):
            here = level == k
            out[here] = np.minimum(self.lowest[k][low[here]], self.lowest[k][high[here] + 1 - (1 << k)])
        return out

    def lyndon_ends(self, up: bool) -> np.ndarray:
        """Where the longest Lyndon word from each place on ends: at the next smaller suffix."""
        rank = [0] * (self.n + 1)
        for i, place in enumerate(self.order if up else self._walk(up)[0]):
            rank[place] = i
        ends, smaller = [0] * self.n, [self.n]
        for i in range(self.n - 1, -1, -1):
            mine = rank[i]
            while rank[smaller[-1]] > mine:
                smaller.pop()
            ends[i] = smaller[-1]
            smaller.append(i)
        return np.array(ends, np.int64)


def _runs_of(symbols: list[int]) -> list[tuple[int, int, int]]:
    """All runs of positive numbers that are long enough."""
    n = len(symbols)
    ahead, back = SuffixTree(symbols), SuffixTree(symbols[::-1])
    places = np.arange(n)
    found = set()
    for up in (True, False):
        ends = ahead.lyndon_ends(up)
        possible = (ends - places) * LEAST_PERIODS <= n
        a, b = places[possible], ends[possible]
        right, left = ahead.common(a, b), back.common(n - a, n - b)
        start, length, period = a - left, b + right - a + left, b - a
        long = length >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period)
        found.update(zip(start[long].tolist(), length[long].tolist(), period[long].tolist(), strict=True))
    return sorted(found)


def _passages(symbols: np.ndarray) -> list[tuple[int, int]]:
    """Stretches outside which there is no run.

    A run of period q goes on for three periods in which every word comes again after at most q
    words.  Stretches of that kind are looked for with q up to each power of two.
    """
    n = len(symbols)
    order = np.argsort(symbols, kind="stable")
    again = np.full(n, n)
    same = symbols[order[1:]] == symbols[order[:-1]]
    again[order[:-1][same]] = (order[1:] - order[:-1])[same]
    found, most = [], 1
    while (most // 2 + 1) * LEAST_PERIODS <= n:
        rare = np.concatenate([[-1], np.flatnonzero(again > most), [n]])
        period = most // 2 + 1  # the shortest one looked for here
        least = max((LEAST_PERIODS - 1) * period, LEAST_WORDS - most)
        for i in np.flatnonzero(np.diff(rare) > least).tolist():
            found.append((int(rare[i]) + 1, min(n, int(rare[i + 1]) + most)))
        most *= 2
    merged: list[tuple[int, int]] = []
    for first, last in sorted(found):
        if merged and first <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(last, merged[-1][1])
        else:
            merged.append((first, last))
    return merged


def find_runs(words: list[str]) -> list[Run]:
    """All runs of a text, by start and then period."""
    if len(words) < LEAST_WORDS:
        return []
    known: dict[str, int] = {}
    symbols = np.array([known.setdefault(w, len(known)) for w in words])
    found = []
    for first, last in _passages(symbols):
        _, dense = np.unique(symbols[first:last], return_inverse=True)
        found += (Run(first + s, length, period) for s, length, period in _runs_of((dense + 1).tolist()))
    return found


def collapse(words: list[str], runs: list[Run]) -> list[str]:
    """The words without what only repeats: each run keeps its first period."""
    dropped = np.zeros(len(words) + 1, np.int64)
    for run in runs:
        dropped[run.start + run.period] += 1
        dropped[run.start + run.length] -= 1
    return [w for w, d in zip(words, np.cumsum(dropped).tolist()) if not d]


def collapse_runs(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Every document's id, its ``runs`` (start, length and period in words) and its ``text`` without their repeats.

    Words of the new text have one space between them.  Null, empty and blank texts have no
    runs and become empty.  Rows that repeat get a row each; other columns are ignored.  A text is
    worked on whole, in memory that grows with its longest repetitive passage.
    """
    run_type = pa.list_(pa.struct([(name, pa.int64()) for name in Run._fields]))

    def run(batches):
        for batch in batches:
            found, texts = [], []
            for value in batch.column("text").to_pylist():
                words = _WORD.findall(value or "")
                runs = find_runs(words)
                found.append([r._asdict() for r in runs])
                texts.append(" ".join(collapse(words, runs) if runs else words))
            columns = [batch.column("id"), pa.array(found, run_type), pa.array(texts, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "runs", "text"])

    slim = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    schema = f"id {slim.schema['id'].dataType.simpleString()}, runs array<struct<start:bigint,length:bigint,period:bigint>>, text string"
    return slim.mapInArrow(run, schema).withColumnRenamed("id", doc_id)
