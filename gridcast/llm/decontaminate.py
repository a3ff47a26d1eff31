"""Finding passages of evaluation sets in documents.

Every run of ten consecutive words of an evaluation item is a passage to look
for; an item of one to nine words is one passage itself.  The search is
Wu-Manber's multi-pattern algorithm with words as its alphabet: a table of word
pairs tells how far the window may jump when its last two words cannot end a
passage, windows whose last pair ends one pick their candidates from that
pair's bucket, and comparing all words confirms an occurrence.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.llm.text import terms, utf8
from gridcast.session import materialize

PASSAGE_WORDS = 10
# Evaluation items are searched in blocks of at most so many words, so the tables
# that go to every task have a fixed size however large the evaluation sets are.
BLOCK_WORDS = 2_000_000

RUNS = "array<struct<first:int,last:int>>"


class PassageTable:
    """Shift and bucket tables for passages that all have ``length`` words."""

    def __init__(self, length: int, passages: dict[tuple, set]):
        self.length = length
        self.block = min(2, length)
        self.far = length - self.block + 1
        self.shift: dict[tuple, int] = {}
        self.buckets: dict[tuple, dict[tuple, set]] = {}
        for passage, items in passages.items():
            for end in range(self.block, length + 1):
                block = passage[end - self.block : end]
                self.shift[block] = min(self.shift.get(block, self.far), length - end)
            self.buckets.setdefault(passage[-self.block :], {})[passage] = items

    def occurrences(self, words: list) -> Iterator[tuple[int, set]]:
        """First word and items of each occurrence, in text order."""
        shift, far, length, block = self.shift, self.far, self.length, self.block
        end, n = length, len(words)
        while end <= n:
            last = tuple(words[end - block : end])
            step = shift.get(last, far)
            if step == 0:
                items = self.buckets[last].get(tuple(words[end - length : end]))
                if items is not None:
                    yield end - length, items
                step = 1
            end += step


def passage_tables(items: list[tuple], length: int = PASSAGE_WORDS) -> list[PassageTable]:
    """Tables for ``(item, words)`` pairs, one for each passage length that occurs."""
    by_length: dict[int, dict[tuple, set]] = {}
    for item, words in items:
        size = min(length, len(words))
        for i in range(len(words) - size + 1 if size else 0):
            by_length.setdefault(size, {}).setdefault(tuple(words[i : i + size]), set()).add(item)
    return [PassageTable(size, passages) for size, passages in sorted(by_length.items())]


def _passes(items: DataFrame, item_id: str | None, text: str, block_words: int) -> Iterator[list[PassageTable]]:
    """Passage tables of one block of items after another; one block at least."""
    name = F.col(item_id).cast("string") if item_id else F.lit(None).cast("string")
    block, size = [], 0
    for item, value in items.select(name, text).toLocalIterator():
        words = terms((value or "").encode())
        if block and size + len(words) > block_words:
            yield passage_tables(block)
            block, size = [], 0
        block.append((item, words))
        size += len(words)
    yield passage_tables(block)


def _joined(runs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for first, last in sorted(runs):
        if out and first <= out[-1][1] + 1:
            out[-1] = (out[-1][0], max(last, out[-1][1]))
        else:
            out.append((first, last))
    return out


def _search(words: list, tables: list[PassageTable]) -> Iterator[tuple[tuple[int, int], set]]:
    for table in tables:
        for first, items in table.occurrences(words):
            yield (first, first + table.length - 1), items


def find_passages(
    docs: DataFrame,
    items: DataFrame,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """Word runs of each document that lie in passages of ``items``.

    Returns one row per input row: the id, ``n_words``, ``runs`` (first and last
    word of each covered stretch, words counted from 0, stretches that touch are
    one) and ``items`` (distinct ids as text, sorted).  Null and empty texts have
    no words.  An item without an id still covers words but is not listed; items
    that repeat an id are one item.  An empty ``items`` covers nothing.
    Other columns of both tables are ignored.
    """
    found = docs.select(
        F.col(doc_id).alias("id"),
        F.col(text).alias("text"),
        F.expr(f"array() :: {RUNS}").alias("runs"),
        F.expr("array() :: array<string>").alias("items"),
    )
    key = f"id {found.schema['id'].dataType.simpleString()}"
    blocks = _passes(items, item_id, item_text, block_words)
    tables = docs.sparkSession.sparkContext.broadcast(next(blocks))
    for block in blocks:
        schema = f"{key}, text string, runs {RUNS}, items array<string>"
        found = materialize(found.mapInArrow(_marking(tables, ["id", "text", "runs", "items"]), schema), "passages")
        tables = docs.sparkSession.sparkContext.broadcast(block)
    schema = f"{key}, n_words bigint, runs {RUNS}, items array<string>"
    found = found.mapInArrow(_marking(tables, ["id", "n_words", "runs", "items"]), schema)
    return found.withColumnRenamed("id", doc_id)


def _marking(tables, names: list[str]):
    """Adds the runs and items of ``tables`` to those found before; returns the columns ``names``."""

    def run(batches):
        for batch in batches:
            counts, all_runs, all_items = [], [], []
            before = zip(batch.column("runs").to_pylist(), batch.column("items").to_pylist(), strict=True)
            for value, (runs, items) in zip(utf8(batch.column("text")), before, strict=True):
                words = terms(value)
                runs, items = [(r["first"], r["last"]) for r in runs], set(items)
                for span, owners in _search(words, tables.value):
                    runs.append(span)
                    items |= owners
                counts.append(len(words))
                all_runs.append([{"first": a, "last": b} for a, b in _joined(runs)])
                all_items.append(sorted(x for x in items if x is not None))
            run_type = pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())]))
            made = {
                "n_words": pa.array(counts, pa.int64()),
                "runs": pa.array(all_runs, run_type),
                "items": pa.array(all_items, pa.list_(pa.string())),
            }
            yield pa.RecordBatch.from_arrays([made[n] if n in made else batch.column(n) for n in names], names=names)

    return run


def without_passages(
    docs: DataFrame,
    items: DataFrame,
    *,
    text: str = "text",
    item_text: str = "text",
    block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """The documents that hold no passage of ``items``, with all their columns."""

    def clean(tables):
        def run(batches):
            for batch in batches:
                keep = [not any(_search(terms(value), tables.value)) for value in utf8(batch.column(text))]
                yield batch.filter(pa.array(keep, pa.bool_()))

        return run

    kept = docs
    for block in _passes(items, None, item_text, block_words):
        if kept is not docs:
            kept = materialize(kept, "clean")
        kept = kept.mapInArrow(clean(docs.sparkSession.sparkContext.broadcast(block)), docs.schema)
    return kept
