"""Packing documents into token sequences of a fixed length by vector best-fit.

A sequence has three capacities: tokens, documents, and attention cost (the squared
lengths of its documents).  Pieces are placed longest first, each into the sequence
that is tightest after it: the one with the smallest weighted norm of what is left,
or with the smallest weighted product of what is left and what the piece needs.

Pieces of one length are equal in all three respects, so it is enough to know how many
of each length there are.  The driver plans with these counts, at most one per
token of a sequence, whatever the size of the corpus; sequences with equal contents are
planned as one range.  Tasks then look up the place of each piece in that plan.  So
the result is that of one packer over the whole corpus, without a task that sees it all.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridcast.llm.token_store import worker_encoder
from gridcast.session import materialize

MAX_TOKENS = 1024
END_ID = 2
WEIGHTS = (1.0, 0.01, 0.01)  # of tokens, documents and attention cost; free tokens are what a sequence wastes

_PIECES = "id {id}, piece int, start bigint, length bigint, ids_crc32 bigint, part int, nth bigint"


class Placement(NamedTuple):
    """``count`` pieces of ``length`` tokens, from the ``first``-th of that length on.

    They go to the sequences from ``sequence`` on, ``each`` to every one, side by side from ``offset`` on.
    """

    length: int
    first: int
    count: int
    sequence: int
    each: int
    offset: int


def best_fit(
    counts: dict[int, int],
    max_tokens: int = MAX_TOKENS,
    max_docs: int | None = None,
    max_cost: int | None = None,
    weights: Sequence[float] = WEIGHTS,
    rule: str = "norm",
) -> list[Placement]:
    """Plan where so many pieces of each length go; ``rule`` is ``norm`` or ``product``.

    Without ``max_docs`` and ``max_cost`` only the tokens limit a sequence.  A piece
    makes the sequence it goes to tighter still, so the next piece of its
    length goes there too while it fits: whole ranges of equal sequences are filled at once.
    """
    if rule not in ("norm", "product"):
        raise ValueError(f"unknown rule {rule!r}")
    room = np.array([max_tokens, max_docs or max_tokens, max_cost or max_tokens**2], np.float64)
    scale = np.asarray(weights, np.float64) / room**2
    free = np.empty((64, 3))  # what is left in each sequence of a range
    ranges: list[tuple[int, int]] = []  # first sequence and number of sequences
    plan, n_sequences = [], 0
    for length in sorted(counts, reverse=True):
        need = np.array([length, 1, length**2], np.float64)
        if (need > room).any():
            raise ValueError(f"a piece of {length} tokens exceeds what a sequence may hold")
        placed, left = 0, counts[length]
        while left:
            fits = np.flatnonzero((free[: len(ranges)] >= need).all(axis=1))
            if len(fits):
                rest = free[fits]
                i = int(fits[np.argmin((scale * ((rest - need) ** 2 if rule == "norm" else rest * need)).sum(axis=1))])
            else:
                i, n = len(ranges), -(-left // int((room // need).min()))
                ranges.append((n_sequences, n))
                n_sequences += n
                if i == len(free):
                    free = np.concatenate([free, np.empty_like(free)])
                free[i] = room
            first, n = ranges[i]
            each = min(left, int((free[i] // need).min()))
            used = min(n, left // each)
            plan.append(Placement(length, placed, used * each, first, each, max_tokens - int(free[i, 0])))
            if used < n:
                if len(ranges) == len(free):
                    free = np.concatenate([free, np.empty_like(free)])
                free[len(ranges)] = free[i]
                ranges.append((first + used, n - used))
                ranges[i] = (first, used)
            free[i] -= each * need
            placed, left = placed + used * each, left - used * each
    return plan


def cut_pieces(docs: DataFrame, tokenizer_file: str, max_tokens: int, end_id: int, doc_id: str, text: str) -> DataFrame:
    """Encode documents and cut those longer than a sequence; all pieces but the first are full.

    ``nth`` numbers the pieces of equal length within a task, ``part``.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        shared = docs.sparkSession.sparkContext.broadcast(f.read())
    end = np.array([end_id], "<u4").tobytes()
    slim = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    names = ("piece", "start", "length", "ids_crc32", "part", "nth")
    types = (pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64())

    def run(batches):
        encode, part, seen = worker_encoder(shared.value), TaskContext.get().partitionId(), Counter()
        for batch in batches:
            owners, rows = [], []
            for i, value in enumerate(batch.column("text").to_pylist()):
                ids = encode(value or "") + end
                n = len(ids) // 4
                start, stop, piece = 0, n % max_tokens or max_tokens, 0
                while start < n:
                    length = stop - start
                    owners.append(i)
                    rows.append((piece, start, length, zlib.crc32(ids[4 * start : 4 * stop]), part, seen[length]))
                    seen[length] += 1
                    start, stop, piece = stop, stop + max_tokens, piece + 1
            if rows:
                columns = [pa.array(x, t) for x, t in zip(zip(*rows, strict=True), types, strict=True)]
                yield pa.RecordBatch.from_arrays([batch.column("id").take(pa.array(owners)), *columns], names=["id", *names])

    return slim.mapInArrow(run, _PIECES.format(id=slim.schema["id"].dataType.simpleString()))


def pack(
    docs: DataFrame,
    tokenizer_file: str,
    *,
    max_tokens: int = MAX_TOKENS,
    max_docs: int | None = None,
    max_cost: int | None = None,
    weights: Sequence[float] = WEIGHTS,
    rule: str = "norm",
    end_id: int = END_ID,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Place every document in sequences of at most ``max_tokens`` tokens.

    Returns a row per piece: the id, ``piece`` (from 0), ``start`` (the document's ids before
    it), ``length``, ``ids_crc32``, ``sequence_id`` and ``offset``, its place in that sequence.
    Every document ends with ``end_id``; null and empty texts are that id alone.  Long documents
    are cut into full pieces, but for the first, which has the rest.  Rows that repeat are packed
    each; other columns are ignored.
    """
    pieces = materialize(cut_pieces(docs, tokenizer_file, max_tokens, end_id, doc_id, text), "pieces")
    counts = pieces.groupBy("part", "length").agg(F.count(F.lit(1)).alias("n"))
    total = {r.length: r.n for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = np.array(best_fit(total, max_tokens, max_docs, max_cost, weights, rule), np.int64).reshape(-1, 6)
    plan = plan[np.lexsort((plan[:, 1], plan[:, 0]))]
    keys = (plan[:, 0] << 44) + plan[:, 1]

    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("part", "length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    ranked = pieces.join(before, ["part", "length"]).select(
        "id", "piece", "start", "length", "ids_crc32", (F.col("nth") + F.col("before")).alias("rank")
    )

    def run(batches):
        for batch in batches:
            length, rank = (batch.column(c).to_numpy() for c in ("length", "rank"))
            _, first, _, sequence, each, offset = plan[np.searchsorted(keys, (length << 44) + rank, "right") - 1].T
            nth, place = np.divmod(rank - first, each)
            columns = [*batch.columns[:5], pa.array(sequence + nth), pa.array(offset + place * length)]
            yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names[:5], "sequence_id", "offset"])

    schema = f"id {pieces.schema['id'].dataType.simpleString()}, piece int, start bigint, length bigint, ids_crc32 bigint"
    return ranked.mapInArrow(run, f"{schema}, sequence_id bigint, offset bigint").withColumnRenamed("id", doc_id)
