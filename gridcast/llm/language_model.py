"""Scoring texts with a byte model: prediction by partial matching.

The model is a trie of byte contexts with the counts of what followed them in the
training texts.  A byte is predicted from the longest context it was seen in;
each longer context is left with the probability of its escape, estimated from
how many different bytes followed it, and bytes that a longer context already
knows are excluded from the shorter ones.

Training texts are only read, so every path of the trie has a fixed code length, and
scoring a text is a look-up for each of its bytes.  The trie is complete and grows with
the corpus, so it stays a table: only its most frequent paths go to every task, and the
other paths of a text are joined with theirs.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcast.llm.text import chunks, utf8, words
from gridcast.session import materialize

ORDER = 5  # bytes of context
# Contexts shorter than this are known to every task: texts have only so many paths of three bytes.
SHORT = 3
HEAD_PATHS = 1 << 19  # most frequent paths whose code lengths go to every task
HEAD_WORDS = 1 << 18  # most frequent words whose counts go to every task
_FLUSH = 1 << 19  # distinct words or paths that a task holds before it passes on their counts
_CHUNK = 1 << 20  # bytes of text whose paths a task works on at once


def _mask(length: int) -> np.uint64:
    """What keeps the last ``length`` bytes of a path."""
    return np.uint64((1 << 8 * length) - 1)


def _codes(text: np.ndarray, length: int) -> np.ndarray:
    """Each run of ``length`` bytes as one number."""
    n = len(text) - length + 1
    out = np.zeros(max(n, 0), np.uint64)
    for i in range(length if n > 0 else 0):
        out = (out << np.uint64(8)) | text[i : i + n]
    return out


def _joined(texts: list[bytes]) -> np.ndarray:
    """Texts one after another, each after ``ORDER`` zero bytes, which stand for its start; a zero ends it."""
    start = bytes(ORDER)
    return np.frombuffer(b"".join(x for t in texts for x in (start, t, b"\0")), np.uint8)


class Trie:
    """Code lengths (log10 of the probability) for all paths of 1 to ``order + 1`` bytes."""

    def __init__(self, levels: list[tuple[np.ndarray, np.ndarray]]):
        """``levels`` has, for contexts of 0, 1, 2... bytes, the paths as numbers in ascending order and their counts."""
        self.order = len(levels) - 1
        self.known: list[tuple[np.ndarray, np.ndarray]] = []  # by length of context: paths, log10 P at that context
        self.left: list[tuple[np.ndarray, np.ndarray]] = []  # contexts, log10 P of their escape
        for context, (path, count) in enumerate(levels):
            self._level(path, count, context)

    def _level(self, path: np.ndarray, count: np.ndarray, context: int) -> None:
        above, owner, kinds = np.unique(path >> np.uint64(8), return_inverse=True, return_counts=True)
        total = np.bincount(owner, count, len(above))
        self.known.append((path, np.log10(count / (total + kinds)[owner])))
        self.left.append((above, np.log10(kinds / (total + kinds))))
        if context == 0:
            return
        # Exclusion: where a context is left, the shorter one no longer offers the bytes that
        # the longer one knows.  What it still offers gives the missing share to the rest.
        short_path, short_log = self.known[context - 1]
        keep = _mask(context)
        seen = 10.0 ** short_log[np.searchsorted(short_path, path & keep)]
        offered = 1 - np.bincount(owner, seen, len(above))
        escape = self.left[context][1]
        self.left[context] = (above, escape - np.log10(np.maximum(offered, 1e-12)))

    def score(self, path: np.ndarray) -> np.ndarray:
        """log10 of the probability of the last byte of each path after the others."""
        out = np.zeros(len(path))
        rest = np.arange(len(path))
        for context in range(self.order, -1, -1):
            now = path[rest] & _mask(context + 1)
            known, logs = self.known[context]
            at = np.minimum(np.searchsorted(known, now), max(len(known) - 1, 0))
            hit = known[at] == now if len(known) else np.zeros(len(now), bool)
            out[rest[hit]] += logs[at[hit]]
            rest, now = rest[~hit], now[~hit]
            if not len(rest):
                return out
            above, escape = self.left[context]
            before = now >> np.uint64(8)
            at = np.minimum(np.searchsorted(above, before), max(len(above) - 1, 0))
            met = above[at] == before if len(above) else np.zeros(len(now), bool)
            out[rest[met]] += escape[at[met]]
        # Never seen at all: one of the bytes that no text has.
        out[rest] -= np.log10(max(1, 256 - len(self.known[0][0])))
        return out


def levels(paths: np.ndarray, counts: np.ndarray, contexts: range) -> list[tuple[np.ndarray, np.ndarray]]:
    """Paths and their counts for each length of context: without its oldest bytes, a path is one of a shorter context."""
    return [_merged([(paths & _mask(context + 1), counts)]) for context in contexts]


class Scorer:
    """Scores many texts at once through a hash table of the most frequent paths.

    Where two paths meet in one slot, the more frequent one has it; the other is
    searched for among all that are given.
    """

    def __init__(self, paths: np.ndarray, logs: np.ndarray):
        """``paths`` with the most frequent last, and log10 of the probability of their last bytes."""
        order = np.argsort(paths)
        self.known, self.known_logs = paths[order], logs[order]
        self.bits = max(16, (4 * len(paths)).bit_length())
        self.paths = np.zeros(1 << self.bits, np.uint64)
        self.logs = np.full(1 << self.bits, np.nan, np.float32)
        slots = self._slots(paths)
        self.paths[slots] = paths
        self.logs[slots] = logs

    def _slots(self, paths: np.ndarray) -> np.ndarray:
        return (paths * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)

    def __call__(self, texts: list[bytes]) -> tuple[np.ndarray, pa.ListArray]:
        """For each text with its end: log10 of the probability by the paths given, and the other paths with their numbers."""
        path = _codes(_joined(texts), ORDER + 1)
        slots = self._slots(path)
        logs = np.where(self.paths[slots] == path, self.logs[slots], np.nan).astype(np.float64)
        other = np.flatnonzero(np.isnan(logs))
        if len(other) and len(self.known):
            at = np.minimum(np.searchsorted(self.known, path[other]), len(self.known) - 1)
            logs[other] = np.where(self.known[at] == path[other], self.known_logs[at], np.nan)
        # Paths that end in the next text's start belong to no text.
        sizes = np.array([len(t) + 1 for t in texts])
        starts = np.cumsum(sizes + ORDER) - sizes - ORDER
        other = np.flatnonzero(np.isnan(logs))
        logs[other] = 0.0
        owner = np.searchsorted(starts, other, "right") - 1
        inside = other < (starts + sizes)[owner]
        owner, rest = owner[inside], path[other[inside]]
        order = np.lexsort((rest, owner))
        owner, rest = owner[order], rest[order]
        first = np.flatnonzero(np.append(True, (owner[1:] != owner[:-1]) | (rest[1:] != rest[:-1]))[: len(rest)])
        times = np.diff(np.append(first, len(rest)))
        pairs = pa.StructArray.from_arrays([pa.array(rest[first].astype(np.int64)), pa.array(times, pa.int64())], ["path", "times"])
        offsets = np.searchsorted(owner[first], np.arange(len(texts) + 1))
        borders = np.stack([starts, starts + sizes], axis=1).ravel()
        return np.add.reduceat(np.append(logs, 0.0), borders)[::2], pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pairs)


def path_counts(texts: DataFrame, text: str = "text") -> DataFrame:
    """How often each ``path`` of ``ORDER + 1`` bytes (``n``) stands in the texts, A-Z in lower case."""

    def count(batches):
        held: list[tuple[np.ndarray, np.ndarray]] = []
        size = 0
        for batch in batches:
            for chunk in chunks([x.lower() for x in utf8(batch.column("text"))], _CHUNK):
                path = _codes(_joined(chunk), ORDER + 1)
                # Leave out paths that run from one text into the start of the next.
                path = path[(path & _mask(2)) != 0]
                held.append(np.unique(path, return_counts=True))
                size += len(held[-1][0])
                if size > _FLUSH:
                    held = [_merged(held)]
                    size = len(held[0][0])
                    if size > _FLUSH:
                        yield _counts_batch(*held.pop())
                        size = 0
        if held:
            yield _counts_batch(*_merged(held))

    partial = texts.select(F.col(text).alias("text")).mapInArrow(count, "path bigint, n bigint")
    return partial.groupBy("path").agg(F.sum("n").alias("n"))


def _numbers(table: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    kept = table.toArrow()
    return kept.column(0).to_numpy().astype(np.uint64), kept.column(1).to_numpy().astype(np.float64)


def frequent_paths(counts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The ``HEAD_PATHS`` most frequent paths, the most frequent last, with log10 of the probability of their last bytes."""
    least = _least_count(counts, HEAD_PATHS)
    if least is None:
        return np.zeros(0, np.uint64), np.zeros(0)
    context = F.shiftright("path", 8).alias("context")
    totals = counts.groupBy(context).agg(F.sum("n").alias("total"), F.count("*").alias("kinds"))
    head = counts.where(F.col("n") >= least).select("path", "n", context).join(totals, "context")
    kept = head.select("path", F.log10(F.col("n") / (F.col("total") + F.col("kinds"))).alias("log"), "n").toArrow()
    path, log, n = (column.to_numpy() for column in kept.columns)
    order = np.lexsort((path, n))
    return path[order].astype(np.uint64), log[order]


def path_scores(counts: DataFrame, wanted: DataFrame) -> DataFrame:
    """Each different ``path`` that is ``wanted`` with ``log``, log10 of the probability of its last byte by the complete trie.

    All that a path can fall back on has the same last bytes of context.  So paths are
    dealt out by those, and each task builds its own branches of the trie.
    """
    shortest = F.col("path").bitwiseAND(F.lit(int(_mask(SHORT)))).alias("path")
    short = levels(*_numbers(counts.groupBy(shortest).agg(F.sum("n").alias("n"))), range(SHORT))
    shared = counts.sparkSession.sparkContext.broadcast(short)

    def score(batches):
        held = [(b.column("path").to_numpy(), b.column("n").to_numpy()) for b in batches]
        if not held:
            return
        path, n = (np.concatenate(x) for x in zip(*held, strict=True))
        path, seen = path.astype(np.uint64), n > 0
        trie = Trie(shared.value + levels(path[seen], n[seen], range(SHORT, ORDER + 1)))
        asked = path[~seen]
        yield pa.RecordBatch.from_arrays([pa.array(asked.astype(np.int64)), pa.array(trie.score(asked))], ["path", "log"])

    both = counts.select("path", "n").union(wanted.select("path").distinct().select("path", F.lit(0).cast("bigint")))
    branch = F.shiftright("path", 8).bitwiseAND(F.lit(int(_mask(SHORT))))
    return both.repartition(branch).mapInArrow(score, "path bigint, log double")


def _least_count(counts: DataFrame, room: int) -> int | None:
    """The smallest ``n`` for which all rows with at least that ``n`` are no more than ``room``; none if there is no such row."""
    least = None
    for n, size in counts.groupBy("n").count().orderBy(F.desc("n")).limit(room).collect():
        room -= size
        if room < 0:
            break
        least = n
    return least


def _merged(held: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    paths, place = np.unique(np.concatenate([p for p, _ in held]), return_inverse=True)
    return paths, np.bincount(place, np.concatenate([n for _, n in held]), len(paths)).astype(np.int64)


def _counts_batch(paths: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(paths.astype(np.int64)), pa.array(counts, pa.int64())], ["path", "n"])


def word_counts(texts: DataFrame, text: str = "text") -> DataFrame:
    """How often each ``word`` (``n``) stands in the texts, A-Z in lower case."""

    def count(batches):
        held: Counter = Counter()
        for batch in batches:
            for value in utf8(batch.column("text")):
                held.update(words(value.lower()))
                if len(held) > _FLUSH:
                    yield _words_batch(held)
                    held = Counter()
        yield _words_batch(held)

    partial = texts.select(F.col(text).alias("text")).mapInArrow(count, "word binary, n bigint")
    return partial.groupBy("word").agg(F.sum("n").alias("n"))


def _words_batch(held: Counter) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(held.keys(), pa.binary()), pa.array(held.values(), pa.int64())], ["word", "n"])


def score_texts(
    docs: DataFrame,
    held_out: Column,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Score all documents with what those that are not ``held_out`` teach.

    Returns id, ``held_out``, ``n_tokens`` (words and one end), ``n_known`` (those that the
    training texts have), ``train_tokens``, ``base_score`` (log10 probability by smoothed
    word counts) and ``score`` (log10 probability by the byte model).  Null and empty
    texts are an end alone.  Without training texts every byte is as likely as any
    other.  Needs ids that are unique and not null.  Other columns are ignored.

    The counts of the most frequent words and byte paths go to every task; a document's
    other words and paths, of which no one is frequent, are joined with theirs.
    """
    spark = docs.sparkSession
    slim = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"), held_out.alias("held_out"))
    training = slim.where(~F.col("held_out"))
    paths = materialize(path_counts(training), "paths")
    counts = materialize(word_counts(training), "words")
    n_texts, total, kinds = training.count(), *counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    total, kinds = total + n_texts, kinds + (n_texts > 0)
    frequent = _least_count(counts, HEAD_WORDS)
    head = counts.where(F.col("n") >= frequent).toArrow() if frequent else None
    known = dict(zip(head["word"].to_pylist(), head["n"].to_pylist(), strict=True)) if frequent else {}
    norm = float(np.log10(total + 0.5 * (kinds + 1)))
    shared = spark.sparkContext.broadcast((frequent_paths(paths), {w: float(np.log10(n + 0.5)) for w, n in known.items()}))
    end_score = float(np.log10(n_texts + 0.5))

    def run(batches):
        head, logs = shared.value
        scorer = Scorer(*head)
        for batch in batches:
            ids, outs = batch.column("id"), batch.column("held_out")
            at = 0
            for chunk in chunks([x.lower() for x in utf8(batch.column("text"))], _CHUNK):
                rows = []
                for value in chunk:
                    parts = words(value)
                    found = list(map(logs.get, parts))
                    rest = Counter(w for w, x in zip(parts, found, strict=True) if x is None) if None in found else {}
                    n_rest = sum(rest.values())
                    base = sum(x for x in found if x is not None) if n_rest else sum(found)
                    rows.append((len(parts), n_rest, base, [{"word": w, "times": n} for w, n in rest.items()]))
                counted, n_rest, base, rest = zip(*rows, strict=True)
                score, other_paths = scorer(chunk)
                yield pa.RecordBatch.from_arrays(
                    [
                        ids.slice(at, len(chunk)),
                        outs.slice(at, len(chunk)),
                        pa.array(counted, pa.int64()),
                        pa.array(n_rest, pa.int64()),
                        pa.array(base, pa.float64()),
                        pa.array(score, pa.float64()),
                        pa.array(rest, pa.list_(pa.struct([("word", pa.binary()), ("times", pa.int64())]))),
                        other_paths,
                    ],
                    names=["id", "held_out", "n_words", "n_rest", "base", "score", "rest", "paths"],
                )
                at += len(chunk)

    kind = slim.schema["id"].dataType.simpleString()
    schema = (
        f"id {kind}, held_out boolean, n_words bigint, n_rest bigint, base double, score double, "
        "rest array<struct<word:binary,times:bigint>>, paths array<struct<path:bigint,times:bigint>>"
    )
    scored = materialize(slim.mapInArrow(run, schema), "scored")
    log_count = F.log10(F.coalesce("n", F.lit(0)) + F.lit(0.5))
    rare = (
        scored.select("id", F.inline("rest"))
        .join(counts.where(F.col("n") < frequent) if frequent else counts, "word", "left")
        .groupBy("id")
        .agg(
            F.sum(F.col("times") * log_count).alias("rare_base"),
            F.sum(F.when(F.col("n").isNotNull(), F.col("times")).otherwise(0)).alias("rare_known"),
        )
    )
    other_paths = scored.select("id", F.inline("paths"))
    rare_paths = (
        other_paths.join(path_scores(paths, other_paths), "path")
        .groupBy("id")
        .agg(F.sum(F.col("times") * F.col("log")).alias("rare_score"))
    )
    n_tokens = F.col("n_words") + 1
    return (
        scored.drop("rest", "paths")
        .join(rare, "id", "left")
        .join(rare_paths, "id", "left")
        .select(
            F.col("id").alias(doc_id),
            "held_out",
            n_tokens.alias("n_tokens"),
            (n_tokens - F.col("n_rest") + F.coalesce("rare_known", F.lit(0)) - F.lit(int(n_texts == 0))).alias("n_known"),
            F.lit(total).cast("bigint").alias("train_tokens"),
            (F.col("base") + F.coalesce("rare_base", F.lit(0.0)) + F.lit(end_score) - n_tokens * F.lit(norm)).alias("base_score"),
            (F.col("score") + F.coalesce("rare_score", F.lit(0.0))).alias("score"),
        )
    )
