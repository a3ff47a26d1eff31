"""Toxicity of documents by a subsequence string kernel.

A document is as toxic as its worst word.  Words are compared by the triples of
letters they share in order, where letters may be left out between them: each
triple counts less the further it is spread.  So an insult is still recognised
with another ending, with characters put in or with one left out.

A support vector machine decides on that kernel.  Nyström's method expresses it by a
few landmark words, and as the kernel is a sum over triples, the finished machine
is a table with one weight per triple: scoring a word is a sum of look-ups.

Labels are given for documents, not words.  Training starts from the words whose
pieces are tied most closely to toxic documents, and then lets the machine choose
again which word of a toxic document made it so, and which clean words it still
takes for insults.
"""

from __future__ import annotations

import math
from collections import Counter
from unicodedata import category

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcast.llm.text import chunks, utf8, words

# The machine is fitted on a bounded sample of the labelled rows: so many of each
# kind, of at most so many characters, chosen by a hash of their ids.
TOXIC_DOCS = 1500
CLEAN_DOCS = 4000
SAMPLE_CHARS = 20_000

LANDMARKS = 240
ROUNDS = 4
MAX_GAP = 3  # a letter may stand up to so many places after the one before it
DECAY = 0.6
PIECE = 4  # letters of the pieces that training starts from
PENALTY = 1e-3
_MARKS = bytes(b for b in range(0x80) if not chr(b).isalnum() and b != 0x0A)
_CLASSES = 64
_OWN = 48  # letters with a class of their own, the most frequent ones; all others share the rest
# Clean words that the machine is fitted on: so many spread over the vocabulary at first, so many that it
# still takes for insults after each round, and so many in all.
FIRST_WORDS, LIKED_WORDS, CLEAN_WORDS = 4000, 2000, 8000


class Triples:
    """Numbers for the letter triples of words; letters that are rare in a sample share theirs."""

    def __init__(self, sample: list[bytes]):
        letters = Counter("".join(w.decode() for w in sample))
        letters.pop("\n", None)
        is_letter = np.array([category(chr(c))[0] in "LMN" for c in range(0x110000)])
        shared = _OWN + 1 + np.arange(0x110000) % (_CLASSES - _OWN - 1)
        self.classes = np.where(is_letter, shared, 0).astype(np.uint8)
        for i, (letter, _) in enumerate(sorted(letters.most_common(_OWN)), 1):
            self.classes[ord(letter)] = i

    def __call__(self, parts: list[bytes]):
        """For each spread of the triples: their numbers, the words they stand in and their weight."""
        text = b"\n".join(parts).translate(None, _MARKS).decode()
        codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        owner = np.cumsum(codes == 10).astype(np.int32)
        letters = self.classes[codes].astype(np.int32)
        for first in range(1, MAX_GAP + 1):
            for second in range(1, MAX_GAP + 1):
                n = len(letters) - first - second
                if n <= 0:
                    continue
                a, b, c = letters[:n], letters[first : first + n], letters[first + second :]
                whole = (owner[:n] == owner[first + second :]) & (a > 0) & (b > 0) & (c > 0)
                number = (a * _CLASSES + b) * _CLASSES + c
                yield number[whole], owner[:n][whole], DECAY ** (first + second - 2)

    def sums(self, parts: list[bytes], weights: np.ndarray) -> np.ndarray:
        """For each word the sum of its triples' weights."""
        out = np.zeros(len(parts))
        for number, owner, decay in self(parts):
            out += decay * np.bincount(owner, weights[number], len(parts))
        return out

    def table(self, word: bytes) -> np.ndarray:
        """The weight of each triple in one word."""
        out = np.zeros(_CLASSES**3)
        for number, _, decay in self([word]):
            np.add.at(out, number, decay)
        return out


class Machine:
    """A fitted support vector machine: ``value`` of words and ``probability`` of documents."""

    def __init__(self, triples: Triples, weights: np.ndarray, bias: float):
        self.triples, self.weights, self.bias = triples, weights, bias
        self.slope, self.shift = 1.0, 0.0

    def value(self, parts: list[bytes]) -> np.ndarray:
        return self.triples.sums(parts, self.weights) + self.bias

    def probability(self, value: float) -> float:
        return 1 / (1 + math.exp(min(500.0, -(self.slope * value + self.shift))))


def _fit(triples: Triples, insults: list[bytes], clean: list[bytes]) -> Machine:
    """A machine that tells ``insults`` from ``clean`` words, by landmarks of both."""
    half = LANDMARKS // 2
    marks = insults[:half] + clean[: LANDMARKS - min(half, len(insults))]
    # Landmarks have few of all triples, so only those are kept.
    used = np.unique(np.concatenate([np.flatnonzero(triples.table(w)) for w in marks]))
    tables = np.stack([triples.table(w)[used] for w in marks])
    parts = insults + clean
    kernel = np.stack([triples.sums(parts, triples.table(w)) for w in marks], axis=1)
    among = tables @ tables.T
    values, vectors = np.linalg.eigh(among)
    kept = values > values.max() * 1e-8
    project = vectors[:, kept] / np.sqrt(values[kept])
    x = np.hstack([kernel @ project, np.ones((len(parts), 1))])
    y = np.repeat([1.0, -1.0], [len(insults), len(clean)])
    share = np.where(y > 0, 0.5 / len(insults), 0.5 / len(clean))
    ridge = np.full(x.shape[1], PENALTY)
    ridge[-1] = 1e-9
    w = np.zeros(x.shape[1])
    for _ in range(30):
        # Squared hinge loss: least squares over the words within the margin, until those stay the same.
        near = y * (x @ w) < 1
        z = x[near] * share[near, None]
        new = np.linalg.solve(z.T @ x[near] + np.diag(ridge), z.T @ y[near])
        if np.allclose(new, w, atol=1e-9):
            break
        w = new
    weights = np.zeros(_CLASSES**3)
    weights[used] = (project @ w[:-1]) @ tables
    return Machine(triples, weights, float(w[-1]))


def _pieces(word: bytes) -> set[str]:
    text = word.translate(None, _MARKS).decode()
    return {text[i : i + PIECE] for i in range(len(text) - PIECE + 1)}


def _first_guess(toxic: list[set], clean: list[set]) -> list[bytes]:
    """For each toxic document the word with the piece that is tied most closely to toxic documents."""
    bad, good = (Counter(p for doc in docs for p in set().union(*map(_pieces, doc))) for docs in (toxic, clean))
    usual = len(toxic) / (len(toxic) + len(clean))

    def tie(piece: str) -> float:
        n = bad[piece]
        return n * math.log(n / ((n + good[piece]) * usual)) if n * (1 - usual) > good[piece] * usual else 0.0

    ties = {p: tie(p) for p in bad}
    return [max(sorted(doc), key=lambda w: max((ties[p] for p in _pieces(w)), default=0.0)) for doc in toxic if doc]


def _logistic(values: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Slope and shift of the probability by value (Platt's method, with his softened targets)."""
    n = toxic.sum()
    target = np.where(toxic, (n + 1) / (n + 2), 1 / (len(toxic) - n + 2))
    x = np.stack([values, np.ones(len(values))], axis=1)
    w = np.zeros(2)
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-6 * np.eye(2), x.T @ (target - p) - 1e-6 * w)
        w = w + step * min(1.0, 5 / (np.abs(step).max() + 1e-12))
        if np.abs(step).max() < 1e-8:
            break
    return float(w[0]), float(w[1])


def fit(toxic: list[bytes], clean: list[bytes]) -> Machine | None:
    """A machine from toxic and clean texts; none if either is missing."""
    bad, good = ([set(words(t.lower())) for t in texts] for texts in (toxic, clean))
    bad = [d for d in bad if d]
    if not bad or not any(good):
        return None
    # Half of the clean texts teach, the others tell how high clean texts score.
    teaching, others = good[::2], good[1::2] or good
    known = set().union(*teaching)
    triples = Triples(sorted(known.union(*bad)))
    insults = _first_guess(bad, good)
    vocabulary = sorted(known)
    step = max(1, len(vocabulary) // FIRST_WORDS)
    negatives = vocabulary[::step]
    for _ in range(ROUNDS):
        counted = Counter(insults)
        machine = _fit(triples, [w for w, _ in counted.most_common()], negatives)
        # The clean words it likes best become landmarks and examples.
        liked = np.argsort(-machine.value(vocabulary), kind="stable")[:LIKED_WORDS]
        chosen = [vocabulary[i] for i in liked]
        negatives = list(dict.fromkeys(chosen + negatives))[:CLEAN_WORDS]
        insults = [max(sorted(doc), key=dict(zip(sorted(doc), machine.value(sorted(doc)), strict=True)).get) for doc in bad]
    machine = _fit(triples, [w for w, _ in Counter(insults).most_common()], negatives)
    worst = [machine.value(sorted(doc)).max() if doc else machine.bias for doc in bad + others]
    machine.slope, machine.shift = _logistic(np.array(worst), np.arange(len(worst)) < len(bad))
    return machine


def _first(labelled: DataFrame, toxic: int, rows: int, size: Column) -> DataFrame:
    fitting = labelled.where((F.col("toxic") == toxic) & (size <= SAMPLE_CHARS))
    return fitting.orderBy(F.xxhash64("id"), "id").limit(rows)


def sample_ids(labelled: DataFrame) -> DataFrame:
    """``id`` and ``toxic`` of the rows that the machine learns from, at most ``TOXIC_DOCS + CLEAN_DOCS``.

    ``labelled`` has ``id``, ``toxic`` and ``size``, the characters of the text, so that
    only texts that are learnt from need to be fetched.
    """
    parts = [_first(labelled, t, n, F.col("size")).select("id", "toxic") for t, n in ((1, TOXIC_DOCS), (0, CLEAN_DOCS))]
    return parts[0].union(parts[1])


def _sample(labelled: DataFrame, toxic: int, rows: int) -> list[bytes]:
    chosen = _first(labelled, toxic, rows, F.length("text")).select(F.col("text").cast("binary"))
    return [bytes(t) for (t,) in chosen.toLocalIterator()]


def score_documents(docs: DataFrame, labelled: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Every document's id and ``score``, the probability that it is toxic.

    ``labelled`` has texts to learn from: ``id``, ``text`` and ``toxic`` (0 or 1; rows with a null
    are left out).  Null and empty texts score like a word without letters.  If there
    are no toxic or no clean texts to learn from, all scores are 0.  Rows that repeat
    get a row each; other columns are ignored.
    """
    machine = fit(_sample(labelled, 1, TOXIC_DOCS), _sample(labelled, 0, CLEAN_DOCS))
    shared = docs.sparkSession.sparkContext.broadcast(machine)

    def run(batches):
        machine = shared.value
        known: dict[bytes, float] = {}
        for batch in batches:
            scores: list[float] = []
            for chunk in chunks(utf8(batch.column("text"))) if machine else ():
                parts = [set(words(t.lower())) for t in chunk]
                new = list(set().union(*parts).difference(known))
                if len(known) + len(new) > 1_000_000:
                    known.clear()
                    new = list(set().union(*parts))
                known.update(zip(new, machine.value(new).tolist(), strict=True))
                scores += [machine.probability(max(map(known.get, p), default=machine.bias)) for p in parts]
            made = pa.array(scores if machine else [0.0] * batch.num_rows, pa.float64())
            yield pa.RecordBatch.from_arrays([batch.column("id"), made], names=["id", "score"])

    slim = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    schema = f"id {slim.schema['id'].dataType.simpleString()}, score double"
    return slim.mapInArrow(run, schema).withColumnRenamed("id", doc_id)
