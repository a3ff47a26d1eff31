"""Quality rules as a ledger of bits.

Each document is measured once.  Every rule then sets one bit if the document
fails it, and the bits are stored with the measurements.  A policy is a named
set of rules: applying one, comparing two or asking what a single rule costs
are bit operations on the ledger and never read a text again.
"""

from __future__ import annotations

import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcast.llm.text import utf8, words

_SPACE = b" \t\n\r\x0b\x0c"
_CONTINUATION = bytes(range(0x80, 0xC0))
_SYMBOLS = b"#*$%&|<>"
_UPPER = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = _UPPER.lower()
_LETTERLESS = bytes(b for b in range(0x80) if not chr(b).isalpha())

MEASURES = (
    "n_words",  # runs of anything but ASCII white space
    "word_chars",  # characters in them
    "n_symbols",  # of #*$%&|<>
    "n_lines",  # lines with a word
    "n_dup_lines",  # those equal to an earlier line
    "n_repeat_words",  # words in three-word windows that occur twice or more
    "n_distinct_words",
    "n_letter_words",  # words with a letter
    "n_upper",  # A-Z
    "n_lower",  # a-z
)

# A rule's place in this list is its bit in the ledger: add rules at the end and
# never reuse a place.  The condition is true for documents that fail.
RULES = (
    ("too_short", "n_words < 50"),
    ("repeated_windows", "100 * n_repeat_words > 50 * n_words"),
    ("symbols", "10 * n_symbols > n_words"),
    ("short_words", "word_chars < 2 * n_words"),
    ("long_words", "word_chars > 15 * n_words"),
    ("repeated_lines", "2 * n_dup_lines > n_lines"),
    ("few_letters", "10 * n_letter_words < 7 * n_words"),
    ("shouting", "n_upper > n_lower"),
    ("few_distinct_words", "n_words >= 200 and 20 * n_distinct_words < n_words"),
)

# Which rules reject a document, by version of the policy.
POLICIES = {
    "base": ("too_short", "repeated_windows"),
    "v1": tuple(name for name, _ in RULES),
}


def repeated_words(parts: list) -> int:
    """Words that lie in a three-word window found twice or more."""
    windows = list(zip(parts, parts[1:], parts[2:]))
    if len(set(windows)) == len(windows):
        return 0
    seen, total, counted = Counter(windows), 0, 0
    for i, window in enumerate(windows):
        if seen[window] > 1:
            total += i + 3 - max(i, counted)
            counted = i + 3
    return total


def _measure(text: bytes) -> tuple[int, ...]:
    parts = words(text)
    lines = [x for x in text.split(b"\n") if x.strip(_SPACE)]
    upper, lower = (len(text) - len(text.translate(None, x)) for x in (_UPPER, _LOWER))
    return (
        len(parts),
        len(text.translate(None, _SPACE + _CONTINUATION)),
        len(text) - len(text.translate(None, _SYMBOLS)),
        len(lines),
        len(lines) - len(set(lines)),
        repeated_words(parts),
        len(set(parts)),
        len(text.translate(None, _LETTERLESS.translate(None, _SPACE)).split()),
        upper,
        lower,
    )


def _measures(text: str):
    def run(batches):
        for batch in batches:
            rows = [_measure(x) for x in utf8(batch.column(text))]
            columns = zip(*rows, strict=True) if rows else [[] for _ in MEASURES]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(x, pa.int64()) for x in columns)], names=["id", *MEASURES]
            )

    return run


def failed_rules(measured: str = "") -> Column:
    """The ledger entry: bit i is set if rule i fails.

    ``measured`` is the prefix of the measurements, if they lie in a struct column.
    """
    rules = [re.sub("|".join(MEASURES), lambda m: measured + m[0], rule) for _, rule in RULES]
    bits = [F.when(F.expr(rule), 1 << i).otherwise(0).cast("bigint") for i, rule in enumerate(rules)]
    return sum(bits[1:], bits[0])


def mask(*rules: str) -> int:
    """The bits of the named rules."""
    return sum(1 << i for i, (name, _) in enumerate(RULES) if name in rules)


def rejected_by(policy: str, failed: str | Column = "failed") -> Column:
    """Whether a document with these ``failed`` bits is rejected by a policy."""
    column = F.col(failed) if isinstance(failed, str) else failed
    return column.bitwiseAND(F.lit(mask(*POLICIES[policy]))) != 0


def rule_ledger(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its id, the ``MEASURES`` and the ``failed`` bits.

    Null and empty texts measure 0 throughout and fail ``too_short``.  Rows that
    repeat get a row each.  Other columns are ignored.
    """
    slim = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    schema = f"id {slim.schema['id'].dataType.simpleString()}, " + ", ".join(f"{m} bigint" for m in MEASURES)
    ledger = slim.mapInArrow(_measures("text"), schema).withColumn("failed", failed_rules())
    return ledger.withColumnRenamed("id", doc_id)


def ablation(ledger: DataFrame, policy: str = "v1") -> DataFrame:
    """What each rule of a policy does: documents that fail it, and documents
    that only this rule rejects and that would stay without it."""
    rejecting = F.col("failed").bitwiseAND(F.lit(mask(*POLICIES[policy])))
    counts = ledger.groupBy(rejecting.alias("failed")).count()
    rules = [F.struct(F.lit(n).alias("rule"), F.lit(mask(n)).cast("bigint").alias("bit")) for n in POLICIES[policy]]
    return (
        counts.select("failed", "count", F.explode(F.array(*rules)).alias("r"))
        .groupBy("r.rule")
        .agg(
            F.coalesce(F.sum(F.when(F.col("failed").bitwiseAND(F.col("r.bit")) != 0, F.col("count"))), F.lit(0)).alias("n_failed"),
            F.coalesce(F.sum(F.when(F.col("failed") == F.col("r.bit"), F.col("count"))), F.lit(0)).alias("n_only_this"),
        )
    )


def accepted(docs: DataFrame, policy: str = "v1", text: str = "text") -> DataFrame:
    """The documents that a policy keeps, with all their columns.

    The ledger entry travels in one struct column under a name that the
    documents do not use.
    """
    name = "ledger"
    while name in {c.lower() for c in docs.columns}:
        name += "_"
    measured = F.struct(*(F.lit(0).cast("bigint").alias(m) for m in MEASURES))
    wide = docs.withColumn(name, measured)

    def run(batches):
        for batch in batches:
            rows = [dict(zip(MEASURES, _measure(x), strict=True)) for x in utf8(batch.column(text))]
            i = batch.schema.get_field_index(name)
            yield batch.set_column(i, batch.schema.field(i), pa.array(rows, batch.schema.field(i).type))

    ledger = wide.mapInArrow(run, wide.schema)
    return ledger.where(~rejected_by(policy, failed_rules(f"{name}."))).select(*docs.columns)

