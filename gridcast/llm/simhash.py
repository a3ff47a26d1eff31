"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

Two 64-bit fingerprints that differ in at most three bits agree in one of
their halves up to at most one bit.  So each distinct fingerprint looks up, for
each half, the 33 values within one bit of its own in a table of all halves,
and the complete distance of what it finds decides.

Equal fingerprints are one node, so copies cost nothing here, however many
there are, and the number of links of a node is bounded by the number of
64-bit values within the distance, whatever the number of documents.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.llm.components import smallest_reachable
from gridcast.llm.text import utf8, words
from gridcast.session import materialize

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42
_ROWS = 1 << 16  # hashes whose bits are counted at a time


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS, seed: int = HASH_SEED) -> int:
    """SimHash of a text's word shingles (A-Z in lower case), as a signed 64-bit number.

    A text with fewer words is one shingle; one without words gives 0.
    """
    parts = words(text.lower())
    if not parts:
        return 0
    size = min(shingle_words, len(parts))
    shingles = map(b" ".join, zip(*(parts[i:] for i in range(size))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(seed)), np.uint64)
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _ROWS):
        octets = hashes[start : start + _ROWS].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprints(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (bigint) of every row."""

    def run(batches):
        for batch in batches:
            found = [fingerprint(x, shingle_words) for x in utf8(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(found, pa.int64())], ["id", "fingerprint"])

    slim = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    schema = f"id {slim.schema['id'].dataType.simpleString()}, fingerprint bigint"
    return slim.mapInArrow(run, schema).withColumnRenamed("id", doc_id)


def close_pairs(values: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs ``a < b`` of the distinct ``fingerprint`` values that differ in at most ``max_bits`` bits (3 at most)."""
    if not 0 <= max_bits <= 3:
        raise ValueError("halves within one bit find distances up to 3 only")
    # Bit 32 tells the lower half from the upper one.
    upper = F.shiftrightunsigned("fingerprint", 32)
    lower = F.col("fingerprint").bitwiseAND(F.lit(0xFFFFFFFF)).bitwiseOR(F.lit(1 << 32))
    table = values.select(F.col("fingerprint").alias("b"), F.explode(F.array(upper, lower)).alias("half"))
    flips = F.array(F.lit(0).cast("bigint"), *(F.lit(1 << i).cast("bigint") for i in range(32)))
    asked = table.select(F.col("b").alias("a"), "half", F.explode(flips).alias("flip")).select(
        "a", F.col("half").bitwiseXOR(F.col("flip")).alias("half")
    )
    apart = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    # The optimizer does not see how many rows the look-ups make and might broadcast them.
    return (
        asked.join(table.hint("merge"), "half")
        .where((F.col("a") < F.col("b")) & (apart <= max_bits))
        .select("a", "b")
        .distinct()
    )


def near_duplicates(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
) -> DataFrame:
    """One row per document: id, ``fingerprint`` and ``component_id``.

    ``component_id`` is the smallest id that can be reached over links between
    fingerprints that differ in at most ``max_bits`` bits; it tells groups of near
    duplicates apart.  Null and empty texts have fingerprint 0 and are linked like
    any other.  Rows that repeat get a row each; ids that are null never name a
    group unless all of its ids are null.  Other columns are ignored.
    """
    prints = materialize(fingerprints(docs, doc_id, text, shingle_words), "fingerprints")
    nodes = materialize(prints.groupBy("fingerprint").agg(F.min(doc_id).alias("first_id")), "distinct")
    reached = smallest_reachable(close_pairs(nodes, max_bits))
    classes = (
        nodes.join(reached, nodes.fingerprint == reached.node, "left")
        .select("fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root"))
    )
    named = classes.groupBy("root").agg(F.min("first_id").alias("component_id"))
    labels = materialize(classes.join(named, "root").select("fingerprint", "component_id"), "classes")
    return prints.join(labels, "fingerprint").select(doc_id, "fingerprint", "component_id")


def one_of_each(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", **parameters) -> DataFrame:
    """The documents that name their group of near duplicates, with all their columns.

    Needs ids that are unique and not null.
    """
    groups = near_duplicates(docs, doc_id, text, **parameters)
    others = groups.where(F.col("component_id") != F.col(doc_id)).select(doc_id)
    return docs.join(materialize(others, "duplicates"), doc_id, "left_anti").select(*docs.columns)
