"""Token ids of a corpus in compressed files with access to single documents.

A store is a folder of shards in ascending order of document id.  Each document
is a Zstandard frame of its own, compressed with one dictionary that was trained
on serialised id arrays, so short documents compress well and any of them can be
read alone.  A shard is

    magic, frames, footer, length of the footer (u64)

where the footer holds the 8-byte hash of the dictionary and, for each document, its
id (i64), the offset where its frame ends (u64) and its number of ids (u32).
All numbers are little-endian.  The dictionary lies beside the shards.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
import struct
import sys
import types
import uuid
from array import array
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridcast.llm.text import utf8
from gridcast.session import materialize

MAGIC = b"TOKENS01"
END_ID = 0
SHARD_BYTES = 64 << 20  # a shard is closed once its frames have so many bytes
DICTIONARY_BYTES = 64 << 10
SAMPLE_DOCS = 1000  # documents that the dictionary is trained on, chosen by a hash of their ids
SAMPLE_IDS = 1024  # ids of each of them
CACHED_WORDS = 500_000  # words whose ids a worker keeps
_MARKS = "!#$%&()*+,-./:;=?@[]^_{|}~"  # without those that the tokenizer treats specially

SHARDS = "path string, first_doc bigint, last_doc bigint, n_docs bigint, n_tokens bigint, n_bytes bigint"


def _visible_bytes() -> dict[int, str]:
    """How byte-level vocabularies write bytes: printable Latin-1 as it is, the rest from U+0100 on."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(0x100 + i) for i, b in enumerate(hidden)}


class Encoder(dict):
    """Encodes texts with a byte-level BPE tokenizer of the ``tokenizers`` library.

    Such a tokenizer never joins characters across a single white-space character and
    the word after it, so the ids of a text are those of its words one after
    another.  Words repeat, so their ids are kept, as the items of this dict.  Texts with longer runs of white
    space, and all texts of tokenizers that cut differently, are encoded whole.
    """

    def __init__(self, tokenizer_json: str, cached_words: int = CACHED_WORDS):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        made = json.loads(tokenizer_json)
        cut = made.get("pre_tokenizer") or {}
        self.by_word = made.get("normalizer") is None and cut.get("type") == "ByteLevel"
        self.by_word &= bool(cut.get("use_regex")) and not cut.get("add_prefix_space")
        self.cached_words = cached_words
        self.visible = _visible_bytes()
        self.long_space = re.compile(r"\s\s")
        self.marks = {"\n": self.whole("\n")}

    def whole(self, text: str) -> bytes:
        ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return np.array(ids, "<u4").tobytes()

    def word(self, word: str) -> bytes:
        """Ids of a word with the white space before it."""
        # Letters are one unit of the tokenizer, with a space before them but not with a
        # line feed, and so is a run of marks after them.
        stem = word.rstrip(_MARKS)
        if not stem[1:].isalpha():
            return self.whole(word)
        if len(stem) < len(word):
            end = word[len(stem) :]
            return self[stem.lstrip(" ")] + (self.marks.get(end) or self.marks.setdefault(end, self.whole(end)))
        if word[0] == "\n":
            return self.marks["\n"] + self.unit(word[1:])
        return self.unit(word)

    def __missing__(self, word: str) -> bytes:
        """Ids of a word as it lies between two spaces."""
        if word.isalpha():
            ids = self.unit(" " + word)
        else:
            ids = self.word(word if word[:1] == "\n" else " " + word)
        if len(self) >= self.cached_words:
            self.clear()
        self[word] = ids
        return ids

    def unit(self, unit: str) -> bytes:
        """Ids of what the tokenizer never cuts before it looks for pairs."""
        if unit.isascii():  # letters after at most one space
            visible = unit.replace(" ", self.visible[0x20])
        else:
            visible = unit.encode().decode("latin-1").translate(self.visible)
        return array("I", [t.id for t in self.tokenizer.model.tokenize(visible)]).tobytes()

    def __call__(self, text: str) -> bytes:
        """The ids as little-endian unsigned 32-bit numbers."""
        if not text:
            return b""
        # Splitting and joining tells sooner than a search that there are only single spaces and line feeds.
        flat = text.replace("\n", " ")
        if not self.by_word or (" ".join(flat.split()) != flat and self.long_space.search("\n" + text)):
            return self.whole(text)
        first, *rest = text.replace("\n", " \n").split(" ")
        return b"".join(chain((self.whole(first),), map(self.__getitem__, rest)))


def worker_encoder(tokenizer_json: str) -> Encoder:
    """One encoder for each Python worker process, which runs many tasks."""
    kept = sys.modules.setdefault("_token_store_worker", types.ModuleType("_token_store_worker")).__dict__
    if kept.get("made_from") != tokenizer_json:
        kept.update(made_from=tokenizer_json, encoder=Encoder(tokenizer_json))
    return kept["encoder"]


def _file_system(path: str) -> tuple[pafs.FileSystem, str]:
    return pafs.FileSystem.from_uri(path if "://" in path or path.startswith("file:") else os.path.abspath(path))


def _packed(ids: bytes) -> bytes:
    """Ids as they are compressed: low halves first, then high halves, which are mostly zero."""
    halves = np.frombuffer(ids, "<u2")
    return halves[::2].tobytes() + halves[1::2].tobytes()


def _unpacked(data: bytes) -> bytes:
    halves = np.frombuffer(data, "<u2")
    out = np.empty_like(halves)
    out[::2], out[1::2] = halves[: len(halves) // 2], halves[len(halves) // 2 :]
    return out.tobytes()


def _dictionary_hash(dictionary: bytes) -> bytes:
    return hashlib.sha256(dictionary).digest()[:8]


def _zstd_dictionary(dictionary: bytes) -> zstandard.ZstdCompressionDict | None:
    return zstandard.ZstdCompressionDict(dictionary) if dictionary else None


def train_dictionary(docs: DataFrame, tokenizer_json: str, doc_id: str, text: str, sample_docs: int = SAMPLE_DOCS) -> bytes:
    """A dictionary from the ids of a bounded sample; empty if the corpus is too small to train one."""
    order = F.xxhash64(F.lit("dictionary"), F.col(doc_id))
    start = F.substring(text, 1, 8 * SAMPLE_IDS)
    chosen = docs.select(order.alias("o")).orderBy("o").limit(sample_docs).agg(F.max("o")).first()[0]
    if chosen is None:
        return b""
    encoder = Encoder(tokenizer_json)
    texts = docs.where(order <= chosen).select(start).limit(sample_docs).collect()
    samples = [_packed(encoder(t or "")[: 4 * SAMPLE_IDS]) for (t,) in texts]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, [s for s in samples if s]).as_bytes()
    except zstandard.ZstdError:
        return b""


class _Shard:
    """A shard being written under a name of its own, so a repeated task never meets its files."""

    def __init__(self, folder: str, dictionary_hash: bytes):
        self.path = f"{folder}/{uuid.uuid4().hex}.tokens"
        fs, name = _file_system(self.path)
        self.out = fs.open_output_stream(name, compression=None)
        self.out.write(MAGIC)
        self.hash, self.at = dictionary_hash, len(MAGIC)
        self.docs: list[int] = []
        self.ends: list[int] = []
        self.counts: list[int] = []

    def add(self, doc: int, frame: bytes, n_ids: int) -> None:
        self.out.write(frame)
        self.at += len(frame)
        self.docs.append(doc)
        self.ends.append(self.at)
        self.counts.append(n_ids)

    def close(self) -> dict:
        columns = (np.array(self.docs, "<i8"), np.array(self.ends, "<u8"), np.array(self.counts, "<u4"))
        footer = self.hash + b"".join(x.tobytes() for x in columns)
        self.out.write(footer + struct.pack("<Q", len(footer)))
        self.out.close()
        return {
            "path": self.path,
            "first_doc": self.docs[0],
            "last_doc": self.docs[-1],
            "n_docs": len(self.docs),
            "n_tokens": sum(self.counts),
            "n_bytes": self.at + len(footer) + 8,
        }


def write_store(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    end_id: int = END_ID,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Encode every document, append ``end_id`` and write the shards; returns one row per shard.

    ``folder`` must be new and visible to all executors; a task that runs again
    writes new files, and only those in the returned table belong to the store.
    Null and empty texts are documents of the end id alone.  Rows that repeat are
    all written, side by side.  Ids must be whole numbers and not null.  Other
    columns are ignored.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer_json = f.read()
    slim = docs.select(F.col(doc_id).cast("bigint").alias("id"), F.col(text).alias("text"))
    dictionary = train_dictionary(slim, tokenizer_json, "id", "text")
    fs, name = _file_system(folder)
    fs.create_dir(name, recursive=True)
    with fs.open_output_stream(f"{name}/dictionary", compression=None) as out:
        out.write(dictionary)
    shared = docs.sparkSession.sparkContext.broadcast((tokenizer_json, dictionary))
    end = np.array([end_id], "<u4").tobytes()

    def run(batches):
        tokenizer, known = shared.value
        encode = worker_encoder(tokenizer)
        compress = zstandard.ZstdCompressor(level=3, dict_data=_zstd_dictionary(known)).compress
        shard, done = None, []
        for batch in batches:
            for doc, value in zip(batch.column("id").to_pylist(), batch.column("text").to_pylist(), strict=True):
                ids = encode(value or "") + end
                shard = shard or _Shard(folder, _dictionary_hash(known))
                shard.add(doc, compress(_packed(ids)), len(ids) // 4)
                if shard.at >= shard_bytes:
                    done.append(shard.close())
                    shard = None
        if shard:
            done.append(shard.close())
        yield pa.RecordBatch.from_pylist(done, pa.schema([("path", pa.string()), *((n, pa.int64()) for n in ("first_doc", "last_doc", "n_docs", "n_tokens", "n_bytes"))]))

    in_order = slim.repartitionByRange("id").sortWithinPartitions("id")
    return materialize(in_order.mapInArrow(run, SHARDS), "shards")


def read_shard(path: str, dictionary: bytes) -> Iterator[tuple[int, bytes]]:
    """Document ids and their token ids (little-endian u32), in order."""
    fs, name = _file_system(path)
    decompress = zstandard.ZstdDecompressor(dict_data=_zstd_dictionary(dictionary)).decompress
    with fs.open_input_file(name) as f:
        docs, ends, _ = _footer(f, dictionary)
        f.seek(len(MAGIC))
        start = len(MAGIC)
        for doc, end in zip(docs.tolist(), ends.tolist(), strict=True):
            yield doc, _unpacked(decompress(f.read(end - start)))
            start = end


def read_document(path: str, dictionary: bytes, doc: int) -> np.ndarray | None:
    """The ids of one document of a shard, reading the footer and its frame only."""
    fs, name = _file_system(path)
    with fs.open_input_file(name) as f:
        docs, ends, _ = _footer(f, dictionary)
        i = int(np.searchsorted(docs, doc))
        if i == len(docs) or docs[i] != doc:
            return None
        start = int(ends[i - 1]) if i else len(MAGIC)
        f.seek(start)
        frame = f.read(int(ends[i]) - start)
    decompress = zstandard.ZstdDecompressor(dict_data=_zstd_dictionary(dictionary)).decompress
    return np.frombuffer(_unpacked(decompress(frame)), "<u4")


def _footer(f, dictionary: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    size = f.size()
    f.seek(size - 8)
    (length,) = struct.unpack("<Q", f.read(8))
    f.seek(size - 8 - length)
    footer = f.read(length)
    if footer[:8] != _dictionary_hash(dictionary):
        raise ValueError("the shard was written with another dictionary")
    n = (length - 8) // 20
    return (
        np.frombuffer(footer, "<i8", n, 8),
        np.frombuffer(footer, "<u8", n, 8 + 8 * n),
        np.frombuffer(footer, "<u4", n, 8 + 16 * n),
    )


def read_store(shards: DataFrame, folder: str) -> DataFrame:
    """Every document of a store: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids``
    (little-endian unsigned 32-bit numbers)."""
    fs, name = _file_system(folder)
    with fs.open_input_file(f"{name}/dictionary") as f:
        dictionary = f.read()
    shared = shards.sparkSession.sparkContext.broadcast(dictionary)
    before = Window.orderBy("first_doc", "last_doc", "path").rowsBetween(Window.unboundedPreceding, -1)
    placed = shards.select("path", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("start"))

    def run(batches):
        names = ("doc_id", "start", "n_tokens", "ids")
        for batch in batches:
            for path, start in zip(batch.column("path").to_pylist(), batch.column("start").to_pylist(), strict=True):
                rows, held = [], 0
                for doc, ids in read_shard(path, shared.value):
                    rows.append((doc, start, len(ids) // 4, ids))
                    start += len(ids) // 4
                    held += len(ids)
                    if held >= 8 << 20:
                        yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows, strict=True)], names=names)
                        rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows, strict=True)], names=names)

    spread = placed.repartition(shards.sparkSession.sparkContext.defaultParallelism * 4, "path")
    return spread.mapInArrow(run, "doc_id bigint, start bigint, n_tokens bigint, ids binary")
