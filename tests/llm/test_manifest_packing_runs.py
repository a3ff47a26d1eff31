"""The manifest, sequence packing and periodic runs against plain versions of what they return."""

import os
import random
import zlib
from collections import defaultdict
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from gridcast.llm import jobs, manifest, packing, periodic_runs
from gridcast.session import shared_path

COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
SCHEMA = "doc_id bigint, source string, lang string, n_chars int, text string"


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return digest(*("-" if row[c] is None else f"{len(str(row[c]).encode())}:{row[c]}" for c in COLUMNS))


def tree(nodes):
    """The top of a tree, and for each leaf the runs on its way there with its place in them."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        runs = [nodes[i : i + 16] for i in range(0, len(nodes), 16)]
        for path, i in zip(paths, at):
            path.append((runs[i // 16], i % 16))
        at, nodes = [i // 16 for i in at], [digest(*r) for r in runs]
    return nodes[0], paths


def proofs(rows):
    """For each row, in order of source and id: its leaf, subroot, root and the digest of its siblings."""
    groups = defaultdict(list)
    for r in rows:
        groups[r["source"]].append(r)
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: tree([leaf(r) for r in sorted(groups[s], key=lambda r: (r["doc_id"], leaf(r)))]) for s in names}
    root, upper = tree([trees[s][0] for s in names])
    for s, above in zip(names, upper):
        for r, path in zip(sorted(groups[s], key=lambda r: (r["doc_id"], leaf(r))), trees[s][1]):
            siblings = [d for run, i in path + above for k, d in enumerate(run) if k != i]
            yield r["doc_id"], leaf(r), trees[s][0], root, digest(*siblings)


def made_up_rows():
    """Groups of 1, 16, 17, 256, 257 and 5,000 rows and a nameless one, with nulls and repeated rows."""
    sizes = {"one": 1, "Zwölf": 16, "b": 17, "a": 256, "c": 257, "big": 5000, None: 40, "": 2}
    sizes |= {f"s{i}": 1 + i % 3 for i in range(300)}
    rows = [(s, k) for s, n in sizes.items() for k in range(n)]
    random.Random(1).shuffle(rows)
    made = [(i, s, None if k % 7 == 0 else "de", k, None if k % 11 == 3 else f"Text {k} ü") for i, (s, k) in enumerate(rows)]
    return [dict(zip(COLUMNS, r)) for r in [*made, made[0], made[0], made[5]]]


def test_manifest_matches_a_plain_tree(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame([tuple(r[c] for c in COLUMNS) for r in rows], SCHEMA)
    changed = docs.withColumn("text", F.when(F.col("doc_id") % 10 == 0, F.upper("text")).otherwise(F.col("text")))
    changed = changed.where("doc_id != 77")
    found = jobs.manifest_check(docs, changed).collect()
    assert sorted(tuple(r[:5]) for r in found) == sorted(proofs(rows))
    texts = {r["doc_id"]: r["text"] for r in rows}
    for r in found:
        same = r.doc_id != 77 and (r.doc_id % 10 != 0 or texts[r.doc_id] is None)
        assert r.verified is same and (r.folded_root == r.root) is same
        assert (r.folded_root is None) == (r.doc_id == 77)


def test_manifest_of_single_and_no_rows(spark):
    docs = spark.createDataFrame([(1, None, None, None, None)], SCHEMA)
    (found,) = jobs.manifest_check(docs, docs).collect()
    assert found.leaf == found.subroot == found.root == digest("1:1----") and found.proof_sha256 == digest() and found.verified
    assert jobs.manifest_check(docs.where("false"), docs).count() == 0


def test_manifest_reads_from_its_folder_alone_and_keeps_to_its_columns(spark, odd_corpus):
    folder = shared_path(spark, "manifest")
    columns = ("doc_id", "text")
    manifest.write_manifest(odd_corpus, folder, columns)
    found = manifest.check_rows(odd_corpus.withColumn("items", F.lit("other")), folder, columns).collect()
    assert len(found) == 8 and all(r.verified for r in found)


@pytest.mark.parametrize("rule", ["norm", "product"])
def test_best_fit_equals_placing_piece_by_piece(rule):
    dice = random.Random(3)
    for _ in range(60):
        limits = np.array([64, dice.choice([3, 64]), dice.choice([1500, 4096])])
        weights = np.array([1, dice.random(), dice.random()]) / limits**2
        most = int(limits[2] ** 0.5)
        lengths = sorted((dice.randint(1, min(64, most)) for _ in range(dice.randint(0, 200))), reverse=True)
        plan = packing.best_fit({n: lengths.count(n) for n in lengths}, *map(int, limits), weights * limits**2, rule)
        bins = []
        for n in lengths:
            need = np.array([n, 1, n * n])
            score = lambda b: weights @ ((b - need) ** 2 if rule == "norm" else b * need)
            fits = [i for i, b in enumerate(bins) if (b >= need).all()]
            if not fits:
                bins.append(limits.copy())
                fits = [len(bins) - 1]
            bins[min(fits, key=lambda i: score(bins[i]))] -= need
        used = defaultdict(list)
        for p in plan:
            for i in range(p.count):
                used[p.sequence + i // p.each].append((p.offset + i % p.each * p.length, p.length))
        for places in used.values():
            end = 0
            for at, n in sorted(places):
                assert at == end
                end += n
            assert end <= limits[0] and len(places) <= limits[1] and sum(n * n for _, n in places) <= limits[2]
        assert sorted(n for places in used.values() for _, n in places) == sorted(lengths)
        left = sorted((64 - sum(n for _, n in places), len(places)) for places in used.values())
        assert left == sorted((int(b[0]), int(limits[1] - b[1])) for b in bins)


def test_best_fit_refuses_pieces_without_room():
    with pytest.raises(ValueError):
        packing.best_fit({9: 1}, 8)
    with pytest.raises(ValueError):
        packing.best_fit({9: 1}, 16, max_cost=80)


def check_packed(rows, texts, size):
    """Every document is there in pieces as it should be, and sequences have neither gaps nor overlaps."""
    tokenizer = Tokenizer.from_file(jobs.tokenizer_file())
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append((r.offset, r.length))
    assert by_doc.keys() == texts.keys()
    for doc, pieces in by_doc.items():
        ids = np.array([*tokenizer.encode(texts[doc] or "", add_special_tokens=False).ids, 2], "<u4")
        at = 0
        for i, p in enumerate(sorted(pieces, key=lambda p: p.piece)):
            assert (p.piece, p.start) == (i, at) and (i == 0 or p.length == size)
            assert p.ids_crc32 == zlib.crc32(ids[at : at + p.length].tobytes())
            at += p.length
        assert at == len(ids)
    for places in by_sequence.values():
        end = 0
        for at, n in sorted(places):
            assert at == end
            end += n
        assert end <= size
    return len(by_sequence)


def test_packing_of_whole_documents(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text").collect()}
    rows = jobs.packed_sequences(spark, base).collect()
    used = check_packed(rows, texts, 1024)
    assert used <= 1.01 * sum(r.length for r in rows) / 1024 + 1


def test_packing_of_odd_rows(odd_corpus):
    texts = {r.doc_id: r.text for r in odd_corpus.collect()}
    rows = packing.pack(odd_corpus, jobs.tokenizer_file(), max_tokens=100, max_docs=2).collect()
    check_packed(rows, texts, 100)
    assert packing.pack(odd_corpus.where("false"), jobs.tokenizer_file()).count() == 0


def plain_runs(words):
    found = []
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            start = i
            while i + q < len(words) and words[i] == words[i + q]:
                i += 1
            length = i + q - start
            smaller = any(words[start + r : start + length] == words[start : start + length - r] for r in range(1, q))
            if length >= max(6, 4 * q) and not smaller:
                found.append((start, length, q))
            i += 1
    return sorted(found)


def test_runs_match_brute_force():
    dice = random.Random(5)
    for _ in range(1500):
        words = []
        while len(words) < dice.randint(0, 90):
            if dice.random() < 0.4:
                root = [dice.choice("abcdefgh"[: dice.randint(1, 8)]) for _ in range(dice.randint(1, 7))]
                words += [root[i % len(root)] for i in range(dice.randint(1, 32))]
            else:
                words.append(dice.choice("abcdefghijklmnop"))
        runs = periodic_runs.find_runs(words)
        assert [tuple(r) for r in runs] == plain_runs(words)
        repeats = {i for s, n, q in runs for i in range(s + q, s + n)}
        assert periodic_runs.collapse(words, runs) == [w for i, w in enumerate(words) if i not in repeats]


def test_common_extensions_match_brute_force():
    dice = random.Random(6)
    for _ in range(50):
        text = [dice.randint(1, 3) for _ in range(dice.randint(2, 40))]
        tree_of = periodic_runs.SuffixTree(text)
        pairs = [(a, b) for a in range(len(text) + 1) for b in range(len(text) + 1) if a != b]
        expected = [next((k for k, (x, y) in enumerate(zip(text[a:], text[b:])) if x != y), len(text) - max(a, b)) for a, b in pairs]
        assert tree_of.common(*np.array(pairs).T).tolist() == expected


def test_runs_of_documents(corpus, odd_corpus):
    text = "Start  " + "tick tock " * 50 + "\nend end end end end end end"
    rows = {r.doc_id: r for r in jobs.collapsed_runs(corpus(text, "no run here", None)).collect()}
    first = rows[0]
    assert (first.n_runs, first.start, first.length, first.period, first.exponent_milli) == (2, 1, 100, 2, 50_000)
    assert first.runs_sha256 == digest("1,100,2\n101,7,1\n") and first.collapsed_sha256 == digest("Start tick tock end")
    assert (rows[1].n_runs, rows[1].start, rows[1].exponent_milli) == (0, None, None)
    assert rows[1].collapsed_sha256 == digest("no run here") and rows[2].collapsed_sha256 == rows[2].runs_sha256 == digest()
    tie = jobs.collapsed_runs(corpus("b b b b b b a a a a a a")).first()
    assert (tie.n_runs, tie.start, tie.length) == (2, 0, 6)
    found = {r.doc_id: r.runs for r in periodic_runs.collapse_runs(odd_corpus).collect()}
    assert len(found) == 8 and [tuple(r) for r in found[3]] == [(0, 120_000, 1954)]
    assert periodic_runs.collapse_runs(odd_corpus.where("false")).count() == 0
