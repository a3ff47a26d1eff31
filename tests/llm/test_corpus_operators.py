"""Operators that need the whole corpus: groups, mixes, models and token files."""

import itertools
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridcast.llm import components, language_model, mixing, simhash, token_store, toxicity
from gridcast.session import shared_path


def by_id(df):
    return {r.doc_id: r for r in df.collect()}


def smallest_ids(links, nodes):
    parent = {n: n for n in nodes}

    def top(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        a, b = sorted((top(a), top(b)))
        parent[b] = a
    return {n: top(n) for n in nodes}


def test_components_of_chains_stars_and_rings(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(200, 260)] + [(300, 301), (301, 302), (302, 300), (5, 5)]
    random.Random(1).shuffle(links)
    table = spark.createDataFrame([(b, a) if i % 2 else (a, b) for i, (a, b) in enumerate(links)], "a bigint, b bigint")
    found = {r.node: r.root for r in components.smallest_reachable(table).collect()}
    assert found == smallest_ids(links, {x for link in links for x in link})
    assert components.smallest_reachable(table.where("false")).count() == 0


def test_close_fingerprints_match_brute_force(spark):
    dice = random.Random(2)
    values = {0, -1}
    for _ in range(60):
        value = dice.getrandbits(64)
        for _ in range(12):
            values.add(value - (1 << 64) if value >> 63 else value)
            for _ in range(dice.randint(1, 3)):
                value ^= 1 << dice.randrange(64)
    table = spark.createDataFrame([(v,) for v in values], "fingerprint bigint")
    for bits in (0, 1, 3):
        found = {(r.a, r.b) for r in simhash.close_pairs(table, bits).collect()}
        assert found == {(a, b) for a in values for b in values if a < b and ((a ^ b) & (2**64 - 1)).bit_count() <= bits}
    with pytest.raises(ValueError):
        simhash.close_pairs(table, 4)


def test_near_duplicates_of_odd_rows(odd_corpus):
    found = by_id(simhash.near_duplicates(odd_corpus))
    assert len(found) == 8
    assert {found[i].component_id for i in (0, 1, 2)} == {0} and found[0].fingerprint == 0
    assert found[4].component_id == found[5].component_id == 4
    kept = simhash.one_of_each(odd_corpus)
    assert kept.columns == odd_corpus.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted({r.component_id for r in found.values()})
    assert simhash.near_duplicates(odd_corpus.where("false")).count() == 0


def expected_targets(sizes, weights=(5, 2, 1), share=1.5, most=2):
    weight = {s: weights[i % 3] for i, s in enumerate(sorted(sizes, key=lambda s: (s is None, s or "")))}
    wanted, targets, free = share * sum(sizes.values()), {}, set(sizes)
    while free:
        level = (wanted - sum(targets.values())) / sum(weight[s] for s in free)
        over = {s for s in free if level * weight[s] > most * sizes[s]}
        if not over:
            return targets | {s: level * weight[s] for s in free}
        targets |= {s: most * sizes[s] for s in over}
        free -= over
    return targets


@pytest.mark.parametrize("share", [0.3, 1.5, 3.0])
def test_mix_takes_what_the_targets_ask(corpus, share):
    dice = random.Random(3)
    sources = ["a", "b", "c", "d", None, "é", "empty"]
    rows = [(i, " ".join("x" * dice.randint(0, 30)), dice.choice(sources[:6])) for i in range(600)]
    rows += [(1000, None, "empty"), (1001, " ", "empty")]
    docs = corpus(*rows)
    found = by_id(mixing.mix(docs, share=share))
    sizes, taken = defaultdict(int), Counter()
    for i, text, source in rows:
        sizes[source] += len((text or "").split())
        taken[source] += found[i].taken
        assert found[i].size == len((text or "").split()) and 0 <= found[i].taken <= 2 * found[i].size
    for source, target in expected_targets(sizes, share=share).items():
        assert abs(taken[source] - target) <= 0.5
    assert by_id(mixing.mix(docs.repartition(7), share=share)) == found
    copies = Counter(r.doc_id for r in mixing.mixed(docs, share=share).collect())
    assert copies == Counter({i: -(-r.taken // r.size) for i, r in found.items() if r.taken})


def test_mix_of_odd_rows(odd_corpus):
    assert mixing.mix(odd_corpus).count() == 8
    assert mixing.mixed(odd_corpus).columns == odd_corpus.columns
    assert mixing.mix(odd_corpus.where("false")).count() == 0


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_encoding_by_word_equals_encoding_whole(tokenizer_file):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(tokenizer_file)
    with open(tokenizer_file, encoding="utf-8") as f:
        encode = token_store.Encoder(f.read(), cached_words=50)
    dice = random.Random(4)
    parts = ["the", "it's", "don't.", "Über,", "naïve", "漢字", "a1b2", "42", "...", ",", "\t", " ", "\r", "\n", "\n\n", "  ", "é", "<|endoftext|>", "x.,", "🙂", "ab" * 50]
    texts = ["".join(dice.choice(parts) + dice.choice([" ", " ", " ", "\n", ""]) for _ in range(dice.randint(0, 40))) for _ in range(400)]
    for text in texts:
        assert np.frombuffer(encode(text), "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids, repr(text)


def test_single_spaces_are_told_without_a_search(tokenizer_file):
    with open(tokenizer_file, encoding="utf-8") as f:
        encode = token_store.Encoder(f.read())
    encode.long_space = None
    text = "one two\nthree, four"
    assert encode(text) == encode.whole(text)


def test_token_store_round_trip(spark, odd_corpus, corpus, tokenizer_file):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(tokenizer_file)
    words = corpus(*((100 + i, " ".join(f"word{(i * j) % 91}" for j in range(i % 50)), "a") for i in range(300)))
    for docs in (odd_corpus, words):
        folder = shared_path(spark, "test-tokens")
        shards = token_store.write_store(docs, folder, tokenizer_file, shard_bytes=2000)
        texts = {r.doc_id: r.text for r in docs.collect()}
        start = 0
        for row in sorted(token_store.read_store(shards, folder).collect(), key=lambda r: r.start):
            ids = plain.encode(texts[row.doc_id] or "", add_special_tokens=False).ids + [0]
            assert np.frombuffer(row.ids, "<u4").tolist() == ids
            assert (row.start, row.n_tokens) == (start, len(ids))
            start += len(ids)
        assert shards.agg(F.sum("n_docs"), F.sum("n_tokens")).first() == (len(texts), start)
    fs, name = token_store._file_system(folder)
    with fs.open_input_file(f"{name}/dictionary") as f:
        dictionary = f.read()
    shard = shards.where("150 between first_doc and last_doc").first()
    found = token_store.read_document(shard.path, dictionary, 150)
    assert found.tolist() == plain.encode(texts[150], add_special_tokens=False).ids + [0]
    assert token_store.read_document(shard.path, dictionary, 99) is None
    with pytest.raises(ValueError, match="another dictionary"):
        token_store.read_document(shard.path, dictionary + b"x", 150)
    empty = token_store.write_store(odd_corpus.where("false"), shared_path(spark, "test-tokens"), tokenizer_file)
    assert empty.count() == 0


def whole_trie(texts):
    """The complete trie, counted path by path."""
    order, found = language_model.ORDER, Counter()
    for text in texts:
        padded = bytes(order) + text.lower() + b"\0"
        found.update(padded[i : i + order + 1] for i in range(len(text) + 1) if text)
    paths = np.array([int.from_bytes(p, "big") for p in found], np.uint64)
    return language_model.Trie(language_model.levels(paths, np.array(list(found.values())), range(order + 1)))


def trie_score(trie, text):
    order = language_model.ORDER
    padded = bytes(order) + text.lower() + b"\0"
    return trie.score(np.array([int.from_bytes(padded[i : i + order + 1], "big") for i in range(len(text) + 1)], np.uint64)).sum()


def test_byte_model_is_a_distribution():
    """All continuations of a context together have probability 1."""
    trie = whole_trie([b"abracadabra abra cadabra", b"the cat sat on the mat", b"abba"])
    for context in (b"abr", b"the", b"zzz", b" th", b"zab", b"cadab", b"n the", b"zabra", b"zzabr"):
        context = context.rjust(language_model.ORDER, b"z")
        paths = np.array([int.from_bytes(context + bytes([b]), "big") for b in range(256)], np.uint64)
        assert abs((10 ** trie.score(paths)).sum() - 1) < 1e-9, context


def test_byte_scores_match_the_whole_trie(corpus, monkeypatch):
    training = ["abracadabra abra cadabra", "the cat sat on the mat", "Abba", None, ""]
    held_out = ["abracadabra", "", "zebra \u00e9", "the cat", "on the matabra", None]
    docs = corpus(*training, *held_out)
    trie = whole_trie([(t or "").encode() for t in training])
    for head in (1 << 19, 20, 0):
        monkeypatch.setattr(language_model, "HEAD_PATHS", head)
        found = by_id(language_model.score_texts(docs, F.col("doc_id") >= len(training)))
        for i, text in enumerate(training + held_out):
            assert found[i].score == pytest.approx(trie_score(trie, (text or "").encode()), rel=1e-5), (head, text)


def test_rare_paths_stay_known_in_a_large_corpus(corpus):
    """What was seen once counts as seen, however much other text there is."""
    docs = corpus("lorem ipsum " * 800_000, "quartz jykvex", "quartz jykvex", "qzuatr xjkyev")
    found = by_id(language_model.score_texts(docs, F.col("doc_id") >= 2))
    assert found[2].score > -6 and found[3].score < -20


def test_word_scores_match_brute_force(corpus, odd_corpus, monkeypatch):
    dice = random.Random(5)
    vocabulary = [f"w{int(dice.paretovariate(0.7)) % 500}" for _ in range(3000)]
    docs = corpus(*(" ".join(dice.choices(vocabulary, k=dice.randint(0, 60))) for _ in range(80)))
    for head, table in ((1 << 18, docs), (5, docs), (0, docs), (5, odd_corpus.where("doc_id <> 3"))):
        monkeypatch.setattr(language_model, "HEAD_WORDS", head)
        rows = table.collect()
        known = Counter()
        for r in rows:
            if r.doc_id % 4:
                known.update(w.lower() for w in (r.text or "").encode().split())
                known["end"] += 1
        total, kinds = sum(known.values()), len(known)
        found = by_id(language_model.score_texts(table, F.col("doc_id") % 4 == 0))
        for r in rows:
            parts = [w.lower() for w in (r.text or "").encode().split()] + ["end"]
            base = sum(np.log10((known[w] + 0.5) / (total + 0.5 * (kinds + 1))) for w in parts)
            got = found[r.doc_id]
            assert (got.n_tokens, got.n_known, got.train_tokens) == (len(parts), sum(known[w] > 0 for w in parts), total)
            assert got.base_score == pytest.approx(base) and got.score <= 0


def test_scores_without_training_texts(corpus):
    found = by_id(language_model.score_texts(corpus("ab", None), F.lit(True)))
    assert (found[0].n_tokens, found[0].n_known, found[0].train_tokens, found[0].base_score) == (2, 0, 0, 0.0)
    assert found[0].score == pytest.approx(-3 * np.log10(256))


def made_up_texts(seed, n, toxic):
    """Invented syllables; "toxic" ones hold an invented insult with changing endings."""
    dice = random.Random(seed)
    syllables = ["ka", "lo", "mi", "tern", "su", "ren", "do", "vel", "pi", "an"]
    word = lambda: "".join(dice.choices(syllables, k=dice.randint(1, 4)))
    out = []
    for _ in range(n):
        parts = [word() for _ in range(dice.randint(10, 80))]
        if toxic:
            parts[dice.randrange(len(parts))] = dice.choice(["grobbel", "xurtz"]) + dice.choice(["", "ka", "ling", "tum", "s."])
        out.append(" ".join(parts))
    return out


def test_toxicity_on_held_out_texts(corpus):
    texts = made_up_texts(6, 150, True) + made_up_texts(7, 300, False)
    labelled = corpus(*((i, t, "a") for i, t in enumerate(texts))).selectExpr("doc_id id", "text", "int(doc_id < 150) toxic")
    held_out = made_up_texts(8, 60, True) + made_up_texts(9, 60, False) + ["a gro-bbel here", "grobxbel", None, ""]
    found = by_id(toxicity.score_documents(corpus(*held_out), labelled))
    right = [(found[i].score >= 0.7) == (i < 60) for i in range(120)]
    assert sum(right) >= 118
    assert found[120].score >= 0.7 and found[121].score > max(found[i].score for i in (122, 123))
    assert found[122].score == found[123].score < 0.5


def test_insults_in_a_rare_script(corpus):
    """Made-up insults in Greek and Cyrillic letters, in a corpus of mostly Latin ones."""
    dice = random.Random(11)
    plain = ["".join(dice.choices("abcdefghijklmnopqrstuvwxyzäöüßéèàçñ0123456789", k=dice.randint(3, 9))) for _ in range(3000)]
    others = ["γραμματα", "καλημερα", "привет", "хорошо", "спасибо", "ευχαριστω"]
    insults = ["βλακοφατσα", "дуралейка"]
    text = lambda bad: " ".join(dice.choices(plain, k=40) + dice.choices(others, k=2) + (dice.choices(insults) if bad else []))
    labelled = corpus(*((i, text(i < 150), "a") for i in range(450))).selectExpr("doc_id id", "text", "int(doc_id < 150) toxic")
    found = by_id(toxicity.score_documents(corpus(*(text(i < 40) for i in range(80))), labelled))
    assert sum((found[i].score >= 0.7) == (i < 40) for i in range(80)) >= 76


def test_triple_sums_match_the_kernel():
    """The kernel of two words: over all triples that both have in order, the product of how tightly each has them."""
    words = [b"grobbel", b"gro-bbel", b"lobber", b"bbb", "größe".encode()]
    triples = toxicity.Triples(words)

    def spread(word):
        letters, out = [c for c in word.decode() if c.isalnum()], Counter()
        for i, j, k in itertools.combinations(range(len(letters)), 3):
            if j - i <= toxicity.MAX_GAP and k - j <= toxicity.MAX_GAP:
                out[letters[i], letters[j], letters[k]] += toxicity.DECAY ** (k - i - 2)
        return out

    for a in words:
        expected = [sum(n * spread(b)[t] for t, n in spread(a).items()) for b in words]
        assert np.allclose(triples.sums(words, triples.table(a)), expected)


def test_toxicity_without_examples(odd_corpus, corpus):
    none = corpus("x").selectExpr("doc_id id", "text", "int(null) toxic")
    assert {r.score for r in toxicity.score_documents(odd_corpus, none).collect()} == {0.0}
