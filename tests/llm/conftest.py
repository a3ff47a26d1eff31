import pytest

SCHEMA = "doc_id bigint, text string, source string"


@pytest.fixture(scope="session")
def corpus(spark):
    """Makes a table of documents from texts or (doc_id, text, source) rows."""

    def make(*rows, schema=SCHEMA):
        full = [r if isinstance(r, tuple) else (i, r, "a") for i, r in enumerate(rows)]
        return spark.createDataFrame(full, schema)

    return make


@pytest.fixture(scope="session")
def odd_corpus(corpus):
    """Null, empty, blank, very long, equal and non-ASCII texts, null sources, and columns named like results."""
    long = " ".join(f"wort{i % 977} über" for i in range(60_000))
    texts = [None, "", " \n\t ", long, "Same text here.", "Same text here.", "ÄÖ é x 漢字 \0 end", "a"]
    rows = [(i, t, None if i % 3 == 0 else "s", 7, "mine", 1.5) for i, t in enumerate(texts)]
    return corpus(*rows, schema="doc_id bigint, text string, source string, n_words int, items string, score double")
