"""Finding license notices in texts, also when they are misspelt.

A notice that is allowed k edits is cut into k + 1 pieces: wherever it occurs with
at most k edits, one of its pieces stands there unchanged.  So a plain search
for the pieces gives all places worth a look, and only there the whole notice is
compared, with the ``regex`` module's bounded-error matching.
"""

from __future__ import annotations

import re
from bisect import bisect_right

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.llm.text import terms, utf8

# Short notices as terms (lower case, without marks). The first three must also be
# found word by word wherever they stand.
PHRASES = (
    ("mit", "under the mit license"),
    ("apache-2", "apache license version 2"),
    ("cc-by-nc", "cc by nc"),
)
NOTICES = (
    *PHRASES,
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy"),
    ("gpl-3", "gnu general public license version 3"),
    ("gpl-2", "gnu general public license version 2"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("mpl-2", "mozilla public license version 2"),
    ("cc-by-nc", "creative commons attribution noncommercial"),
    ("cc-by-sa", "creative commons attribution sharealike"),
    ("all-rights-reserved", "all rights reserved"),
)
# One edit for so many characters; shorter notices must match exactly.
CHARS_PER_EDIT = 10
MAX_EDITS = 4

_DIGITS = re.compile(rb"\d+")


class Notice:
    """One notice with its pieces and its pattern."""

    def __init__(self, label: str, text: str):
        self.label = label
        self.text = text.encode()
        self.edits = min(MAX_EDITS, len(text) // CHARS_PER_EDIT)
        size, pieces = len(text), self.edits + 1
        cuts = [size * i // pieces for i in range(pieces + 1)]
        self.pieces = [(a, self.text[a:b]) for a, b in zip(cuts, cuts[1:])]
        # Whole terms only: the best match is sought among those, so an added letter at an end counts as an edit.
        self.pattern = regex.compile(rb"(?be)(?<= )(?:%s){e<=%d}(?= )" % (regex.escape(self.text), self.edits))
        self.digits = _DIGITS.findall(self.text)

    def places(self, text: bytes) -> dict[tuple[int, int], int]:
        """Start and end of each occurrence in ``text`` (terms between single spaces) with its number of edits."""
        found: dict[tuple[int, int], int] = {}
        n, k = len(self.text), self.edits
        for offset, piece in self.pieces:
            at = text.find(piece)
            while at >= 0:
                start = at - offset
                if start > 0 and text[start - 1 : start + n + 1] == b" %s " % self.text:
                    found[start, start + n] = 0
                elif k:
                    self._near(text, max(0, start - k - 1), start + n + k + 1, found)
                at = text.find(piece, at + 1)
        return found

    def _near(self, text: bytes, low: int, high: int, found: dict) -> None:
        match = self.pattern.search(text, low, high)
        if not match:
            return
        start, end = match.span()
        # No other version number.
        if _DIGITS.findall(text[start:end]) == self.digits:
            found.setdefault((start, end), sum(match.fuzzy_counts))


def _scan(text: bytes, notices: list[Notice]) -> tuple[int, list[dict]]:
    parts = terms(text)
    joined = b" %s " % b" ".join(parts)
    spans = []
    for notice in notices:
        places = notice.places(joined)
        exact = sorted(start for (start, _), edits in places.items() if edits == 0)
        first, counted = -1, 0
        for (start, end), edits in sorted(places.items()):
            # A misspelt place that overlaps an exact one is the same notice.
            after = bisect_right(exact, start - len(notice.text))
            if edits and after < len(exact) and exact[after] < end:
                continue
            first += joined.count(b" ", counted, start)
            counted = start
            spans.append(
                {
                    "label": notice.label,
                    "notice": notice.text.decode(),
                    "first_word": first,
                    "last_word": first + joined.count(b" ", start, end),
                    "edits": edits,
                    "score": 1 - edits / len(notice.text),
                }
            )
    return len(parts), spans


SPAN = "struct<label:string,notice:string,first_word:bigint,last_word:bigint,edits:int,score:double>"


def find_notices(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", notices: tuple[tuple[str, str], ...] = NOTICES
) -> DataFrame:
    """License notices of every document: id, ``n_words`` and ``notices``.

    Each notice has its label, the wording it was found by, its first and last word
    (counted from 0), the number of edits and a score of 1 less the share of edited
    characters.  Null and empty texts have no words and no notices.  Rows that repeat
    get a row each; other columns are ignored.
    """
    wanted = list(notices)

    def run(batches):
        compiled = [Notice(*x) for x in wanted]
        kind = pa.struct(
            [
                ("label", pa.string()),
                ("notice", pa.string()),
                ("first_word", pa.int64()),
                ("last_word", pa.int64()),
                ("edits", pa.int32()),
                ("score", pa.float64()),
            ]
        )
        for batch in batches:
            found = [_scan(x, compiled) for x in utf8(batch.column("text"))]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id"),
                    pa.array([n for n, _ in found], pa.int64()),
                    pa.array([spans for _, spans in found], pa.list_(kind)),
                ],
                names=["id", "n_words", "notices"],
            )

    slim = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    schema = f"id {slim.schema['id'].dataType.simpleString()}, n_words bigint, notices array<{SPAN}>"
    return slim.mapInArrow(run, schema).withColumnRenamed("id", doc_id)
