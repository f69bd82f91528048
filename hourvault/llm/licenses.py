"""License notices in texts, also where they are misspelt.

A notice that may hold k errors is cut into k + 1 parts: any place within k errors of it holds at
least one part unchanged. So plain searches for the parts give all candidate places, and only
around those does the ``regex`` module match with bounded errors.
"""

from __future__ import annotations

import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from hourvault.llm.texts import plain_words, utf8

# Notice in lower-case words, and its label.
NOTICES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
    "mozilla public license": "mpl",
    "gnu lesser general public license": "lgpl",
    "creative commons attribution": "cc-by",
    "all rights reserved": "all-rights-reserved",
}
# One inserted, deleted or replaced character is allowed for so many letters.
LETTERS_PER_ERROR = 12
# A shorter notice may have one error in its last word if that has so many letters. All else in it
# must be exact, as one error turns short words into others.
LONG_WORD = 7
MATCHES = "struct<n_words: long, matches: array<struct<notice: string, label: string, first_word: long, n_words: long, errors: int, similarity: double>>>"


class Notice:
    def __init__(self, notice: str, label: str) -> None:
        self.notice, self.label = notice, label
        self.errors = len(notice) // LETTERS_PER_ERROR
        exact, inexact = "", notice
        if not self.errors:
            start = notice.rfind(" ") + 1
            exact, inexact = notice[:start], notice[start:]
            self.errors = int(len(inexact) >= LONG_WORD)
        self.text = f" {notice} ".encode()  # whole words only
        size = -(-len(self.text) // (self.errors + 1))
        self.seeds = [(at, self.text[at : at + size]) for at in range(0, len(self.text), size)]
        parts = regex.escape(exact.encode()), regex.escape(inexact.encode()), self.errors
        self.near = regex.compile(b"(?b) %b(?:%b){e<=%d} " % parts)

    def find(self, text: bytes) -> list[tuple[int, int, int]]:
        """(errors, start, end) of separate places in ``text``, words joined and framed by spaces.

        Where places overlap, those with fewer errors stay; exact places always do.
        """
        found = set()
        for offset, seed in self.seeds:
            at = text.find(seed)
            while at >= 0:
                start = at - offset
                if text.startswith(self.text, max(start, 0)) and start >= 0:
                    found.add((0, start, start + len(self.text)))
                elif self.errors:
                    match = self.near.search(text, max(0, start - self.errors), start + len(self.text) + self.errors)
                    if match:
                        found.add((sum(match.fuzzy_counts), *match.span()))
                at = text.find(seed, at + 1)
        return _separate(sorted(found))


def _separate(found: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    kept: list[tuple[int, int, int]] = []
    taken: set[int] = set()
    for errors, start, end in found:
        inside = range(start + 1, end - 1)
        if taken.isdisjoint(inside):
            taken.update(inside)
            kept.append((errors, start, end))
    return sorted(kept, key=lambda place: place[1])


def license_notices(text: Column | str, notices: dict[str, str] = NOTICES) -> Column:
    """Struct of the number of words and the notices found, by notice and position.

    Each match has its first word (from 0), its number of words, the number of errors and the
    similarity, 1 for an exact notice. Words are lower-cased letters, digits and any non-ASCII
    characters; what separates them does not matter. Null and empty texts have no words.
    """

    @F.arrow_udf(MATCHES)
    def find_notices(texts: pa.Array) -> pa.Array:
        compiled = [Notice(*notice) for notice in notices.items()]
        return pa.array([_matches(plain_words(text), compiled) for text in utf8(texts)], _ARROW_MATCHES)

    return find_notices(text)


def _matches(words: list[bytes], notices: list[Notice]) -> dict:
    text = b" %b " % b" ".join(words)
    matches = []
    for notice in notices:
        word = done = 0
        for errors, start, end in notice.find(text):
            word, done = word + text.count(b" ", done, start), start
            matches.append(
                {
                    "notice": notice.notice,
                    "label": notice.label,
                    "first_word": word,
                    "n_words": text.count(b" ", start, end) - 1,
                    "errors": errors,
                    "similarity": 1 - errors / len(notice.notice),
                }
            )
    return {"n_words": len(words), "matches": matches}


_ARROW_MATCHES = pa.struct(
    [
        ("n_words", pa.int64()),
        (
            "matches",
            pa.list_(
                pa.struct(
                    [
                        ("notice", pa.string()),
                        ("label", pa.string()),
                        ("first_word", pa.int64()),
                        ("n_words", pa.int64()),
                        ("errors", pa.int32()),
                        ("similarity", pa.float64()),
                    ]
                )
            ),
        ),
    ]
)
