"""Text quality from many weak rules, weighed by how reliable each proves to be.

Every rule votes for a text, against it or abstains. No rule decides alone. Expectation
maximisation estimates, from how the votes of all texts agree, how often each rule votes rightly
for good and for bad texts; the posterior probability of a text being good follows from its
votes. Texts with equal votes are equal to the model, so it is fitted on the counts of vote
combinations, of which there are at most 3 to the number of rules.
"""

from __future__ import annotations

import unicodedata
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourvault.llm.texts import character_table, code_points, utf8
from hourvault.session import stored

WINDOW_WORDS = 5
SYMBOLS = b"#*$%&|<>"
# Blanks everything but symbols.
SYMBOLS_ALONE = bytes(byte if byte in SYMBOLS else 0x20 for byte in range(256))
MEASURES = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    "n_letters",
    "n_capitals",
    "n_marks",
    "n_echoes",
    "n_signs",
    "n_symbol_runs",
    "n_late_echoes",
    "n_capital_words",
]
# Measure, what it is a share of, up to which share the rule votes for the text, and from which
# share against it; in between it abstains. A text without the whole gets no vote. The rules overlap:
# a text that is bad in one way breaks several, a good one that is unusual in one way mostly one.
SHARE_RULES = [
    ("n_symbols", "n_words", 0.05, 0.15),
    ("n_capitals", "n_letters", 0.15, 0.4),
    ("n_marks", "n_words", 0.1, 0.4),
    ("n_dup_lines", "n_lines", 0.05, 0.4),
    ("n_repeat_words", "n_words", 0.05, 0.2),
    ("n_echoes", "n_words", 0.05, 0.2),
    ("n_signs", "word_chars", 0.06, 0.1),
    ("n_symbol_runs", "n_words", 0.05, 0.2),
    ("n_late_echoes", "n_words", 0.05, 0.2),
    ("n_capital_words", "n_words", 0.2, 0.6),
]
# First guess of how often a rule's votes are right for bad and for good texts: a bad text usually
# breaks few of the rules, a good one hardly any.
START_RIGHT = (0.4, 0.99)
ROUNDS = 200


def _repeated_words(words: list[bytes]) -> int:
    """Words inside windows of five words that occur twice or more."""
    windows = list(zip(*(words[i:] for i in range(WINDOW_WORDS))))
    if len(set(windows)) == len(windows):
        return 0
    first: dict[tuple, int] = {}
    repeated = np.zeros(len(words) + 1, np.int64)
    for at, window in enumerate(windows):
        other = first.setdefault(window, at)
        if other != at:
            for start in (other, at):
                repeated[start] += 1
                repeated[min(start + WINDOW_WORDS, len(words))] -= 1
    return int((np.cumsum(repeated)[:-1] > 0).sum())


@lru_cache(maxsize=1)
def _character_kinds() -> np.ndarray:
    """2 for a capital letter, 1 for any other letter, 3 for punctuation and symbols, else 0."""
    return character_table(
        lambda char: char.isalpha() + char.isupper() * char.isalpha() + 3 * (unicodedata.category(char)[0] in "PS")
    )


def _measure(text: bytes) -> tuple[int, ...]:
    words = text.split()
    seen: set[bytes] = set()
    lines = repeated = 0
    for line in text.split(b"\n"):
        if line and not line.isspace():
            lines += 1
            repeated += line in seen
            seen.add(line)
    joined = b"".join(words)
    kinds = np.bincount(_character_kinds().take(code_points(joined.decode())), minlength=4)
    return (
        len(words), int(kinds.sum()), sum(text.count(symbol) for symbol in SYMBOLS), lines, repeated,
        _repeated_words(words), int(kinds[1:3].sum()), int(kinds[2]), joined.count(b"!") + joined.count(b"?"),
        sum(map(bytes.__eq__, words, words[1:])), int(kinds[3]), len(text.translate(SYMBOLS_ALONE).split()),
        sum(map(bytes.__eq__, words, words[2:])), sum(map(bytes.isupper, words)),
    )


def text_measures(text: Column | str) -> Column:
    """Struct of counts (:data:`MEASURES`) over a whole text; null counts as empty.

    Words are split at ASCII white space. Lines without a word are not lines.
    """

    @F.arrow_udf(", ".join(f"{name} long" for name in MEASURES))
    def measure_texts(texts: pa.Array) -> pa.Array:
        rows = np.array([_measure(text) for text in utf8(texts)], np.int64).reshape(-1, len(MEASURES))
        return pa.StructArray.from_arrays([pa.array(column) for column in rows.T.copy()], MEASURES)

    return measure_texts(text)


def rule_votes(measures: Column) -> list[Column]:
    """One column per rule: 1 for the text, -1 against it, 0 if it abstains."""
    votes = []
    for part, whole, good, bad in SHARE_RULES:
        share = measures[part] / F.nullif(measures[whole], F.lit(0))
        votes.append(F.when(share <= good, 1).when(share >= bad, -1).otherwise(0))
    return votes


def fit_votes(votes: np.ndarray, counts: np.ndarray) -> tuple[float, np.ndarray]:
    """Expectation maximisation over vote combinations and how many texts have each.

    Returns the log-odds of a good text before any vote, and for each rule the log-odds that its
    vote against and its vote for a text add. Which of the two groups is the good one follows from
    the first guess.
    """
    right = np.repeat(np.array(START_RIGHT)[:, None], votes.shape[1], axis=1)
    good = 0.5
    for _ in range(ROUNDS):
        weights = np.stack([np.log((1 - right[1]) / right[0]), np.log(right[1] / (1 - right[0]))])
        odds = np.log(good / (1 - good)) + np.where(votes > 0, weights[1], np.where(votes < 0, weights[0], 0)).sum(axis=1)
        posterior = 1 / (1 + np.exp(-odds.clip(-500, 500)))
        share = np.stack([counts * (1 - posterior), counts * posterior])
        # One imagined right and wrong vote for each rule keep every rate inside (0, 1).
        cast, hits = share @ (votes != 0), np.stack([share[0] @ (votes < 0), share[1] @ (votes > 0)])
        right = (hits + 1) / (cast + 2)
        good = (share[1].sum() + 1) / (counts.sum() + 2)
    return float(np.log(good / (1 - good))), weights


def judge_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, measures, probability) for every row: how likely the text is good.

    The rules' reliability comes from all rows of ``docs``. A text on which every rule abstains,
    such as an empty or null one, gets the share of good texts as its probability. Texts are
    measured once; repeated rows stay. An empty table gives no rows.
    """
    measured = stored(docs.select(F.col(id_col), text_measures(text_col).alias("measures")), "measures")
    votes = rule_votes(F.col("measures"))
    names = [f"vote_{n}" for n in range(len(votes))]
    counted = measured.groupBy(*(vote.alias(name) for vote, name in zip(votes, names))).count().collect()
    table = np.array([tuple(row) for row in counted], np.int64).reshape(-1, len(votes) + 1)
    prior, weights = fit_votes(table[:, :-1], table[:, -1])
    odds = F.lit(prior)
    for vote, against, in_favour in zip(votes, *weights.tolist()):
        odds += F.when(vote == 1, in_favour).when(vote == -1, against).otherwise(0.0)
    return measured.select(id_col, "measures", (1 / (1 + F.exp(-odds))).alias("probability"))
