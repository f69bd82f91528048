"""Language identification with hyperdimensional profiles.

Every letter has a fixed random vector of +1 and -1. Three letters in a row are bound by
multiplying their vectors, each shifted by its distance from the end, and a text is the sum
(*bundle*) of its trigram vectors. Unrelated vectors are nearly orthogonal, so a text has the
largest cosine with the bundle of texts in its own language.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourvault.llm.texts import character_table, code_points, in_chunks

DIMENSIONS = 1024
# Code 0 stands for anything between words, 1 to 26 for a to z; other letters share the rest.
LETTER_CODES = 64
SEED = 7
UNDETERMINED = "und"
# Texts bundled at once: bounds the table of trigram counts.
CHUNK_CHARS = 1 << 18
CHUNK_TEXTS = 128


def _letter_code(char: str) -> int:
    if unicodedata.category(char)[0] != "L":
        return 0
    low = ord(char.lower()[0])
    return low - 96 if 97 <= low <= 122 else 27 + low % (LETTER_CODES - 27)


@lru_cache(maxsize=1)
def _letter_codes() -> np.ndarray:
    return character_table(_letter_code)


@lru_cache(maxsize=1)
def _letter_vectors() -> np.ndarray:
    """[distance from the trigram's end, letter code, dimension]"""
    vectors = np.random.default_rng(SEED).choice(np.array([-1, 1], np.float32), (LETTER_CODES, DIMENSIONS))
    return np.stack([np.roll(vectors, shift, axis=1) for shift in range(3)])


def _trigrams(text: str) -> np.ndarray:
    codes = _letter_codes().take(code_points(text))
    codes = np.concatenate([[0], codes, [0]]).astype(np.int32)
    codes = codes[(codes > 0) | np.append(True, codes[:-1] > 0)]  # one gap between words
    return (codes[:-2] * LETTER_CODES + codes[1:-1]) * LETTER_CODES + codes[2:]


def text_vectors(texts: list[str]) -> Iterator[np.ndarray]:
    """Unit vectors of the texts, a block of rows at a time; all zeros for a text without letters."""
    for chunk in in_chunks(texts, CHUNK_CHARS, CHUNK_TEXTS):
        grams = [_trigrams(text) for text in chunk]
        joined = np.concatenate(grams)
        present = np.flatnonzero(np.bincount(joined, minlength=1))
        place = np.zeros(LETTER_CODES**3, np.int64)
        place[present] = np.arange(len(present))
        row = np.repeat(np.arange(len(chunk)) * len(present), [len(gram) for gram in grams])
        counts = np.bincount(row + place[joined], minlength=len(chunk) * len(present))
        letters = _letter_vectors()
        bound = letters[2][present // LETTER_CODES**2]
        bound *= letters[1][present // LETTER_CODES % LETTER_CODES]
        bound *= letters[0][present % LETTER_CODES]
        vectors = counts.reshape(len(chunk), -1).astype(np.float32) @ bound
        yield vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def learn_profiles(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang") -> dict[str, list[float]]:
    """The prototype of every language: the normalised sum of its texts' vectors.

    All rows with a language count. Vectors are summed per batch, then in Spark, so what reaches
    the driver is one vector for each language, however large the table.
    """

    def bundles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs, texts = batch["lang"].to_pylist(), [text or "" for text in batch["text"].to_pylist()]
            names, index = np.unique(np.array(langs, object), return_inverse=True)
            sums = np.zeros((len(names), DIMENSIONS))
            first = 0
            for vectors in text_vectors(texts):
                np.add.at(sums, index[first : first + len(vectors)], vectors)
                first += len(vectors)
            yield pa.RecordBatch.from_arrays([pa.array(names), pa.array(list(sums))], ["lang", "bundle"])

    rows = labelled.where(F.col(lang_col).isNotNull()).select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
    parts = rows.mapInArrow(bundles, "lang string, bundle array<double>")
    total = parts.select("lang", F.posexplode("bundle")).groupBy("lang", "pos").agg(F.sum("col").alias("value"))
    profiles: dict[str, list[float]] = {}
    for lang, pos, value in total.collect():
        profiles.setdefault(lang, [0.0] * DIMENSIONS)[pos] = value
    return dict(sorted(profiles.items()))


def identify(text: Column | str, profiles: dict[str, list[float]]) -> Column:
    """Struct of the most similar language and the cosine with its profile, from 0 to 1.

    The language is 'und' with score 0 if the text is null or has no letter, or if there are no
    profiles. Equal scores go to the first language by name.
    """

    @F.arrow_udf("lang string, score double")
    def identify_texts(texts: pa.Array) -> pa.Array:
        names = [*profiles, UNDETERMINED]
        known = np.array([*profiles.values(), [0.0] * DIMENSIONS], np.float32)
        known /= np.maximum(np.linalg.norm(known, axis=1, keepdims=True), 1e-9)
        langs, scores = [], []
        for vectors in text_vectors([text or "" for text in texts.to_pylist()]):
            cosines = vectors @ known.T
            cosines[:, -1] = np.where(vectors.any(axis=1) & (len(profiles) > 0), -2, 2)
            best = cosines.argmax(axis=1)
            langs += [names[i] for i in best]
            scores += np.where(best == len(profiles), 0, cosines.max(axis=1)).clip(0, 1).astype(float).tolist()
        return pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"])

    return identify_texts(text)
