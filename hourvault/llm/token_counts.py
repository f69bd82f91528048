"""Exact token counts by a byte-level BPE vocabulary, without producing the tokens.

The tokenizer is compiled into a deterministic transducer over bytes. The tokens of a piece are
decided by its neighbours only: a sequence is the BPE encoding exactly if every two neighbouring
tokens are the encoding of their joined bytes. So all that later bytes can depend on is, for each
place from which a longer token may still grow, the bytes since then, the token that ends there
and how many tokens fewer there were. That is the transducer's state. Each transition carries the
number of tokens that reading the byte adds, negative when tokens merge.

There are finitely many states, but far more than texts reach, so states and transitions are
compiled when first met. Every piece starts in the same state; the scan that composes the state
maps of text blocks in :mod:`hourvault.llm.pretokens` says where pieces start.
"""

from __future__ import annotations

import json
import re
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from hourvault.llm.byte_pairs import Remembered, merge_pairs
from hourvault.llm.pretokens import split_pieces
from hourvault.llm.texts import in_chunks

CHUNK_CHARS = 1 << 20
# States kept before compilation starts afresh.
MAX_STATES = 200_000


def byte_alphabet() -> dict[str, int]:
    """The printable stand-in of every byte in vocabulary files: itself, or code points from 256."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {chr(256 + n): byte for n, byte in enumerate(others)}


class CountingTransducer:
    """Counts the tokens of pieces by the merges of a vocabulary, token bytes to rank."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks = ranks
        self.tokens = {*ranks, *(bytes([byte]) for byte in range(256))}
        self.prefixes = {token[:size] for token in ranks for size in range(1, len(token))}
        self.stable = Remembered(self._is_stable)
        self._restart()

    def _restart(self) -> None:
        start = ((b"", b"", 0),)
        self.states = [start]
        self.numbers = {start: 0}
        self.moves: list[dict[int, tuple[int, int]]] = [{}]

    def _is_stable(self, pair: tuple[bytes, bytes]) -> bool:
        before, token = pair
        return merge_pairs(before + token, self.ranks) == ([before, token] if before else [token])

    def _compile(self, number: int, byte: int) -> tuple[int, int]:
        """The transition from a state: the next state and the tokens added."""
        letter = bytes([byte])
        last, added, growing = letter, None, []
        for since, before, fewer in self.states[number]:  # the longest first
            grown = since + letter
            if added is None and grown in self.tokens and self.stable[before, grown]:
                last, added = grown, fewer + 1
            if grown in self.prefixes:
                growing.append((grown, before, fewer))
        state = (*((grown, before, fewer - added) for grown, before, fewer in growing), (b"", last, 0))
        target = self.numbers.get(state)
        if target is None:
            target = self.numbers[state] = len(self.states)
            self.states.append(state)
            self.moves.append({})
        move = self.moves[number][byte] = (target, added)
        return move

    def count(self, piece: bytes) -> int:
        if len(self.states) > MAX_STATES:
            self._restart()
        state = total = 0
        for byte in piece:
            state, added = self.moves[state].get(byte) or self._compile(state, byte)
            total += added
        return total


class TokenCounter:
    """Counts tokens as a byte-level BPE tokenizer file (JSON) defines them.

    Strings of the file's added tokens count as one token wherever they stand in a text.
    """

    def __init__(self, tokenizer_json: bytes) -> None:
        spec = json.loads(tokenizer_json)
        if spec["normalizer"] or spec["pre_tokenizer"] != {
            "type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": True,
        }:
            raise ValueError("only plain byte-level BPE tokenizers can be compiled")
        if any(token["lstrip"] or token["rstrip"] or token["single_word"] for token in spec["added_tokens"]):
            raise ValueError("added tokens that take neighbouring text are not supported")
        added = sorted((token["content"] for token in spec["added_tokens"]), key=len, reverse=True)
        self.added = re.compile("|".join(map(re.escape, added))) if added else None
        alphabet = byte_alphabet()
        merges = (merge if isinstance(merge, list) else merge.split(" ") for merge in spec["model"]["merges"])
        ranks = {bytes(alphabet[char] for char in a + b): rank for rank, (a, b) in enumerate(merges)}
        transducer = CountingTransducer(ranks)
        self.pieces = Remembered(lambda piece: transducer.count(piece.encode()))

    def count(self, texts: list[str]) -> list[int]:
        split = [self.added.split(text) if self.added else [text] for text in texts]
        pieces = iter(split_pieces([part for parts in split for part in parts]))
        return [
            len(parts) - 1 + sum(sum(map(self.pieces.__getitem__, next(pieces))) for _ in parts) for parts in split
        ]


@lru_cache(maxsize=2)
def _counter(tokenizer_json: bytes) -> TokenCounter:
    return TokenCounter(tokenizer_json)


def count_tokens(text: Column | str, tokenizer_json: bytes) -> Column:
    """Number of tokens of a text column as a long; null and empty texts have none."""

    @F.arrow_udf("long")
    def count_texts(texts: pa.Array) -> pa.Array:
        counter = _counter(tokenizer_json)
        chunks = in_chunks([text or "" for text in texts.to_pylist()], CHUNK_CHARS)
        return pa.array([count for chunk in chunks for count in counter.count(chunk)], pa.int64())

    return count_texts(text)
