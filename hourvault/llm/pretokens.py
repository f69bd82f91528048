"""Token boundaries of byte-level BPE vocabularies, found without a regular expression.

Such vocabularies are applied to the pieces that this pattern splits a text into:

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+

Here every character becomes the symbol of its class, and every symbol a function from the
state before the character to the state after it. Composing such functions is associative and
there are few different compositions, so a prefix scan over small integers yields the state at
every position of many texts at once. State, symbol and the next symbol tell where pieces start.
"""

from __future__ import annotations

import unicodedata
from functools import lru_cache

import numpy as np

from hourvault.llm.texts import character_table, code_points, in_chunks

# Symbols: letter, number, other, the plain space, other white space, an apostrophe that can
# start a suffix of one or of two letters, and the end of a text.
LETTER, NUMBER, OTHER, SPACE, WHITE, QUOTE1, QUOTE2, END = range(8)
# States: what the last piece is made of so far; in a suffix, how many letters it still takes.
CLOSED, LETTERS, NUMBERS, OTHERS, SPACED, WHITES, SUFFIX1, SUFFIX2 = range(8)
# Code points with the Unicode property White_Space, but for the plain space.
WHITE_POINTS = (*range(0x9, 0xE), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)
SUFFIXES1 = "stmd"
SUFFIXES2 = ("re", "ve", "ll")
# No valid text holds a lone surrogate, so it can stand between texts.
SEPARATOR = "\udc00"
SCAN_BLOCK = 64
CHUNK_CHARS = 1 << 20


def _transitions() -> np.ndarray:
    """state after = table[symbol, state before]"""
    after = np.empty((8, 8), np.uint8)
    after[LETTER] = LETTERS
    after[LETTER, SUFFIX1] = CLOSED
    after[LETTER, SUFFIX2] = SUFFIX1
    after[NUMBER], after[OTHER], after[SPACE], after[WHITE], after[END] = NUMBERS, OTHERS, SPACED, WHITES, CLOSED
    after[QUOTE1], after[QUOTE2] = SUFFIX1, SUFFIX2
    after[[QUOTE1, QUOTE2], OTHERS] = after[[QUOTE1, QUOTE2], SPACED] = OTHERS
    return after


def _compositions(generators: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All functions that composing ``generators`` yields, and the table of their compositions.

    The first functions are the generators in order, and the last is the identity.
    """
    functions = [tuple(row) for row in generators]
    known = dict.fromkeys(functions)
    for first in functions:  # grows while it is read
        for second in generators:
            both = tuple(second[state] for state in first)
            if both not in known:
                known[both] = None
                functions.append(both)
    functions.append(tuple(range(len(generators[0]))))
    number = {function: n for n, function in reversed(list(enumerate(functions)))}
    table = np.array([[number[tuple(g[s] for s in f)] for g in functions] for f in functions], np.uint8)
    return np.array(functions, np.uint8), table.reshape(-1)


FUNCTIONS, COMPOSED = _compositions(_transitions())


def scan_states(symbols: np.ndarray) -> np.ndarray:
    """The state after each symbol, by a blocked prefix scan over composed functions."""
    return FUNCTIONS[:, CLOSED].take(_prefix(symbols))


def _compose(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return COMPOSED.take(first * np.uint8(len(FUNCTIONS)) + second)


def _prefix(functions: np.ndarray) -> np.ndarray:
    n = len(functions)
    if n <= 1:
        return functions
    blocks = -(-n // SCAN_BLOCK)
    lanes = np.full(blocks * SCAN_BLOCK, len(FUNCTIONS) - 1, np.uint8)
    lanes[:n] = functions
    lanes = np.ascontiguousarray(lanes.reshape(blocks, SCAN_BLOCK).T)
    for i in range(1, SCAN_BLOCK):
        lanes[i] = _compose(lanes[i - 1], lanes[i])
    if blocks > 1:
        lanes[:, 1:] = _compose(_prefix(lanes[-1])[:-1], lanes[:, 1:])
    return lanes.T.reshape(-1)[:n]


@lru_cache(maxsize=1)
def symbol_table() -> np.ndarray:
    """The symbol of every code point; apostrophes start as OTHER."""
    table = character_table(lambda char: {"L": LETTER, "N": NUMBER}.get(unicodedata.category(char)[0], OTHER))
    table[list(WHITE_POINTS)] = WHITE
    table[ord(" ")] = SPACE
    table[ord(SEPARATOR)] = END
    return table


def _symbols(points: np.ndarray) -> np.ndarray:
    symbols = symbol_table().take(points)
    quotes = np.flatnonzero(points[:-2] == ord("'"))
    if len(quotes):
        one, two = points[quotes + 1], points[quotes + 2]
        symbols[quotes[np.isin(one, [ord(char) for char in SUFFIXES1])]] = QUOTE1
        for first, second in SUFFIXES2:
            symbols[quotes[(one == ord(first)) & (two == ord(second))]] = QUOTE2
    return symbols


def _starts_piece(before: int, symbol: int, follows: int) -> bool:
    """Whether a piece starts at ``symbol``, after state ``before`` and ahead of symbol ``follows``."""
    if symbol == END:
        return True
    if symbol in (SPACE, WHITE):
        return before not in (SPACED, WHITES) or follows not in (SPACE, WHITE, END)
    if before == SPACED:
        return False
    if symbol == LETTER:
        return before not in (LETTERS, SUFFIX1, SUFFIX2)
    return before != (NUMBERS if symbol == NUMBER else OTHERS)


STARTS = np.array([_starts_piece(n >> 6, n >> 3 & 7, n & 7) for n in range(512)])


def _starts(symbols: np.ndarray) -> np.ndarray:
    """Whether a piece starts at each position; text ends count as starts."""
    places = symbols.astype(np.uint16) << 3
    places[1:] |= scan_states(symbols)[:-1].astype(np.uint16) << 6
    places[:-1] |= symbols[1:]
    return STARTS.take(places)


def split_pieces(texts: list[str]) -> list[list[str]]:
    """The pieces of each text, in order; together they are the text."""
    found = []
    for chunk in in_chunks(texts, CHUNK_CHARS):
        # Two separators at the end let every apostrophe look two characters ahead.
        joined = SEPARATOR.join(chunk) + SEPARATOR * 2
        points = code_points(joined)
        starts = np.flatnonzero(_starts(_symbols(points)))
        first, offset = 0, 0
        for text in chunk:
            last = int(np.searchsorted(starts, offset + len(text)))
            cuts = (starts[first : last + 1] - offset).tolist()
            found.append([text[a:b] for a, b in zip(cuts, cuts[1:])])
            first, offset = last + 1, offset + len(text) + 1
    return found
