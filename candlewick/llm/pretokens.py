"""Byte-level BPE pre-tokenisation as a deterministic transducer.

The split rule of byte-level BPE vocabularies is

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+

It is compiled here into a transition table over nine states, whose output
says whether a character starts a new word. A batch of texts is laid out as
one character array and cut into chunks; every chunk is run for all possible
entry states at once, which gives its state map; the maps are composed by a
parallel prefix scan, and each chunk is replayed from its now known entry
state. The cost is linear, the same for one huge text as for many small ones.
"""

from __future__ import annotations

from functools import cache

import numpy as np

# Texts in Arrow columns are valid UTF-8, so lone surrogates never occur in them.
TEXT_END = "\ud800"
SPECIAL_BASE = 0xD801

LETTER, NUMBER, OTHER, SPACE_LAST, SPACE, WHITE_LAST, WHITE, SHORT_2, SHORT_3, RESET = range(10)
FRESH, IN_LETTERS, IN_NUMBERS, IN_OTHERS, AFTER_SPACE, IN_WHITE, ONE_MORE, TWO_MORE = range(8)
STATES = 8
CHUNK = 128


@cache
def character_classes() -> np.ndarray:
    """Class of every code point: letter, number, other, space or other white space."""
    import regex

    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    table = np.full(0x110000, OTHER, np.uint8)
    for pattern, value in ((r"\p{L}+", LETTER), (r"\p{N}+", NUMBER), (r"\s+", WHITE)):
        for found in regex.finditer(pattern, every):
            shift = 0x800
            first, last = (p if p < 0xD800 else p + shift for p in (found.start(), found.end() - 1))
            table[first:last + 1] = value
    table[0xD800:0xE000] = RESET
    table[ord(" ")] = SPACE
    return table


@cache
def transitions() -> tuple[np.ndarray, np.ndarray]:
    """``(next state, starts a word)`` for every symbol and state."""
    after = np.zeros((10, STATES), np.uint8)
    starts = np.ones((10, STATES), np.uint8)
    for symbol, run in ((LETTER, IN_LETTERS), (NUMBER, IN_NUMBERS), (OTHER, IN_OTHERS)):
        after[symbol] = run
        starts[symbol, [run, AFTER_SPACE]] = 0
    # The letters of a contraction ('s, 're) belong to its apostrophe; what follows is a new word.
    after[LETTER, ONE_MORE], starts[LETTER, ONE_MORE] = FRESH, 0
    after[LETTER, TWO_MORE], starts[LETTER, TWO_MORE] = ONE_MORE, 0
    for symbol, more in ((SHORT_2, ONE_MORE), (SHORT_3, TWO_MORE)):
        after[symbol] = more
        after[symbol, [IN_OTHERS, AFTER_SPACE]] = IN_OTHERS
        starts[symbol, [IN_OTHERS, AFTER_SPACE]] = 0
    after[SPACE_LAST] = AFTER_SPACE
    after[[SPACE, WHITE]] = IN_WHITE
    starts[[SPACE, WHITE], IN_WHITE] = 0
    after[[WHITE_LAST, RESET]] = FRESH
    return after, starts


def symbols(codes: np.ndarray) -> np.ndarray:
    """Input symbol of each character: its class, with the look-ahead of the
    split rule folded in (last white space before a word, contractions)."""
    out = character_classes()[codes]
    follows = np.empty(len(out) + 1, np.uint8)
    follows[:-1], follows[-1] = out, RESET
    before_word = follows[1:] <= OTHER
    white = (out == SPACE) | (out == WHITE)
    out[white & before_word] -= 1
    at = np.flatnonzero(codes == ord("'"))
    if len(at):
        padded = np.concatenate([codes, [0, 0]])
        one, two = padded[at + 1], padded[at + 2]
        out[at[np.isin(one, [ord(c) for c in "stmd"])]] = SHORT_2
        for pair in ("re", "ve", "ll"):
            out[at[(one == ord(pair[0])) & (two == ord(pair[1]))]] = SHORT_3
    return out


def word_starts(codes: np.ndarray) -> np.ndarray:
    """Positions at which the transducer starts a new word."""
    after, starts = (table.ravel() for table in transitions())
    chunks = -(-len(codes) // CHUNK)
    tape = np.full(chunks * CHUNK, RESET, np.int16)
    tape[:len(codes)] = symbols(codes)
    tape = np.ascontiguousarray(tape.reshape(chunks, CHUNK).T) * STATES

    # State map of every chunk: its exit state for each entry state.
    maps = np.tile(np.arange(STATES), (chunks, 1))
    for row in tape:
        maps = after[row[:, None] + maps]
    # Parallel prefix scan: after the pass at distance d, a map covers 2d chunks.
    distance = 1
    while distance < chunks:
        maps[distance:] = np.take_along_axis(maps[distance:], maps[:-distance].astype(np.intp), axis=1)
        distance *= 2

    state = np.concatenate([[FRESH], maps[:-1, FRESH]])
    flags = np.empty(tape.shape, np.uint8)
    for k, row in enumerate(tape):
        at = row + state
        flags[k], state = starts[at], after[at]
    return np.flatnonzero(flags.T.ravel()[:len(codes)])


def split_words(texts: list[str], specials: tuple[str, ...] = ()) -> tuple[list[str], np.ndarray]:
    """The words of all texts in order, and the number of words of each text.

    Occurrences of the special token ``specials[i]`` come out as the single
    character ``chr(SPECIAL_BASE + i)``, whatever stands around them.
    """
    if not texts:
        return [], np.zeros(0, np.int64)
    joined = TEXT_END.join([*texts, ""])
    for i, special in enumerate(specials):
        joined = joined.replace(special, chr(SPECIAL_BASE + i))
    codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
    starts = word_starts(codes)
    ends = np.flatnonzero(codes[starts] == ord(TEXT_END))
    counts = np.diff(ends, prepend=-1) - 1
    at = starts.tolist()
    words = [joined[a:b] for a, b in zip(at, [*at[1:], len(joined)])]
    return [w for w in words if w != TEXT_END], counts
