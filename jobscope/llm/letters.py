"""Words and their character n-grams as arrays, for models that score many texts at once."""

from __future__ import annotations

from functools import lru_cache
from typing import NamedTuple

import numpy as np

_MIX = np.uint64(0x9E3779B97F4A7C15)


class Words(NamedTuple):
    """Words (runs of letters and combining marks with a letter among them) of several texts, in reading order."""

    letters: np.ndarray  # lower-cased code points of the joined texts, 0 where no letter is
    start: np.ndarray  # of each word, in ``letters``
    end: np.ndarray
    text: np.ndarray  # the text that each word is in


@lru_cache(maxsize=1)
def _folded() -> np.ndarray:
    """The lower-case form of each code point that is a letter or a combining mark; 0 for all others."""
    table = np.zeros(0x110000, np.uint32)
    for code in [*range(0xD800), *range(0xE000, 0x34000)]:
        letter = chr(code)
        if letter.isalpha() or 0x300 <= code < 0x370:
            low = letter.lower()
            table[code] = ord(low) if len(low) == 1 else code
    return table


def read_words(texts: list[str]) -> Words:
    lengths = np.fromiter(map(len, texts), np.int64, len(texts)) + 1
    codes = np.frombuffer("\n".join([*texts, ""]).encode("utf-32-le", "surrogatepass"), "<u4")
    letters = np.concatenate([_folded()[codes], np.zeros(3, np.uint32)])
    inside = np.concatenate([[False], letters > 0, [False]])
    turns = np.flatnonzero(inside[1:] != inside[:-1])
    start, end = turns[::2], turns[1::2]
    real = np.concatenate([[0], np.cumsum((letters > 0) & ((letters < 0x300) | (letters >= 0x370)))])
    bare = real[end] == real[start]  # marks alone
    for i in np.flatnonzero(bare):
        letters[start[i] : end[i]] = 0
    start, end = start[~bare], end[~bare]
    return Words(letters, start, end, np.searchsorted(np.cumsum(lengths), start, "right"))


def mixed(x: np.ndarray, bits: int) -> np.ndarray:
    """Hash 64-bit values to ``bits`` bits."""
    x = x * _MIX
    x ^= x >> np.uint64(29)
    return ((x * _MIX) >> np.uint64(64 - bits)).astype(np.int64)


def word_hashes(words: Words, at_most: int | None = None, last: bool = False) -> np.ndarray:
    """A 64-bit hash of each word, or of its first (``last``: last) ``at_most`` letters."""
    start, end = words.start, words.end
    if at_most:
        start, end = (np.maximum(start, end - at_most), end) if last else (start, np.minimum(end, start + at_most))
    total = np.zeros(len(start), np.uint64)
    for i in range(int((end - start).max(initial=0))):  # as many steps as the longest word has letters; later ones touch few words
        if i == 0:
            on = np.arange(len(start))
        else:
            on = on[start[on] + i < end[on]]
        total[on] = (total[on] + words.letters[start[on] + i]) * _MIX
        total[on] ^= total[on] >> np.uint64(31)
    return total


def ngram_buckets(words: Words, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of character n-grams at every letter, and where each word's letters start among them.

    At each letter stand the n-grams of one to four characters around it.
    The gap beside a word counts as a character, so those at its edges are
    its prefixes and suffixes.
    """
    inside = np.flatnonzero(words.letters)
    c = np.concatenate([np.zeros(2, np.uint64), words.letters.astype(np.uint64)])
    before2, before, here, after = (c[inside + i] for i in range(4))
    shift = np.uint64(20)
    before2 = np.where(before > 0, before2, 0)
    two = (before << shift) | here
    grams = [here, two | np.uint64(1 << 60), ((two << shift) | after) ^ np.uint64(1 << 61), (((before2 * _MIX) ^ two) << np.uint64(1)) * np.uint64(31) + after]
    lengths = words.end - words.start
    return np.stack([mixed(g + np.uint64(i), bits) for i, g in enumerate(grams)], axis=1), np.cumsum(lengths) - lengths
