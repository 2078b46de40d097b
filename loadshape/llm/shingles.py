"""Sets of word shingles, as 64-bit hashes."""

from __future__ import annotations

import numpy as np
import xxhash

#: Words in a shingle.
WORDS = 5
#: Hashed words that a worker remembers before it starts afresh.
REMEMBERED = 250_000

MIX = np.uint64(0x9E3779B97F4A7C15)
HALF = np.uint64(32)


class WordHashes(dict):
    """The hash of each word, worked out once."""

    def __missing__(self, word: bytes) -> int:
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


def shingle_set(text: str, hashes: WordHashes) -> np.ndarray:
    """Sorted hashes of a text's different shingles: each run of five words.

    Words end at ASCII white space; the case of A to Z doesn't count. A text of fewer words has one
    shingle, all its words; a text without words has none.
    """
    if len(hashes) > REMEMBERED:
        hashes.clear()
    words = text.encode().lower().split()
    values = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    width = min(WORDS, len(words))
    count = len(words) - width + 1 if words else 0
    mixed = np.full(count, width, np.uint64)
    for i in range(width):
        mixed = (mixed ^ (mixed >> HALF)) * MIX + values[i : i + count]
    mixed = (mixed ^ (mixed >> HALF)) * MIX
    return np.unique(mixed ^ (mixed >> HALF))
