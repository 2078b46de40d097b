"""Byte-pair encoding and decoding with the vocabulary of a public byte-level tokenizer.

A short word is held as a contiguous array of part boundaries with the merge rank of each
adjacent pair of parts. The lowest rank is looked for again and again; its boundary goes,
and the ranks of the two neighbouring pairs are refreshed.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: How byte-level tokenizers split a text into words before merging.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Encoded words that a worker remembers before it starts afresh.
REMEMBERED = 450_000
#: Stands for the rank of two parts that no merge joins.
NO_MERGE = np.int32(2**31 - 1)
#: Words of more bytes keep their ranks in a heap, as scanning an array again and again would take too long.
LONG_WORD = 400
#: So many short words are merged side by side.
TOGETHER = 4096
#: Characters of text whose new words are encoded together.
STRETCH = 8_000_000
#: Texts whose tokens a worker holds before it hands them on.
ROWS = 2_000

TOKENS = "struct<token_ids: array<int>, decoded: string>"


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in a byte-level vocabulary."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Vocabulary:
    """Ids, merge ranks and special tokens of a tokenizer file (JSON, byte-level BPE)."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        letters = byte_letters()
        raw = lambda token: bytes(map(letters.__getitem__, token))
        self.ids = {raw(token): i for token, i in spec["model"]["vocab"].items()}
        pairs = [[*map(raw, m if isinstance(m, list) else m.split(" "))] for m in spec["model"]["merges"]]
        #: The rank of a merge by the token it makes.
        self.ranks = {left + right: rank for rank, (left, right) in enumerate(pairs)}
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        tokens = {i: token for token, i in self.ids.items()} | {i: t.encode() for t, i in self.special.items()}
        self.tokens = [tokens.get(i, b"") for i in range(max(tokens) + 1)]
        self.byte_ids = np.array([self.ids[bytes([b])] for b in range(256)], np.int32)
        #: Merges sorted by the two ids that they join, with their ranks; and the ids they make, by rank.
        keys = np.array([self.ids[left] * len(self.tokens) + self.ids[right] for left, right in pairs], np.int64)
        self.merge_ranks = np.argsort(keys).astype(np.int32)
        self.merge_keys = keys[self.merge_ranks]
        self.merged = np.array([self.ids[left + right] for left, right in pairs], np.int32)

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of merging each two neighbouring parts; ``NO_MERGE`` where none does."""
        keys = left.astype(np.int64) * len(self.tokens) + right
        at = np.minimum(np.searchsorted(self.merge_keys, keys), len(self.merge_keys) - 1)
        fits = (self.merge_keys[at] == keys) & (right >= 0)
        return np.where(fits, self.merge_ranks[at], NO_MERGE)

    def encode_words(self, words: list[bytes]) -> dict[bytes, bytes]:
        """Token ids of words, as bytes of 32-bit integers."""
        out = {word: self.encode_long_word(word) for word in words if len(word) > LONG_WORD}
        short = sorted((word for word in words if len(word) <= LONG_WORD), key=len)
        for i in range(0, len(short), TOGETHER):
            out |= self.encode_short_words(short[i : i + TOGETHER])
        return out

    def encode_short_words(self, words: list[bytes]) -> dict[bytes, bytes]:
        """Merge the adjacent pair of lowest rank in every word, until no word has one left.

        Each row holds the parts of a word, then -1; a second array holds the ranks of its adjacent
        pairs. A merge deletes one boundary of every row, so both arrays get narrower together.
        """
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        parts = np.full((len(words), lengths[-1] + 1), -1, np.int32)
        parts[np.arange(parts.shape[1]) < lengths[:, None]] = self.byte_ids[np.frombuffer(b"".join(words), np.uint8)]
        ranks = self.pair_ranks(parts[:, :-1], parts[:, 1:])
        left, out = np.arange(len(words)), {}
        while True:
            at = ranks.argmin(1)
            lowest = ranks[np.arange(len(left)), at]
            over = lowest == NO_MERGE
            done, width = parts[over], 4 * parts.shape[1]
            ends = np.arange(0, width * len(done), width) + 4 * (done >= 0).sum(1)
            ids = done.tobytes()
            for i, (word, end) in enumerate(zip(left[over].tolist(), ends.tolist())):
                out[words[word]] = ids[i * width : end]
            if over.all():
                return out
            left, parts, ranks, at, lowest = (x[~over] for x in (left, parts, ranks, at, lowest))
            row = np.arange(len(left))
            parts[row, at] = self.merged[lowest]
            parts = parts[np.arange(parts.shape[1]) != at[:, None] + 1].reshape(len(left), -1)
            ranks = ranks[np.arange(ranks.shape[1]) != at[:, None]].reshape(len(left), -1)
            if not ranks.shape[1]:
                ranks = np.full((len(left), 1), NO_MERGE, np.int32)
                continue
            before = np.maximum(at - 1, 0)
            ranks[row, before] = self.pair_ranks(parts[row, before], parts[row, before + 1])
            after = np.minimum(at, ranks.shape[1] - 1)
            ranks[row, after] = self.pair_ranks(parts[row, after], parts[row, after + 1])

    def encode_long_word(self, word: bytes) -> bytes:
        """The same merges in the same order for a long word, with the ranks in a heap."""
        size = len(word)
        after, before = list(range(1, size + 2)), list(range(-1, size))
        heap: list[tuple[int, int, int, int]] = []

        def offer(start: int) -> None:
            middle = after[start]
            if start >= 0 and middle < size:
                rank = self.ranks.get(word[start : after[middle]])
                if rank is not None:
                    heapq.heappush(heap, (rank, start, middle, after[middle]))

        for start in range(size - 1):
            offer(start)
        gone = set()
        while heap:
            _, start, middle, end = heapq.heappop(heap)
            if start in gone or middle in gone or after[start] != middle or after[middle] != end:
                continue
            gone.add(middle)
            after[start], before[end] = end, start
            offer(start)
            if before[start] >= 0:
                offer(before[start])
        ids, start = [], 0
        while start < size:
            ids.append(self.ids[word[start : after[start]]])
            start = after[start]
        return np.array(ids, np.int32).tobytes()

    def decode(self, ids: np.ndarray) -> str:
        """The text of token ids; bytes that are no valid UTF-8 become replacement characters."""
        return b"".join(map(self.tokens.__getitem__, ids.tolist())).decode("utf-8", "replace")


class UnsplitSpace(Exception):
    """A space that does not begin a word, so the text can't be cut at every space."""


class Encoder(dict):
    """Encodes texts, remembering the ids of what stood between two spaces.

    Words end before a space that another character follows, so texts are cut there first. Ids are
    remembered as the bytes of 32-bit integers, which are quick to join. A word that begins with a
    space is remembered once, by what follows the space; all others are in ``known``.
    """

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        self.vocabulary = vocabulary
        self.split = regex.compile(WORDS).findall
        self.cuts = regex.compile(r" (?=[^\s\x1c-\x1f])").split
        self.known: dict[str, bytes] = {}
        contents = sorted(vocabulary.special, key=len, reverse=True)
        self.special = regex.compile("(" + "|".join(map(regex.escape, contents)) + ")") if contents else None

    def words(self, text: str) -> list[str]:
        """The words of a stretch of text; letters alone, with a comma or full stop at most, need no pattern."""
        if text[1:].isalpha() and text[0] == " ":
            return [text]
        if text[-1:] in (",", ".") and text[1:-1].isalpha() and text[0] == " ":
            return [text[:-1], text[-1]]
        return self.split(text)

    def place(self, word: str) -> tuple[dict[str, bytes], str]:
        """The table that remembers a word, and the word's key in it."""
        return (self, word[1:]) if word[0] == " " and word[1:2] and not word[1].isspace() else (self.known, word)

    def joined(self, words: list[str]) -> bytes:
        """Ids of words that are all remembered."""
        return b"".join(table[key] for table, key in map(self.place, words))

    def remembers(self, word: str) -> bool:
        table, key = self.place(word)
        return key in table

    def remember(self, words: list[str]) -> None:
        """Encode words side by side."""
        spelled = {word.encode(): word for word in words}
        for word, ids in self.vocabulary.encode_words([*spelled]).items():
            table, key = self.place(spelled[word])
            table[key] = ids

    def learn(self, texts: list[str]) -> None:
        """Encode the new words of some texts side by side."""
        if len(self) + len(self.known) > REMEMBERED:
            self.clear()
            self.known.clear()
        firsts, rest = set(), set()
        for text in texts:
            first, *others = text.split(" ")
            firsts.add(first)
            rest.update(others)
        new = {after: self.words(" " + after) for after in rest - self.keys() if after and not after[0].isspace()}
        words = {word for own in [*new.values(), *map(self.words, firsts)] for word in own}
        self.remember([word for word in words if not self.remembers(word)])
        self |= {after: self.joined(own) for after, own in new.items() if len(own) > 1}

    def packed(self, text: str) -> bytes:
        """Ids of a stretch of text that begins and ends at word boundaries."""
        words = self.words(text)
        if new := [word for word in words if not self.remembers(word)]:
            self.remember(new)
        return self.joined(words)

    def __missing__(self, after_space: str) -> bytes:
        if not after_space or after_space[0].isspace():
            raise UnsplitSpace
        ids = self[after_space] = self.packed(" " + after_space)
        return ids

    def encode_plain(self, text: str) -> bytes:
        """Ids of a text without special tokens."""
        first, *rest = text.split(" ")
        try:
            return self.packed(first) + b"".join(map(self.__getitem__, rest))
        except UnsplitSpace:
            first, *rest = self.cuts(text)
            return self.packed(first) + b"".join(map(self.__getitem__, rest))

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a whole text; the content of a special token becomes its id."""
        if self.special is None or not self.special.search(text):
            return np.frombuffer(self.encode_plain(text), np.int32)
        ids = [
            np.int32(self.vocabulary.special[part]).tobytes() if i % 2 else self.encode_plain(part)
            for i, part in enumerate(self.special.split(text))
        ]
        return np.frombuffer(b"".join(ids), np.int32)

    def encode_all(self, texts: Iterable[str]) -> Iterator[np.ndarray]:
        """Token ids of each text."""
        waiting, size = [], 0
        for text in texts:
            waiting.append(text)
            size += len(text)
            if size > STRETCH:
                self.learn(waiting)
                yield from map(self.encode, waiting)
                waiting, size = [], 0
        self.learn(waiting)
        yield from map(self.encode, waiting)


_encoders: dict[str, Encoder] = {}


def encoder_of(definition: str) -> Encoder:
    """The worker's encoder of a tokenizer definition, built once per worker."""
    if definition not in _encoders:
        _encoders.clear()
        _encoders[definition] = Encoder(Vocabulary(definition))
    return _encoders[definition]


def encoded(text: Column, definition: str) -> Column:
    """Token ids of a text and the text decoded from them, as a struct.

    ``definition`` is the content of the tokenizer's JSON file. Null counts as the empty text,
    which has no tokens.
    """

    @F.arrow_udf(TOKENS)
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = encoder_of(definition)
        for part in (batch.slice(start, ROWS) for batch in batches for start in range(0, len(batch), ROWS)):
            lengths, ids, texts = [0], [], []
            for own in encoder.encode_all(value.as_py() or "" for value in part):
                ids.append(own)
                lengths.append(len(own))
                texts.append(encoder.vocabulary.decode(own))
            flat = pa.array(np.concatenate(ids) if ids else np.array([], np.int32))
            offsets = pa.array(np.cumsum(lengths), pa.int32())
            yield pa.StructArray.from_arrays(
                [pa.ListArray.from_arrays(offsets, flat), pa.array(texts, pa.string())], ["token_ids", "decoded"]
            )

    return encode(text)


def encode_documents(docs: DataFrame, definition: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every whole text and decode it again.

    ``definition`` is the content of a byte-level BPE tokenizer's JSON file.
    Nothing is shuffled. An empty table gives an empty result; other columns are ignored.

    Returns ``doc_id``, ``token_ids`` and ``decoded``.
    """
    return docs.select(
        F.col(id_col).alias("doc_id"), encoded(F.col(text_col), definition).alias("tokens")
    ).select("doc_id", "tokens.token_ids", "tokens.decoded")
