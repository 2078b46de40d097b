"""Secrets in texts: keywords by Aho-Corasick, patterns only where one was hit, checksums last."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadshape.llm.spans import SPANS

#: Kinds of secret, in their order of rank.
KINDS = ("assign", "access", "hex", "checked", "private_key")

ASSIGN = re.compile(
    r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
#: Tokens of code hosts and package registries: 30 random characters and their CRC-32 in six digits.
CHECKED = re.compile(r"(?:gh[pousr]|npm)_([0-9A-Za-z]{30})([0-9A-Za-z]{6})(?![0-9A-Za-z])")
#: Private keys between their marks. Line breaks may be written as \\n, and encrypted keys have header lines. A key
#: whose end is cut off must go on with long runs of its characters.
BREAK = r"(?:\s|\\[nr])"
PRIVATE_KEY = re.compile(
    rf"-----BEGIN (?:[A-Z0-9]+ ){{0,3}}PRIVATE KEY(?: BLOCK)?-----(?:{BREAK}*+[A-Z][A-Za-z-]*+:\x20[^\r\n\\]*+)*+"
    rf"(?:(?:[A-Za-z0-9+/=]|{BREAK})++-----END (?:[A-Z0-9]+ ){{0,3}}PRIVATE KEY(?: BLOCK)?-----|{BREAK}*+(?:[A-Za-z0-9+/=]{{16,}}+{BREAK}*+)++(?:[A-Za-z0-9+/=]++\Z)?)"
)
#: Runs of lower-case hexadecimal digits have no keyword; one scan finds them.
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{16,}")

DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"


def checksum_holds(body: str, checksum: str) -> bool:
    """Whether six base-62 digits are the CRC-32 of the characters before them."""
    value = 0
    for digit in checksum:
        value = value * 62 + DIGITS.index(digit)
    return value == zlib.crc32(body.encode())


#: The pattern that each keyword anchors, with the test that a match must pass.
ANCHORED = {
    "assign": (ASSIGN, lambda m: len(m[1]) >= 12),
    "access": (ACCESS, lambda m: len(m[0]) >= 18),
    "checked": (CHECKED, lambda m: checksum_holds(m[1], m[2])),
    "private_key": (PRIVATE_KEY, lambda m: True),
}
KEYWORDS = {
    "assign": ("password", "passwd", "secret", "token", "apikey", "api_key"),
    "access": ("akia",),
    "checked": ("ghp_", "gho_", "ghu_", "ghs_", "ghr_", "npm_"),
    "private_key": ("-----begin ",),
}


def keyword_automaton() -> ahocorasick.Automaton:
    """Finds every keyword with its length and the kind it anchors."""
    automaton = ahocorasick.Automaton()
    for kind, words in KEYWORDS.items():
        for word in words:
            automaton.add_word(word, (len(word), kind))
    automaton.make_automaton()
    return automaton


def lower_in_place(text: str) -> str:
    """Lower-case text in which every character keeps its position."""
    lower = text.lower()
    return lower if len(lower) == len(text) else "".join(c.lower() if c.isascii() else c for c in text)


def secrets_in(text: str, automaton: ahocorasick.Automaton) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every secret, leftmost first and without overlaps within a kind.

    A match that fails its test is dropped, and the search goes on after it.
    """
    found = []
    done = dict.fromkeys(ANCHORED, 0)
    for last, (length, kind) in automaton.iter(lower_in_place(text)):
        start = last + 1 - length
        if start < done[kind]:
            continue
        pattern, passes = ANCHORED[kind]
        if match := pattern.match(text, start):
            done[kind] = match.end()
            if passes(match):
                found.append((kind, start, match.end()))
    found += [("hex", *match.span()) for match in HEX.finditer(text)]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def secret_spans(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Spans of all secrets of each text; null counts as the empty text."""
    automaton = keyword_automaton()
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
    for batch in batches:
        spans = (secrets_in(text.as_py() or "", automaton) for text in batch)
        yield pa.array([[{"kind": k, "start": a, "end": b} for k, a, b in own] for own in spans], kind)


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find credentials in every whole text.

    Kinds: ``assign`` (a value of 12 or more characters assigned to a name like password),
    ``access`` (cloud access keys), ``hex`` (16 or more hexadecimal digits), ``checked`` (tokens whose
    embedded checksum holds) and ``private_key``. Nothing is shuffled. Null and empty texts have
    no spans. An empty table gives an empty result; other columns are ignored.

    Returns ``doc_id`` and ``spans`` in order of start.
    """
    return docs.select(F.col(id_col).alias("doc_id"), F.arrow_udf(secret_spans, SPANS)(F.col(text_col)).alias("spans"))

