"""Personal data in texts, and the words that give away whose data it is.

Patterns find the identifiers: e-mail and network addresses, card and phone numbers. Whether a
word near one discloses it is a question of information: over the whole corpus, pointwise mutual
information tells how much of an identifier's own information the word conveys. Words
above a threshold are treated as personal data too, wherever they stand in a text with the identifier.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator

import pyarrow as pa
import regex
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadshape.llm.spans import SPANS, masked
from loadshape.llm.storage import stored

#: Kinds of personal data, in their order of rank.
KINDS = ("email", "ip", "card", "phone", "term")

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
ADDRESS = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

#: Words that can disclose an identifier stand within so many characters of it.
NEAR = 80
WORD = regex.compile(r"\p{L}{3,}")

FOUND = (
    "struct<spans: array<struct<kind: string, start: int, end: int>>, identifiers: array<string>,"
    " near: array<struct<identifier: string, word: string, context: bigint>>>"
)


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Spans of e-mail addresses, looked for around each at sign."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in LOCAL_PART:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            end = domain.end()
            yield start, end
        at = text.find("@", max(at + 1, end))


def luhn_holds(digits: str) -> bool:
    """Whether the last digit checks the others, as on payment cards."""
    total = sum(map(int, digits[::-2]))
    return (total + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def identifiers_in(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every identifier, leftmost first and without overlaps within a kind.

    A match that fails its test is dropped, and the search goes on after it.
    """
    found = [("email", *span) for span in emails(text)]
    for m in ADDRESS.finditer(text):
        if all(len(part := p.lstrip("0")) <= 3 and int(part or 0) <= 255 for p in m.groups()):
            found.append(("ip", *m.span()))
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 13 <= len(digits) <= 19 and luhn_holds(digits):
            found.append(("card", *m.span()))
    for m in PHONE.finditer(text):
        if 9 <= sum(map(str.isdigit, m[0])) <= 15:
            found.append(("phone", *m.span()))
    return found


def words_outside(text: str, spans: list[tuple[str, int, int]]) -> list[tuple[int, int, str]]:
    """(start, end, lower-case word) of every word that is no part of an identifier, by one sweep over both."""
    taken = sorted(span[1:] for span in spans)
    words = []
    first, reach = 0, 0
    for m in WORD.finditer(text):
        while first < len(taken) and taken[first][0] < m.end():
            reach = max(reach, taken[first][1])
            first += 1
        if reach <= m.start():
            words.append((*m.span(), m[0].lower()))
    return words


def words_near(text: str, spans: list[tuple[str, int, int]]) -> list[dict]:
    """The whole words around each identifier that are no part of one, with a hash of the text around it."""
    out = []
    words = words_outside(text, spans) if spans else []
    for _, start, end in spans:
        low, high = max(0, start - NEAR), min(len(text), end + NEAR)
        context = xxhash.xxh3_64_intdigest(f"{text[low:start]}\n{text[end:high]}".encode()) - 2**63
        for at in range(bisect_left(words, (low + (low > 0),)), len(words)):
            first, last, word = words[at]
            if last > high or last == high < len(text):
                break
            out.append({"identifier": text[start:end], "word": word, "context": context})
    return out


def term_spans(texts: pa.Array, terms: pa.Array) -> pa.Array:
    """Every place of the given words in each text, identifiers left out."""
    rows = []
    for text, own in zip(texts.to_pylist(), map(set, terms.to_pylist())):
        words = words_outside(text or "", identifiers_in(text or ""))
        rows.append([{"kind": "term", "start": start, "end": end} for start, end, word in words if word in own])
    return pa.array(rows, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])))


def identifiers(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Identifiers of each text and the words near them; null counts as the empty text."""
    span = [("start", pa.int32()), ("end", pa.int32())]
    near = [("identifier", pa.string()), ("word", pa.string()), ("context", pa.int64())]
    kind = pa.struct(
        [
            ("spans", pa.list_(pa.struct([("kind", pa.string()), *span]))),
            ("identifiers", pa.list_(pa.string())),
            ("near", pa.list_(pa.struct(near))),
        ]
    )
    for batch in batches:
        rows = []
        for value in batch:
            text = value.as_py() or ""
            spans = identifiers_in(text)
            rows.append(
                {
                    "spans": [{"kind": k, "start": a, "end": b} for k, a, b in spans],
                    "identifiers": sorted({text[a:b] for _, a, b in spans}),
                    "near": words_near(text, spans),
                }
            )
        yield pa.array(rows, kind)


def document_frequencies(docs: DataFrame, text_col: str) -> DataFrame:
    """In how many documents each word occurs, over all documents."""
    words = F.array_distinct(F.split(F.lower(F.col(text_col)), r"[^\p{L}]+"))
    return docs.select(F.explode(words).alias("word")).groupBy("word").agg(F.count("*").alias("n_word"))


def personal_spans(docs: DataFrame, id_col: str, text_col: str, disclosure: float, contexts: int) -> DataFrame:
    """The spans of every document: ``doc_id``, ``text_key`` and ``spans``.

    Documents are told apart by id and a hash of their text, in case an id is repeated.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(text_col).alias("text_key"), F.col(text_col).alias("text"))
    found = stored(
        texts.select("doc_id", "text_key", F.arrow_udf(identifiers, FOUND)("text").alias("found")).select("doc_id", "text_key", "found.*"),
        "identifiers",
    )
    near = found.select("doc_id", F.explode("near").alias("near")).select("doc_id", "near.*")
    n_docs = found.count()
    pairs = (
        near.groupBy("identifier", "word", "context", "doc_id")
        .agg(F.lit(1))
        .groupBy("identifier", "word")
        .agg(F.countDistinct("doc_id").alias("n_both"), F.countDistinct("context").alias("n_contexts"))
        .where(F.col("n_contexts") >= contexts)
    )
    frequency = near.groupBy("identifier").agg(F.countDistinct("doc_id").alias("n_identifier"))
    content = F.log2(n_docs / F.col("n_identifier"))
    information = F.log2(F.col("n_both") * float(n_docs) / (F.col("n_identifier") * F.col("n_word")))
    disclosing = stored(
        pairs.join(frequency, "identifier")
        .join(document_frequencies(docs, text_col), "word")
        .where((content > 0) & (information >= disclosure * content))
        .select("identifier", "word"),
        "disclosing",
    )
    disclosed = stored(
        found.select("doc_id", "text_key", F.explode("identifiers").alias("identifier"))
        .join(disclosing, "identifier")
        .groupBy("doc_id", "text_key")
        .agg(F.collect_set("word").alias("words")),
        "disclosed",
    )
    terms = (
        texts.join(disclosed, ["doc_id", "text_key"])
        .select("doc_id", "text_key", F.arrow_udf(term_spans, SPANS)("text", "words").alias("terms"))
        .dropDuplicates(["doc_id", "text_key"])
    )
    both = F.concat("spans", F.coalesce("terms", F.array().cast(SPANS)))
    return found.join(terms, ["doc_id", "text_key"], "left").select("doc_id", "text_key", both.alias("spans"))


def find_personal_data(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    disclosure: float = 0.8,
    contexts: int = 2,
) -> DataFrame:
    """Find identifiers, and the words that disclose them, in every whole text.

    A word discloses an identifier if it stands near it in at least ``contexts`` different
    contexts, and if their pointwise mutual information reaches the share ``disclosure`` of the
    identifier's information content. Probabilities are document frequencies over the whole
    corpus. Copies repeat a context, so copying a text makes none of its words disclosing.
    A disclosing word is marked at every place in the texts that hold its identifier, however far away.

    Null and empty texts have no spans. Documents without an id get their identifiers only. Rows that repeat an
    id have their own spans. An empty table gives an empty result; other columns are ignored.

    Returns ``doc_id`` and ``spans``; kind ``term`` marks disclosing words.
    """
    return personal_spans(docs, id_col, text_col, disclosure, contexts).drop("text_key")


def sanitise_documents(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    disclosure: float = 0.8,
    contexts: int = 2,
) -> DataFrame:
    """The documents with every identifier and disclosing word replaced by its kind, such as ``[email]``.

    What counts is told by :func:`find_personal_data`. All rows and columns stay; null texts stay null.
    """
    spans = personal_spans(docs, id_col, text_col, disclosure, contexts).dropDuplicates(["doc_id", "text_key"])
    spans = spans.select(F.col("doc_id").alias("_doc_id"), F.col("text_key").alias("_text_key"), F.col("spans").alias("_spans"))
    same = F.col(id_col).eqNullSafe(F.col("_doc_id")) & (F.xxhash64(text_col) == F.col("_text_key"))
    joined = docs.join(spans, same, "left")
    return joined.withColumn(text_col, masked(F.col(text_col), F.col("_spans"))).select(*docs.columns)
