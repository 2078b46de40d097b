"""The corpus operators applied to the tables of a folder; each takes (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadshape.llm import personal_data, secret_scan
from loadshape.llm.byte_pairs import encode_documents
from loadshape.llm.conversations import format_conversations
from loadshape.llm.decontamination import find_leaks
from loadshape.llm.exact_copies import exact_copies
from loadshape.llm.filter_audit import audit_filters, mark_later_copies, text_rules
from loadshape.llm.hidden_markov import score_documents
from loadshape.llm.near_copies import near_copies
from loadshape.llm.personal_data import find_personal_data
from loadshape.llm.quality import fit_quality, score_quality
from loadshape.llm.secret_scan import find_secrets
from loadshape.llm.sharding import assign_shards
from loadshape.llm.spans import count_of, listed, of_kinds
from loadshape.llm.storage import stored
from loadshape.llm.toxicity import fit_toxicity, score_toxicity


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table of the folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def remainder(doc_id: Column, parts: int) -> Column:
    """The part of the corpus that a document belongs to: the CRC-32 of its id's text, modulo ``parts``."""
    return F.crc32(doc_id.cast("string")) % parts


def toxicity_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Labels to learn toxicity from; a quarter of the ids is held out."""
    return table(spark, folder, "labels").where(remainder(F.col("doc_id"), 4) != 2)


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, and whether its label was held out from learning."""
    docs = table(spark, folder, "documents")
    scored = score_toxicity(docs, fit_toxicity(docs, toxicity_labels(spark, folder)))
    return scored.select("doc_id", (remainder(F.col("doc_id"), 4) == 2).alias("held_out"), "score", "predicted")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document: counts by kind, a digest of the identifiers, and all spans."""
    found = find_personal_data(table(spark, folder, "documents"))
    spans, kinds = F.col("spans"), personal_data.KINDS
    base = listed(of_kinds(spans, kinds[:4]), kinds, by_start=False)
    return found.select(
        "doc_id",
        *(count_of(spans, kind).alias(f"n_{kind}") for kind in kinds[:4]),
        F.sha2(base, 256).alias("base_sha256"),
        listed(spans, kinds, by_start=False).alias("spans"),
    )


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts by kind, a digest of the common kinds, and all spans."""
    found = find_secrets(table(spark, folder, "documents"))
    spans, kinds = F.col("spans"), secret_scan.KINDS
    base = listed(of_kinds(spans, kinds[:3]), kinds, by_start=True)
    return found.select(
        "doc_id",
        *(count_of(spans, kind).alias(f"n_{kind}") for kind in kinds[:3]),
        F.sha2(base, 256).alias("base_sha256"),
        listed(spans, kinds, by_start=True).alias("spans"),
    )


def chat_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every maximal conversation, rendered for training."""
    return format_conversations(table(spark, folder, "conversations"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 40 shards of nearly equal bytes; equal texts share a shard."""
    return assign_shards(table(spark, folder, "documents"), 40).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def copied_documents(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, which of its exact copies stays."""
    return exact_copies(table(spark, folder, "documents"))


def leaked_items(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in documents, with a few edits at most."""
    return find_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def tokenizer_definition() -> str:
    """The byte-level tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def token_round_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    tokens = encode_documents(table(spark, folder, "documents"), tokenizer_definition())
    return tokens.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_copied_documents(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, its group of near duplicates and whether it stays."""
    return near_copies(table(spark, folder, "documents"), similarity=85)


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every document; a seventh of the ids is held out from learning."""
    held_out = remainder(F.col("doc_id"), 7) == 2
    scored = score_documents(table(spark, folder, "documents"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), *scored.columns[1:])


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five filters remove from each language in every order of them.

    A: few words, B: repeated words, C: capitals, D: symbols, E: a copy of a document with a smaller id.
    """
    docs = table(spark, folder, "documents")
    rules = text_rules(F.col("text"))
    letters = dict(zip("ABCD", (rules["short"], rules["repetitive"], rules["capitals"], rules["symbols"])))
    digest = F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("digest")
    judged = docs.select("doc_id", F.col("lang").alias("part"), digest, *(rule.alias(c) for c, rule in letters.items()))
    marks = table(spark, folder, "labels").groupBy("doc_id").agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic")
    )
    judged = mark_later_copies(stored(judged, "text-rules"), "digest", "E").join(marks, "doc_id", "left")
    audit = audit_filters(judged, "ABCDE", ["good", "toxic"])
    return audit.select("part", F.array_join("filters", "").alias("filter_order"), *audit.columns[2:])


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, and whether its label was held out from learning."""
    docs = table(spark, folder, "documents")
    held_out = remainder(F.col("doc_id"), 3) == 1
    scored = score_quality(docs, fit_quality(docs, table(spark, folder, "labels").where(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")
