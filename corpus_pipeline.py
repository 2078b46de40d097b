"""From raw documents to training tokens.

Toxic documents go, then exact copies, near duplicates and documents that hold benchmark items.
What remains is encoded. Each stage takes the session, the documents that the stage before
it kept, and the folder of tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadshape.llm import toxicity
from loadshape.llm.byte_pairs import encoded
from loadshape.llm.decontamination import drop_leaks
from loadshape.llm.exact_copies import drop_exact_copies
from loadshape.llm.near_copies import drop_near_copies
from loadshape.llm.queries import table, tokenizer_definition, toxicity_labels
from loadshape.llm.storage import stored

#: Near duplicates share so many of 100 different shingles, or more.
SIMILARITY = 80


def without_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose toxicity stays below the threshold."""
    model = toxicity.fit_toxicity(docs, toxicity_labels(spark, folder))
    return docs.where(toxicity.toxicity(F.col("text"), model) < toxicity.THRESHOLD)


def without_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of equal texts."""
    return drop_exact_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_copies(docs, similarity=SIMILARITY)


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return drop_leaks(docs, table(spark, folder, "benchmark"))


def as_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document, and whether decoding them gave its text again."""
    tokens = docs.select("doc_id", "text", encoded(F.col("text"), tokenizer_definition()).alias("tokens"))
    restored = F.col("tokens.decoded") == F.coalesce("text", F.lit(""))
    return tokens.select("doc_id", "tokens.token_ids", restored.alias("restored"))


STAGES = [
    ("toxicity", without_toxic),
    ("exact copies", without_exact_copies),
    ("near copies", without_near_copies),
    ("benchmark items", without_benchmark),
    ("tokens", as_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Take the folder's documents through all stages; each stage's result is written and read again."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
