"""Document quality by supervised subword embeddings.

Every word and every run of its characters has a vector, found by a hash. A word is the mean of its
vectors, a document the mean of its words, and a softmax over two outputs tells the probability of good
quality. Vectors and outputs are learned together from labelled documents by stochastic gradient descent.

Runs of characters let the model judge words it has never seen. Once it is learned, a word's share
in the score is one number, so tasks work it out once for each different word.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from operator import eq

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Vectors that words and runs of characters share by a hash of 16 bits, and their length.
BUCKETS, SIZE = 2**16, 16
MULTIPLIER = np.uint32(0x9E3779B1)
#: Lengths in bytes of the runs taken from a word, its borders included.
RUNS = (2, 3, 4)
#: Labelled documents that the model learns from; more of them are sampled.
SAMPLE = 8_000
#: Passes over the sample, and the step of the first update; steps shrink towards zero.
PASSES, STEP = 4, 0.5
#: Words that a worker remembers before it starts afresh.
REMEMBERED = 250_000

#: Stands at the end of each text, so that the empty text has a word too.
END = b"\n"
#: Stands for a word that was used just before, within so many words; white space keeps both signs apart from words.
AGAIN, NEAR = b" ", 3


def words_of(text: str | None) -> list[bytes]:
    """The words of a text, which end at ASCII white space, and its end.

    For each word that stands among the ``NEAR`` words before it, a sign of repetition is added.
    """
    words = (text or "").encode().split()
    again = sum(sum(map(eq, words, words[back:])) for back in range(1, NEAR + 1))
    return [*words, *[AGAIN] * again, END]


def buckets_of(words: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Where the vectors of all words and of their runs of characters are, and the place of each one's word."""
    marked = [b"<%b>" % word for word in words]
    text = np.frombuffer(b"".join(marked), np.uint8).astype(np.uint32)
    word_at = np.repeat(np.arange(len(words)), [*map(len, marked)])
    hashes, owners = [np.fromiter(map(xxhash.xxh32_intdigest, words), np.uint32, len(words))], [np.arange(len(words))]
    for n in RUNS:
        first, last = word_at[: len(text) - n + 1], word_at[n - 1 :]
        run = np.full(len(first), n, np.uint32)
        for k in range(n):
            run = run * MULTIPLIER + text[k : k + len(first)]
        inside = first == last
        hashes.append((run[inside] ^ run[inside] >> np.uint32(15)) * MULTIPLIER)
        owners.append(first[inside])
    return np.concatenate(hashes) >> np.uint32(16), np.concatenate(owners)


def features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The different buckets of a text and the weight of each in its mean."""
    words = Counter(words_of(text))
    buckets, owners = buckets_of([*words])
    shares = np.fromiter(words.values(), float, len(words)) / words.total() / np.bincount(owners)
    weights = np.bincount(buckets, shares[owners])
    used = weights.nonzero()[0]
    return used.astype(np.int32), weights[used].astype(np.float32)


def packed_features(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    kind = pa.struct([("buckets", pa.binary()), ("weights", pa.binary())])
    for batch in batches:
        rows = (features(text.as_py()) for text in batch)
        yield pa.array([{"buckets": b.tobytes(), "weights": w.tobytes()} for b, w in rows], kind)


def train(documents: list[tuple[np.ndarray, np.ndarray, int]], passes: int = PASSES) -> np.ndarray:
    """Learn from (buckets, weights, label); returns each bucket's share in the log odds of label 1."""
    rng = np.random.default_rng(7)
    vectors = rng.uniform(-1 / SIZE, 1 / SIZE, (BUCKETS, SIZE)).astype(np.float32)
    outputs = np.zeros((2, SIZE), np.float32)
    done, updates = 0, passes * len(documents)
    for _ in range(passes):
        for i in rng.permutation(len(documents)):
            buckets, weights, label = documents[i]
            step = STEP * (1 - done / updates)
            done += 1
            mean = weights @ vectors[buckets]
            scores = outputs @ mean
            scores = np.exp(scores - scores.max())
            error = -scores / scores.sum()
            error[label] += 1
            change = error @ outputs
            outputs += step * error[:, None] * mean
            vectors[buckets] += step * weights[:, None] * change
    return vectors @ (outputs[1] - outputs[0])


def fit_quality(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality"
) -> np.ndarray:
    """Learn what sets documents of label 1 apart from those of label 0.

    About ``SAMPLE`` labelled documents are taken, chosen by a hash of their ids; all of them if there are
    fewer. Labels other than 0 and 1 and labels of unknown documents don't count. Without labels
    every score will be one half.
    """
    known = labels.where(F.col(label_col).isin(0, 1)).select(F.col(id_col), F.col(label_col).cast("int").alias("_label"))
    share = min(1.0, SAMPLE / max(known.count(), 1))
    chosen = known.where((F.xxhash64(id_col) % 1_000_000 + 1_000_000) % 1_000_000 < int(share * 1_000_000))
    packed = F.arrow_udf(packed_features, "struct<buckets: binary, weights: binary>")
    rows = (
        docs.select(id_col, F.col(text_col).alias("_text"))
        .join(F.broadcast(chosen), id_col)
        .select(id_col, "_label", packed("_text").alias("features"))
        .toArrow()
        .sort_by([(id_col, "ascending"), ("_label", "ascending")])
    )
    documents = [
        (np.frombuffer(f["buckets"], np.int32), np.frombuffer(f["weights"], np.float32), label)
        for f, label in zip(rows["features"].to_pylist(), rows["_label"].to_pylist())
    ]
    return train(documents)


class WordScores:
    """Each word's share in the log odds, worked out once."""

    def __init__(self, model: np.ndarray):
        self.model, self.known = model, {}

    def mean(self, words: list[bytes]) -> float:
        """The log odds of a text with these words."""
        if len(self.known) > REMEMBERED:
            self.known.clear()
        if new := [*set(words).difference(self.known)]:
            buckets, owners = buckets_of(new)
            self.known.update(zip(new, (np.bincount(owners, self.model[buckets]) / np.bincount(owners)).tolist()))
        return sum(map(self.known.__getitem__, words)) / len(words)


def quality(text: Column, model: np.ndarray) -> Column:
    """Probability that a text is of good quality; null counts as the empty text."""

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scores = WordScores(model)
        for batch in batches:
            odds = np.fromiter((scores.mean(words_of(text.as_py())) for text in batch), float, len(batch))
            yield pa.array(1 / (1 + np.exp(-odds)))

    return score(text)


def score_quality(docs: DataFrame, model: np.ndarray, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every whole text with a model of ``fit_quality``.

    Null and empty texts are scored by their length alone. Repeated rows get equal scores. An empty table
    gives an empty result; other columns are ignored. Returns ``doc_id``, ``score`` (0 to 1) and ``predicted``.
    """
    scored = docs.select(F.col(id_col).alias("doc_id"), quality(F.col(text_col), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
