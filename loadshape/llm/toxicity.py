"""Toxicity of texts: a learned lexicon, found in spite of misspellings and judged in context.

The lexicon holds the words that occur in many different contexts of texts labelled toxic and
hardly elsewhere. A hit counts with the other hits in a window around it, and for less
inside quotation marks. A logistic model turns the strongest window and the whole text's hits
into a probability.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadshape.llm.misspellings import Misspellings
from loadshape.llm.storage import stored

#: Labelled documents of each class that the model is fitted on, at most.
ROWS_PER_CLASS = 10_000
#: Terms of the lexicon, at most: the most telling ones.
TERMS = 20_000
#: A term follows at least so many different words in toxic texts ...
CONTEXTS = 4
#: ... and is so many times as frequent there as in others, even two standard deviations lower.
RATIO = 8.0
#: Words to either side of a hit that count as its context.
WINDOW = 8
#: What remains of a hit's weight inside quotation marks.
QUOTED = 0.4
#: Score from which a text counts as toxic.
THRESHOLD = 0.3

EDGES = r"^[^\p{L}\p{N}]+|[^\p{L}\p{N}]+$"
OPENING, CLOSING = '"“„«', '"”“»'


@dataclass
class ToxicityModel:
    """Weights of terms, ordinary words that merely resemble a term, and the logistic coefficients."""

    weights: dict[str, float] = field(default_factory=dict)
    ordinary: frozenset[str] = frozenset()
    coefficients: tuple[float, ...] = (0.0, 0.0, 0.0, 0.0)


class Reader(dict):
    """Weighs the words of texts: 0 for most, negative for misspelled terms."""

    def __init__(self, model: ToxicityModel):
        super().__init__()
        self.model = model
        self.finder = Misspellings(model.weights)
        self.edges = regex.compile(EDGES)

    def __missing__(self, token: str) -> float:
        word = self.edges.sub("", token)
        weight = self.model.weights.get(word, 0.0)
        if not weight and word and word not in self.model.ordinary and (near := self.finder.find(word)):
            weight = -self.model.weights[near[0]]
        self[token] = weight
        return weight

    def features(self, text: str) -> tuple[float, float, float]:
        """Strength of the strongest window, of all hits, and of the misspelled ones."""
        if len(self) > 400_000:
            self.clear()
        tokens = text.lower().split()
        hits = [(i, weight) for i, weight in enumerate(map(self.__getitem__, tokens)) if weight]
        if not hits:
            return 0.0, 0.0, 0.0
        weighed = [(i, abs(w) * (QUOTED if quoted(tokens, i) else 1.0)) for i, w in hits]
        strongest, total, first = 0.0, 0.0, 0
        for i, weight in weighed:
            total += weight
            while weighed[first][0] < i - WINDOW:
                total -= weighed[first][1]
                first += 1
            strongest = max(strongest, total)
        misspelled = sum(v for (_, w), (_, v) in zip(hits, weighed) if w < 0)
        return math.log1p(strongest), math.log1p(sum(v for _, v in weighed)), math.log1p(misspelled)


def closes(token: str) -> bool:
    """Whether a quotation ends with a token, punctuation after the mark aside."""
    return token.rstrip(".,;:!?").endswith(tuple(CLOSING))


def quoted(tokens: list[str], at: int) -> bool:
    """Whether quotation marks open before a token and close after it, both within the window."""
    before = tokens[max(0, at - WINDOW) : at + 1]
    opens = next((i for i, t in enumerate(reversed(before)) if t[0] in OPENING), None)
    if opens is None or any(map(closes, before[len(before) - 1 - opens : -1])):
        return False
    return any(map(closes, tokens[at : at + WINDOW + 1]))


def learn_terms(sample: DataFrame) -> dict[str, float]:
    """The lexicon of a labelled sample, with each term's log frequency ratio as its weight."""
    tokens = F.split(F.trim(F.regexp_replace(F.lower("text"), r"\s+", " ")), " ")
    words = F.transform(tokens, lambda t: F.regexp_replace(t, EDGES, ""))
    rows = stored(
        sample.select("toxic", words.alias("words"))
        .select("toxic", F.posexplode("words").alias("at", "term"), "words")
        .select("toxic", "term", F.coalesce(F.get("words", F.col("at") - 1), F.lit("")).alias("before"))
        .where("term != ''")
        .groupBy("term", "toxic", "before")
        .count(),
        "terms",
    )
    sizes = {row.toxic: row.n for row in rows.groupBy("toxic").agg(F.sum("count").alias("n")).collect()}
    if not sizes.get(1):
        return {}
    toxic = F.col("toxic") == 1
    surely = F.greatest(F.col("n_toxic") - 2 * F.sqrt("n_toxic"), F.lit(0.0))
    rate = (surely / sizes[1]) / ((F.col("n_clean") + 0.5) / (sizes.get(0, 0) + 1))
    terms = (
        rows.groupBy("term")
        .agg(
            F.count(F.when(toxic, 1)).alias("contexts"),
            F.sum(F.when(toxic, F.col("count")).otherwise(0)).alias("n_toxic"),
            F.sum(F.when(toxic, 0).otherwise(F.col("count"))).alias("n_clean"),
        )
        .where(F.col("contexts") >= CONTEXTS)
        .select("term", rate.alias("rate"))
        .where(F.col("rate") >= RATIO)
        .orderBy(F.desc("rate"), "term")
        .limit(TERMS)
    )
    return {row.term: min(math.log(row.rate), 6.0) for row in terms.collect()}


def fit_logistic(features: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Coefficients (intercept first) of a ridge-penalised logistic regression, by Newton's method."""
    x = np.column_stack([np.ones(len(features)), features])
    penalty = np.diag([1e-6, *[1e-1] * features.shape[1]])
    beta = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        gradient = x.T @ (weights * (p - labels)) + penalty @ beta
        hessian = (x * (weights * p * (1 - p))[:, None]).T @ x + penalty + 1e-9 * np.eye(x.shape[1])
        step = np.linalg.solve(hessian, gradient)
        beta -= step * min(1.0, 4.0 / max(np.abs(step).max(), 1e-12))
        if np.abs(step).max() < 1e-8:
            break
    return beta


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> ToxicityModel:
    """Learn the lexicon and the logistic model from labelled documents.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1; other values are ignored). At most
    ``ROWS_PER_CLASS`` documents of each class are used, chosen by a hash of their id; their
    weights restore the classes' shares. Equal texts count once. Without toxic examples the
    model gives every text the same low score.
    """
    labels = labels.select("doc_id", "toxic").where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull())
    counts = {row.toxic: row["count"] for row in labels.groupBy("toxic").count().collect()}
    by_class = [
        labels.where(F.col("toxic") == c).orderBy(F.xxhash64("doc_id"), "doc_id").limit(ROWS_PER_CLASS) for c in (0, 1)
    ]
    sample = stored(
        docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
        .join(F.broadcast(by_class[0].unionAll(by_class[1])), "doc_id")
        .where("text is not null")
        .groupBy("text")
        .agg(F.max("toxic").alias("toxic")),
        "labelled",
    )
    model = ToxicityModel(learn_terms(sample))
    if not model.weights:
        return ToxicityModel(coefficients=(-4.0, 0.0, 0.0, 0.0))
    tokens = F.explode(F.array_distinct(F.split(F.lower("text"), r"\s+"))).alias("token")
    similar = sample.where("toxic = 0").select(tokens).distinct().where(word_weights(F.col("token"), model) < 0)
    edges = regex.compile(EDGES)
    model.ordinary = frozenset(edges.sub("", row.token) for row in similar.collect())
    rows = sample.select("toxic", text_features(F.col("text"), model).alias("f")).toPandas()
    labels_, features = rows["toxic"].to_numpy(float), np.array(rows["f"].tolist(), float).reshape(len(rows), 3)
    share = {c: counts.get(c, 0) / max(1, (labels_ == c).sum()) for c in (0, 1)}
    weights = np.where(labels_ == 1, share[1], share[0])
    model.coefficients = tuple(fit_logistic(features, labels_, weights / weights.mean()).tolist())
    return model


def word_weights(token: Column, model: ToxicityModel) -> Column:
    """The weight of single words: 0 outside the lexicon, negative if misspelled."""

    @F.arrow_udf("double")
    def weigh(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        reader = Reader(model)
        for batch in batches:
            yield pa.array([reader[t] for t in batch.to_pylist()], pa.float64())

    return weigh(token)


def text_features(text: Column, model: ToxicityModel) -> Column:
    """The model's three features of each text, as an array."""

    @F.arrow_udf("array<double>")
    def measure(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        reader = Reader(model)
        for batch in batches:
            yield pa.array([reader.features(t.as_py() or "") for t in batch], pa.list_(pa.float64()))

    return measure(text)


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """Probability that a text is toxic; null counts as the empty text."""
    features = text_features(text, model)
    base, *slopes = map(F.lit, model.coefficients)
    weigh = lambda f: sum((f[i] * slope for i, slope in enumerate(slopes)), base)
    return F.element_at(F.transform(F.array(features), lambda f: 1 / (1 + F.exp(-weigh(f)))), 1)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Score every whole text. Nothing is shuffled.

    Null and empty texts get the score of a text without hits. An empty table gives an
    empty result; other columns are ignored.

    Returns ``doc_id``, ``score`` (0 to 1) and ``predicted`` (1 from ``THRESHOLD``).
    """
    return docs.select(F.col(id_col).alias("doc_id"), toxicity(F.col(text_col), model).alias("score")).withColumn(
        "predicted", (F.col("score") >= THRESHOLD).cast("int")
    )
