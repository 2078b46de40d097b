"""A hidden Markov language model: how likely is each document?

Latent states emit the words of a text; in a mixed corpus they come to stand for languages and
styles. Baum-Welch trains them: every task works out the expected counts of its documents, Spark
adds them up, and the driver turns the sums, whose number is fixed, into the next model.

The vocabulary may grow without bound. The most frequent words have emission
probabilities of their own; the others share one per ending. Within an ending, a word's
probability follows from its count by absolute discounting, and the discounted mass is left for
words never seen. Frequent words leave a share to the endings in the same way, so that new words get
theirs in a small vocabulary too. Counts of rare words stay in a table that documents are joined with.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadshape.llm.storage import stored

STATES = 8
#: Passes of Baum-Welch over the whole corpus.
PASSES = 3
#: Words with emission probabilities of their own, and endings that the others share.
OWN, ENDINGS = 30_000, 256
#: Words whose counts every task knows; those of the others are joined.
FREQUENT = 500_000
#: Short documents from which the first model is guessed, before the passes over the whole corpus.
START_DOCUMENTS, START_WORDS, START_PASSES = 300, 1_000, 25
#: Training takes longer texts in stretches of so many words, about so many words at a time.
STRETCH, TOGETHER = 1_000, 400_000
#: Words that an emission distribution is smoothed with, drawn from the whole corpus.
PRIOR = 20.0

#: The end of a text, counted as a word; it can't occur as one.
END = b"\n"


def signed(value: int) -> int:
    return value - 2**64 if value >= 2**63 else value


def ending(word: bytes) -> int:
    """The group of a word: a hash of its last three bytes."""
    return xxhash.xxh32_intdigest(word[-3:]) % ENDINGS


@dataclass
class Lexicon:
    """What tasks know of words: frequent ones in order of their hash, then each ending's rare ones.

    ``base`` and ``inner`` are log10 of the add-one probability and of the probability within the symbol.
    """

    hashes: np.ndarray
    symbols: np.ndarray
    base: np.ndarray
    inner: np.ndarray


class Codes(dict):
    """The place of each word in the lexicon, worked out once."""

    def __init__(self, lexicon: Lexicon):
        super().__init__()
        self.hashes = lexicon.hashes

    def __missing__(self, word: bytes) -> int:
        value = signed(xxhash.xxh3_64_intdigest(word))
        at = int(self.hashes.searchsorted(value))
        known = at < len(self.hashes) and self.hashes[at] == value
        code = self[word] = at if known else len(self.hashes) + ending(word)
        return code

    def of(self, words: list[bytes]) -> np.ndarray:
        if len(self) > 1_000_000:
            self.clear()
        return np.fromiter(map(self.__getitem__, words), np.int32, len(words))


def words_of(text: str | None) -> list[bytes]:
    """The words of a text and its end. Words end at ASCII white space; A to Z become lower case."""
    return [*(text or "").encode().lower().split(), END]


@dataclass
class Model:
    """Probabilities of the first state, of moves between states, and of symbols (rows) by state."""

    start: np.ndarray
    moves: np.ndarray
    emits: np.ndarray

    def walk(self, symbols: np.ndarray, lengths: np.ndarray, keep: bool = False) -> tuple:
        """Scaled forward recursion over many sequences side by side, the longest first.

        ``symbols`` holds the sequences one after the other. Returns the log10 likelihood of each and, if
        asked to keep them, the state probabilities and scales at each symbol.
        """
        order = np.argsort(-lengths, kind="stable")
        firsts = (np.cumsum(lengths) - lengths)[order]
        active = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)), side="left")
        likelihood = np.zeros(len(lengths))
        alphas = np.empty((len(symbols), len(self.start))) if keep else None
        scales = np.empty(len(symbols)) if keep else None
        alpha = self.start[None, :]
        for t, n in enumerate(active.tolist()):
            at = firsts[:n] + t
            alpha = (alpha[:n] @ self.moves if t else alpha) * self.emits[symbols[at]]
            scale = alpha.sum(1)
            alpha /= scale[:, None]
            likelihood[:n] += np.log10(scale)
            if keep:
                alphas[at], scales[at] = alpha, scale
        out = np.empty(len(lengths))
        out[order] = likelihood
        return out, firsts, active, alphas, scales

    def expected_counts(self, symbols: np.ndarray, lengths: np.ndarray, begins: np.ndarray) -> np.ndarray:
        """Expected counts: a row for each symbol, then one for each state's moves, then first states.

        ``begins`` tells which sequences begin a text; only these have a first state.
        """
        _, firsts, active, alphas, scales = self.walk(symbols, lengths, keep=True)
        states = len(self.start)
        moves = np.zeros((states, states))
        beta = np.ones((len(lengths), states))
        for t in range(len(active) - 1, -1, -1):
            at = firsts[: active[t]] + t
            if t + 1 < len(active):
                m = active[t + 1]
                after = firsts[:m] + t + 1
                arriving = beta[:m] * self.emits[symbols[after]] / scales[after][:, None]
                moves += alphas[at[:m]].T @ arriving
                beta[:m] = arriving @ self.moves.T
            shares = alphas[at] * beta[: active[t]]
            alphas[at] = shares / shares.sum(1, keepdims=True)
        first = alphas[(np.cumsum(lengths) - lengths)[begins]].sum(0)
        emitted = [np.bincount(symbols, alphas[:, s], len(self.emits)) for s in range(states)]
        return np.vstack([np.array(emitted).T, moves * self.moves, first[None, :]])

    def improved(self, counts: np.ndarray, overall: np.ndarray, unseen: np.ndarray) -> Model:
        """The model that fits expected counts best, smoothed.

        ``overall`` are the symbols' shares of the corpus, ``unseen`` the probability that each keeps for words
        that the frequent ones leave room for.
        """
        states = len(self.start)
        emitted = counts[: -states - 1] + PRIOR * overall[:, None]
        emitted = emitted / emitted.sum(0) * (1 - unseen.sum()) + unseen[:, None]
        moves, start = counts[-states - 1 : -1] + 0.1, counts[-1] + 0.1
        return Model(start / start.sum(), moves / moves.sum(1, keepdims=True), emitted)


def stretches(codes: Iterable[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Sequences cut into stretches of bounded length, gathered to groups of bounded size.

    Yields the stretches one after the other, their lengths, and whether each begins a sequence.
    """

    def group() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return np.concatenate(waiting), np.fromiter(map(len, waiting), np.int64), np.array(begins)

    waiting, begins, size = [], [], 0
    for own in codes:
        for i in range(0, len(own), STRETCH):
            waiting.append(own[i : i + STRETCH])
            begins.append(i == 0)
            size += len(waiting[-1])
            if size >= TOGETHER:
                yield group()
                waiting, begins, size = [], [], 0
    if waiting:
        yield group()


def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash, ending and number of each different word, per batch of texts."""
    for batch in batches:
        counts: dict[bytes, int] = {}
        for text in batch["text"]:
            for word in words_of(text.as_py()):
                counts[word] = counts.get(word, 0) + 1
        hashes = pa.array([signed(xxhash.xxh3_64_intdigest(word)) for word in counts], pa.int64())
        endings = pa.array([*map(ending, counts)], pa.int32())
        yield pa.RecordBatch.from_arrays([hashes, endings, pa.array(counts.values(), pa.int64())], ["word", "ending", "n"])


def describe_words(counts: DataFrame) -> tuple[Lexicon, np.ndarray, np.ndarray, DataFrame, int]:
    """What the corpus tells of words.

    Returns the lexicon, the symbols' shares of the corpus, what each symbol keeps for unseen words beyond that,
    corrections for rare words, and the number of tokens.
    """
    totals = counts.agg(
        F.sum("n").alias("tokens"),
        F.count("*").alias("words"),
        F.sum(F.when(F.col("n") == 1, 1).otherwise(0)).alias("once"),
        F.sum(F.when(F.col("n") == 2, 1).otherwise(0)).alias("twice"),
    ).first()
    tokens, words = totals.tokens or 0, totals.words
    discount = min(0.95, ((totals.once or 0) + 0.5) / ((totals.once or 0) + 2 * (totals.twice or 0) + 1))
    top = counts.orderBy(F.desc("n"), "word").limit(FREQUENT).toArrow().to_pandas()
    own = min(OWN, len(top))

    by_ending = np.zeros((ENDINGS, 2))
    for row in counts.groupBy("ending").agg(F.sum("n").alias("n"), F.count("*").alias("words")).collect():
        by_ending[row.ending] = row.n, row.words
    np.subtract.at(by_ending, top["ending"].to_numpy(int)[:own], np.column_stack([top["n"][:own], np.ones(own)]))
    total, different = by_ending.T
    # As each rare word leaves a discount to the unseen ones of its ending, so does each frequent one.
    given = discount * (np.bincount(top["ending"].to_numpy(int)[:own], minlength=ENDINGS) + 1.0)
    unseen = discount * different + given
    total = total + given

    number, kind = top["n"].to_numpy(float), top["ending"].to_numpy(int)
    rank = np.arange(len(top))
    symbols = np.where(rank < own, rank, OWN + kind)
    inner = np.where(rank < own, 0.0, np.log10((number - discount) / total[kind]))
    order = np.argsort(top["word"].to_numpy(np.int64))
    lexicon = Lexicon(
        top["word"].to_numpy(np.int64)[order],
        np.concatenate([symbols[order], OWN + np.arange(ENDINGS)]).astype(np.int32),
        np.log10(np.concatenate([number[order] + 1, np.ones(ENDINGS)]) / (tokens + words + 1)),
        np.concatenate([inner[order], np.log10(unseen / total)]),
    )
    overall = np.zeros(OWN + ENDINGS)
    overall[:own], overall[OWN:] = number[:own], by_ending[:, 0]
    overall = (overall + 0.01) / (overall + 0.01).sum()
    kept = np.zeros(OWN + ENDINGS)
    kept[OWN:] = given / (tokens + given.sum())

    rare = counts
    if len(top) == FREQUENT:
        least = top.iloc[-1]
        rare = counts.where((F.col("n") < int(least["n"])) | ((F.col("n") == int(least["n"])) & (F.col("word") > int(least["word"]))))
    else:
        rare = counts.limit(0)
    left = F.element_at(F.array(*(F.lit(float(x)) for x in unseen)), F.col("ending") + 1)
    gains = rare.select(
        "word", F.log10(F.col("n") + 1).alias("base_gain"), F.log10((F.col("n") - discount) / left).alias("gain")
    )
    return lexicon, overall, kept, gains, tokens


def first_model(codes: list[np.ndarray], lexicon: Lexicon, overall: np.ndarray, unseen: np.ndarray) -> Model:
    """A rough model from a few documents: states differ at random at first and are then trained."""
    rng = np.random.default_rng(3)
    emits = overall[:, None] * rng.gamma(2.0, size=(len(overall), STATES))
    moves = np.full((STATES, STATES), 0.02) + np.eye(STATES)
    emits = emits / emits.sum(0) * (1 - unseen.sum()) + unseen[:, None]
    model = Model(np.full(STATES, 1 / STATES), moves / moves.sum(1, keepdims=True), emits)
    for _ in range(START_PASSES if codes else 0):
        counts = sum(model.expected_counts(lexicon.symbols[own], *shape) for own, *shape in stretches(codes))
        model = model.improved(counts, overall, unseen)
    return model


def code_texts(texts: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Each text as places in the lexicon, with the hashes of its words outside the frequent ones."""

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, frequent = Codes(lexicon), len(lexicon.hashes)
        for batch in batches:
            own, rare = [], []
            for text in batch["text"]:
                words = words_of(text.as_py())
                own.append(codes.of(words))
                rare.append([signed(xxhash.xxh3_64_intdigest(words[i])) for i in (own[-1] >= frequent).nonzero()[0]])
            ends = pa.array(np.cumsum([0, *map(len, own)]), pa.int32())
            coded = pa.ListArray.from_arrays(ends, np.concatenate(own) if own else np.zeros(0, np.int32))
            columns = [batch["doc_id"], batch["training"], coded, pa.array(rare, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "training", "codes", "rare"])

    return texts.mapInArrow(code, "doc_id bigint, training boolean, codes array<int>, rare array<bigint>")


def improve(coded: DataFrame, model: Model, lexicon: Lexicon, overall: np.ndarray, unseen: np.ndarray) -> Model:
    """One pass of Baum-Welch over all coded texts."""
    names = [f"s{s}" for s in range(STATES)]

    def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(model.emits) + STATES + 1, STATES))
        texts = (codes.values.to_numpy() for batch in batches for codes in batch["codes"])
        for own, *shape in stretches(texts):
            total += model.expected_counts(lexicon.symbols[own], *shape)
        rows = total.any(1).nonzero()[0]
        columns = [pa.array(rows, pa.int32()), *(pa.array(total[rows, s]) for s in range(STATES))]
        yield pa.RecordBatch.from_arrays(columns, ["item", *names])

    sums = coded.select("codes").mapInArrow(expect, "item int, " + ", ".join(f"{s} double" for s in names))
    rows = sums.groupBy("item").agg(*(F.sum(s).alias(s) for s in names)).toArrow().to_pandas()
    counts = np.zeros((len(model.emits) + STATES + 1, STATES))
    counts[rows["item"].to_numpy(int)] = rows[names].to_numpy(float)
    return model.improved(counts, overall, unseen)


SCORES = "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double"


def score_texts(coded: DataFrame, model: Model, lexicon: Lexicon) -> DataFrame:
    """Score whole texts as if all words outside the frequent ones were unseen."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            flat, lengths = batch["codes"].flatten().to_numpy(), batch["codes"].value_lengths().to_numpy()
            firsts = np.cumsum(lengths, dtype=np.int64) - lengths
            add = lambda values: np.add.reduceat(values, firsts)
            likelihood = model.walk(lexicon.symbols[flat], lengths.astype(np.int64))[0]
            columns = [
                batch["doc_id"],
                pa.array(lengths, pa.int64()),
                pa.array(add((flat < len(lexicon.hashes)).astype(np.int64))),
                pa.array(add(lexicon.base[flat])),
                pa.array(likelihood + add(lexicon.inner[flat])),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_tokens", "n_known", "base_score", "score"])

    return coded.select("doc_id", "codes").mapInArrow(score, SCORES)


def score_documents(docs: DataFrame, training: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Learn a hidden Markov model from the ``training`` documents and score all documents with it.

    Tokens are a text's words and its end. ``score`` is the log10 probability of the whole text, by the
    scaled forward recursion. ``base_score`` is the same for a plain model of single tokens with
    add-one smoothing. All words unknown to the training documents count as one type per ending.

    Null and empty texts consist of their end. Without training documents every word is unknown.
    An empty table gives an empty result; other columns are ignored. Ids are expected to be unique.

    Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens that the training documents have), ``train_tokens``,
    ``base_score`` and ``score``.
    """
    texts = docs.select(
        F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"), training.alias("training")
    )
    counts = stored(
        texts.where("training")
        .select("text")
        .mapInArrow(count_words, "word bigint, ending int, n bigint")
        .groupBy("word")
        .agg(F.min("ending").alias("ending"), F.sum("n").alias("n")),
        "word-counts",
    )
    lexicon, overall, unseen, gains, tokens = describe_words(counts)
    coded = stored(code_texts(texts, lexicon), "coded-texts")
    learned = coded.where("training")
    start = (
        learned.where(F.size("codes") <= START_WORDS)
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .select("codes")
        .limit(START_DOCUMENTS)
        .collect()
    )
    model = first_model([np.array(row.codes, np.int32) for row in start], lexicon, overall, unseen)
    for _ in range(PASSES if tokens else 0):
        model = improve(learned, model, lexicon, overall, unseen)

    scored = score_texts(coded, model, lexicon)
    rare = (
        coded.select("doc_id", F.explode("rare").alias("word"))
        .join(gains, "word")
        .groupBy("doc_id")
        .agg(F.count("*").alias("known"), F.sum("base_gain").alias("base_gain"), F.sum("gain").alias("gain"))
    )
    plus = lambda name, gain: (F.col(name) + F.coalesce(gain, F.lit(0))).alias(name)
    return scored.join(rare, "doc_id", "left").select(
        "doc_id",
        "n_tokens",
        plus("n_known", "known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        plus("base_score", "base_gain"),
        plus("score", "gain"),
    )
