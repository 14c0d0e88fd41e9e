"""Masked pseudo-likelihood of texts under a small bidirectional network.

The network predicts a word from the ``REACH`` words on either side of it.  A
text's score is the sum of the log-probabilities of all its words, each given
both sides.

A word is predicted by a walk down a binary tree, whose turns the network
takes from the words around (hierarchical softmax).  Each of the most frequent
words has a leaf of its own.  All others are dealt to further leaves by their
hash, and a word's share of its leaf comes from the counts of the whole corpus,
which are joined to the texts.

Word counts come from all texts.  In each round every task trains on masked
words of its own texts, beginning with the shared weights, and the results are
averaged, each weight by how much a task learned about it.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from activity_engine.llm.common import corpus_table, text_of
from activity_engine.session import stored

REACH = 2
HIDDEN = 16
ROUNDS = 2

# Each round masks this share of all words to train on.
MASKED = 0.15

# Words with a leaf of their own, levels of the tree, its leaves (0 stands for what is
# beyond a text), those that other words share, and its upper levels.
VOCABULARY = 20_000
LEVELS = 15
CLASSES = 1 << LEVELS
SHARED = CLASSES - 1 - VOCABULARY
UPPER = 8

BATCH = 512
RATE = 0.1

# Different words that a task counts before it hands the counts on.
COUNTED_WORDS = 300_000

# Words that are scored at once; their weights should fit a processor's cache.
SCORED_WORDS = 2048

# Weights that travel in one row when tasks' results are averaged.
BLOCK = 8192


def words_of(text: str) -> list[bytes]:
    """Lower-case words between ASCII white space."""
    return text.encode("utf-8", "surrogatepass").lower().split()


def word_counts(docs: DataFrame, text_col: str) -> DataFrame:
    """``(word, n)`` over all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch["text"]:
                seen.update(words_of(text.as_py()))
                if len(seen) > COUNTED_WORDS:
                    yield handed_on(seen)
                    seen.clear()
        yield handed_on(seen)

    def handed_on(seen: Counter[bytes]) -> pa.RecordBatch:
        return pa.record_batch([pa.array(seen.keys(), pa.binary()), pa.array(seen.values(), pa.int64())], ["word", "n"])

    rows = docs.select(text_of(text_col).alias("text")).mapInArrow(count, "word binary, n long")
    return rows.groupBy("word").agg(F.sum("n").alias("n"))


class Vocabulary:
    """The leaf of every word."""

    def __init__(self, frequent: list[bytes]) -> None:
        """``frequent``: the words with a leaf of their own."""
        self.place = {w: i for i, w in enumerate(frequent, 1)}

    def encode(self, text: str) -> tuple[bytes, list[bytes]]:
        """The leaf of each word, and the words that share theirs."""
        words = words_of(text)
        place = self.place.get
        at = [place(w, 0) for w in words]
        others = [i for i, leaf in enumerate(at) if not leaf]
        for i in others:
            at[i] = 1 + VOCABULARY + zlib.crc32(words[i]) % SHARED
        return np.array(at, np.uint16).tobytes(), [words[i] for i in others]


# The forks on the way to each leaf, from the root, and the turn taken at each: 1 to the right, -1 to the left.
_WAYS = (np.arange(CLASSES)[:, None] + CLASSES) >> np.arange(LEVELS, -1, -1)
FORKS = _WAYS[:, :-1].astype(np.uint16)
TURNS = ((_WAYS[:, 1:] & 1) * 2 - 1).astype(np.float32)


class Network:
    """One hidden layer over the words on both sides, and a vector for each fork of the tree."""

    offsets = np.array([*range(-REACH, 0), *range(1, REACH + 1)])
    sizes = {
        "word": (CLASSES, HIDDEN),
        "near": (2 * REACH * HIDDEN, HIDDEN),
        "bias": (HIDDEN,),
        "fork": (CLASSES, HIDDEN + 1),  # the last value is the fork's own leaning
    }

    def __init__(self, weights: np.ndarray) -> None:
        """``weights``: all parameters end to end; the parts are views into a copy."""
        self.weights = weights.astype(np.float32)
        self.word, self.near, self.bias, self.fork = self.parts(self.weights)

    @classmethod
    def parts(cls, weights: np.ndarray) -> list[np.ndarray]:
        ends = np.cumsum([int(np.prod(s)) for s in cls.sizes.values()])
        return [part.reshape(s) for part, s in zip(np.split(weights, ends[:-1]), cls.sizes.values(), strict=True)]

    @classmethod
    def begin(cls, counts: np.ndarray | None = None) -> Network:
        """Random weights; with ``counts`` of each leaf, forks lean as often to a side as words lie there."""
        draw = np.random.default_rng(11)
        network = cls(draw.normal(0, 0.1, sum(int(np.prod(s)) for s in cls.sizes.values())))
        network.near *= 2
        network.bias[:] = 0
        network.fork[:] = 0
        below = np.zeros(CLASSES) if counts is None else counts
        for level in range(LEVELS - 1, -1, -1):
            left, right = below[::2], below[1::2]
            network.fork[1 << level : 2 << level, -1] = np.log((right + 0.5) / (left + 0.5))
            below = left + right
        return network

    def forward(self, padded: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, ...]:
        """For the words at ``at``: the leaves around, their vectors, hidden values, forks, their vectors, and the turns' odds."""
        around = padded[at[:, None] + self.offsets]
        seen = self.word.take(around, axis=0).reshape(len(at), -1)
        hidden = np.ones((len(at), HIDDEN + 1), np.float32)
        hidden[:, :-1] = np.tanh(seen @ self.near + self.bias)
        forks = FORKS.take(padded[at], axis=0)
        vectors = self.fork.take(forks, axis=0)
        return around, seen, hidden, forks, vectors, (vectors @ hidden[:, :, None])[:, :, 0]

    def train(self, padded: np.ndarray, at: np.ndarray, squares: np.ndarray) -> None:
        """One step on the words at ``at``, each parameter slowed by its past gradients."""
        around, seen, hidden, forks, vectors, odds = self.forward(padded, at)
        turns = TURNS.take(padded[at], axis=0)
        error = -turns / (1 + np.exp(np.minimum(odds * turns, 80)))
        below = (error[:, None, :] @ vectors)[:, 0, :-1] * (1 - hidden[:, :-1] ** 2)
        word, near, bias, fork = self.parts(squares)
        # most words pass the upper forks, so these are summed as one matrix
        passed = np.zeros((len(at), 1 << UPPER), np.float32)
        np.put_along_axis(passed, forks[:, :UPPER].astype(np.int64), error[:, :UPPER], axis=1)
        upper = passed.T @ hidden
        lower = error[:, UPPER:, None] * hidden[:, None, :]
        steps = [
            (self.fork, fork, slice(1, 1 << UPPER), upper[1:]),
            (self.fork, fork, *summed(forks[:, UPPER:].ravel(), lower.reshape(-1, HIDDEN + 1))),
            (self.word, word, *summed(around.ravel(), (below @ self.near.T).reshape(-1, HIDDEN))),
            (self.near, near, slice(None), seen.T @ below),
            (self.bias, bias, slice(None), below.sum(axis=0)),
        ]
        for weights, past, rows, slope in steps:
            past[rows] += slope**2
            weights[rows] -= RATE * slope / np.sqrt(past[rows])

    def score(self, leaves: np.ndarray) -> float:
        """Summed log-probability of the leaves of all words of a text, each given both sides."""
        padded = np.pad(leaves, REACH)
        total = 0.0
        for first in range(0, len(leaves), SCORED_WORDS):
            at = np.arange(first, min(first + SCORED_WORDS, len(leaves))) + REACH
            odds = self.forward(padded, at)[-1]
            against = np.minimum(-odds * TURNS.take(padded[at], axis=0), 80)
            total -= float(np.log(1 + np.exp(against)).sum(dtype=np.float64))
        return total


def summed(rows: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ``rows``, and the sum of the values of each."""
    order = np.argsort(rows.astype(np.uint16), kind="stable")
    rows = rows[order]
    first = np.flatnonzero(np.concatenate([[True], rows[1:] != rows[:-1]]))
    return rows[first], np.add.reduceat(values.take(order, axis=0), first, axis=0)


def train_network(encoded: DataFrame, counts: np.ndarray, rounds: int) -> Network:
    """Average what all tasks learn from their texts, ``rounds`` times."""
    network = Network.begin(counts)
    for turn in range(rounds):
        shared = encoded.sparkSession.sparkContext.broadcast(network.weights)

        def learn(batches: Iterator[pa.RecordBatch], shared=shared, turn=turn) -> Iterator[pa.RecordBatch]:
            own = Network(shared.value)
            squares = np.full_like(own.weights, 1e-4)
            draw, seen, gap = np.random.default_rng(turn), 0, bytes(2 * REACH)
            for batch in batches:
                padded = np.frombuffer(gap + gap.join(c.as_py() for c in batch["leaves"]) + gap, np.uint16).astype(np.int64)
                masked = np.flatnonzero((draw.random(len(padded)) < MASKED) & (padded > 0))
                draw.shuffle(masked)
                for first in range(0, len(masked), BATCH):
                    own.train(padded, masked[first : first + BATCH], squares)
                seen += len(masked)
            if seen:
                starts = range(0, len(squares), BLOCK)
                learned = own.weights * squares
                blocks = [[x[at : at + BLOCK].tobytes() for at in starts] for x in (learned, squares)]
                yield pa.record_batch([pa.array(range(len(starts)), pa.int32()), *blocks], ["block", "learned", "weight"])

        def mean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums: dict[int, np.ndarray] = {}
            for batch in batches:
                for block, *both in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                    more = np.array([np.frombuffer(x, np.float32) for x in both], float)
                    sums[block] = sums[block] + more if block in sums else more
            means = [(learned / weight).astype(np.float32).tobytes() for learned, weight in sums.values()]
            yield pa.record_batch([pa.array(sums, pa.int32()), pa.array(means, pa.binary())], ["block", "mean"])

        learned = encoded.select("leaves").mapInArrow(learn, "block int, learned binary, weight binary")
        means = learned.repartition("block").mapInArrow(mean, "block int, mean binary").collect()  # the size of the network
        if means:
            network = Network(np.frombuffer(b"".join(r["mean"] for r in sorted(means)), np.float32))
    return network


def leaf_shares(counts: DataFrame) -> tuple[list[bytes], np.ndarray, DataFrame]:
    """The words with a leaf of their own, the count of each leaf, and ``(word, share)`` of all other words.

    ``share`` is the log-probability of a word within its leaf.
    """
    frequent = counts.orderBy(F.desc("n"), "word").limit(VOCABULARY).collect()
    n = np.zeros(CLASSES)
    n[1 : 1 + len(frequent)] = [r["n"] for r in frequent]
    others = counts.filter(F.lit(False))
    if len(frequent) == VOCABULARY:
        last = frequent[-1]
        after = (F.col("n") == last["n"]) & (F.col("word") > F.lit(bytes(last["word"])))
        others = counts.filter((F.col("n") < last["n"]) | after)
    others = others.withColumn("leaf", F.crc32("word") % SHARED + 1 + VOCABULARY)
    leaves = stored(others.groupBy("leaf").agg(F.sum("n").alias("held")), "shared-leaves")
    for r in leaves.collect():  # a row per leaf
        n[r["leaf"]] = r["held"]
    shares = others.join(F.broadcast(leaves), "leaf").select("word", F.log(F.col("n") / F.col("held")).alias("share"))
    return [bytes(r["word"]) for r in frequent], n, shares


def score_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", rounds: int = ROUNDS) -> DataFrame:
    """One row per row of ``docs`` with its pseudo-likelihood under a model of ``docs``.

    Returns ``id_col``, ``n_words``, ``log_likelihood`` (sum over all words) and
    ``per_word``.  Null and blank texts have no words, a sum of zero and a null
    mean.  Repeated rows are scored each; other columns are not read.
    """
    frequent, counts, shares = leaf_shares(stored(word_counts(docs, text_col), "word-counts"))
    spark = docs.sparkSession
    vocabulary = spark.sparkContext.broadcast(Vocabulary(frequent))
    source = docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), text_of(text_col).alias("text")
    )
    kind = source.schema["id"].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [vocabulary.value.encode(t.as_py()) for t in batch["text"]]
            leaves, others = pa.array([x for x, _ in found], pa.binary()), pa.array([x for _, x in found], pa.list_(pa.binary()))
            yield pa.record_batch([batch["row"], batch["id"], leaves, others], ["row", "id", "leaves", "others"])

    encoded = source.mapInArrow(encode, f"row long, id {kind}, leaves binary, others array<binary>")
    encoded = stored(encoded, "word-leaves")
    weights = spark.sparkContext.broadcast(train_network(encoded, counts, rounds).weights)

    @F.arrow_udf("double")
    def score(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        network = Network(weights.value)
        for leaves in texts:
            yield pa.array([network.score(np.frombuffer(x.as_py(), np.uint16)) for x in leaves], pa.float64())

    scored = encoded.select("row", "id", (F.octet_length("leaves") / 2).cast("long").alias("n_words"), score("leaves").alias("known"))
    within = encoded.select("row", F.explode("others").alias("word")).join(shares, "word").groupBy("row").agg(F.sum("share").alias("within"))
    total = F.col("log_likelihood")
    return (
        scored.join(within, "row", "left")
        .select(F.col("id").alias(id_col), "n_words", (F.col("known") + F.coalesce("within", F.lit(0.0))).alias("log_likelihood"))
        .withColumn("per_word", F.when(F.col("n_words") > 0, total / F.col("n_words")))
    )


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudo-likelihood of all ``documents`` under a model trained on them."""
    return score_texts(corpus_table(spark, data_dir, "documents"))
