"""Toxicity scores that see through obfuscated spelling.

A disguised word ("1d!0t", "i d i o t", "iddiooot") is taken as a clean one
sent through a noisy channel: letters were swapped for look-alikes, repeated
or set apart.  Its possible readings form a lattice, and Viterbi decoding under
a character trigram model picks the likeliest.  A logistic model over words
then scores the restored text.

The trigram model counts all texts.  The word model is fitted on a bounded
sample of labelled rows (``TRAINING_DOCUMENTS``).
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator, Set

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructType

from activity_engine.llm.common import corpus_table, text_of
from activity_engine.session import stored

# Labelled rows that the word model is fitted on, at most.
TRAINING_DOCUMENTS = 12_000

# How much more frequent in toxic texts a word must be for the model to weigh it: four standard deviations.
LEAST_CHI_SQUARE = 16.0

TOXIC_FROM = 0.7

# Letters that digits and symbols stand for.
LOOK_ALIKES = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "il", "|": "il", "+": "t", "(": "c", "<": "c", "€": "e", "£": "l",
}

# What the channel pays, in nats, for a look-alike, a repeated letter, a separator and a lost digit.
SWAPPED, REPEATED, SET_APART, LOST = 1.5, 0.3, 0.5, 5.0

# Symbols of the trigram model: none (0), a to z, any letter outside ASCII.
SYMBOLS = 28
OTHER_LETTER = SYMBOLS - 1
SYMBOL_OF_BYTE = np.zeros(256, np.int16)  # three symbols as one number fit as well
SYMBOL_OF_BYTE[ord("a") : ord("z") + 1] = SYMBOL_OF_BYTE[ord("A") : ord("Z") + 1] = np.arange(1, 27)
SYMBOL_OF_BYTE[0x80:] = OTHER_LETTER

WORD_PART = re.compile(r"[^\W\d_]+")
DOUBLED = re.compile(r"(.)\1")

# Punctuation around words; no look-alike is among it.
AROUND = ".,;:?\"')[]{}"

# Letters of a fragment, at most, that is joined to its neighbours.
FRAGMENT = 4
REMEMBERED_WORDS = 150_000


def symbol(char: str) -> int:
    return 0 if char == " " else ord(char) - 96 if "a" <= char <= "z" else OTHER_LETTER


def character_costs(docs: DataFrame, text_col: str) -> np.ndarray:
    """-log p(c | a, b) for each three symbols, from all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SYMBOLS**3 + 1, np.int64)
        for batch in batches:
            texts = batch["text"].cast(pa.large_binary())
            ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
            if ends[-1] - ends[0] < 3:
                continue
            s = SYMBOL_OF_BYTE[np.frombuffer(texts.buffers()[2], np.uint8)[ends[0] : ends[-1]]]
            three = (s[:-2] * SYMBOLS + s[1:-1]) * SYMBOLS + s[2:]
            for back in (1, 2):  # no trigram spans two texts
                across = ends[1:-1] - ends[0] - back
                three[across[(across >= 0) & (across < len(three))]] = SYMBOLS**3
            total += np.bincount(three, minlength=len(total))
        yield pa.record_batch([np.arange(SYMBOLS**3), total[:-1]], ["cell", "n"])

    cells = docs.select(text_of(text_col).alias("text")).mapInArrow(count, "cell long, n long")
    sums = cells.groupBy("cell").agg(F.sum("n").alias("n")).toPandas()  # a row per trigram
    n = np.zeros(SYMBOLS**3)
    n[sums["cell"]] = sums["n"]
    n = n.reshape(SYMBOLS, SYMBOLS, SYMBOLS)
    one = (n.sum((0, 1)) + 1) / (n.sum() + SYMBOLS)
    two = (n.sum(0) + 10 * one) / (n.sum((0, 2)) + 10)[:, None]
    return -np.log((n + 10 * two) / (n.sum(2) + 10)[..., None])


class Restorer:
    """Restores disguised words under a character model."""

    def __init__(self, costs: np.ndarray) -> None:
        self.costs = costs.tolist()

    def read(self, word: str) -> str:
        """The likeliest clean spelling of a lower-case word, or words: a space may part them or be dropped."""
        open_: dict[tuple[int, int], tuple[float, tuple | None, str]] = {(0, 0): (0.0, None, "")}
        for char in word:
            further: dict[tuple[int, int], tuple[float, tuple | None, str]] = {}
            letter = char.isalpha()
            readings = [(char, 0.0)] if letter or char == " " else [(c, SWAPPED) for c in LOOK_ALIKES.get(char, "")]
            for (a, b), state in open_.items():
                cost, _, last = state
                for c, price in readings:
                    s = symbol(c)
                    total = cost + price + self.costs[a][b][s]
                    if (b, s) not in further or total < further[b, s][0]:
                        further[b, s] = (total, state, c)
                if not letter or char == last:
                    total = cost + (REPEATED if letter else LOST if char.isdigit() else SET_APART)
                    if (a, b) not in further or total < further[a, b][0]:
                        further[a, b] = (total, state[1], last)
            open_ = further  # the best reading for each last two symbols
        (_, _), state = min(open_.items(), key=lambda x: x[1][0] + self.costs[x[0][0]][x[0][1]][0])
        letters = []
        while state is not None:
            letters.append(state[2])
            state = state[1]
        return "".join(reversed(letters))

    def words(self, word: str) -> tuple[str, ...]:
        """The words that a white-space separated part of a text stands for."""
        if " " in word:
            return (*self.read(word).split(), *self.words(word.replace(" ", "")))
        if word.isalpha():
            return (word, self.read(word)) if DOUBLED.search(word) else (word,)
        parts = [p for p in WORD_PART.findall(word) if len(p) > 1]
        bare = word.strip(AROUND)
        if bare == "".join(parts) and not DOUBLED.search(bare):
            return tuple(parts)
        return (*parts, self.read(word))


def text_parts(text: str) -> list[str]:
    """Lower-case parts between white space; three or more single characters in a row also count as one, with spaces."""
    parts = text.lower().split()
    single = [i for i, p in enumerate(parts) if len(p) == 1 or len(p) < 4 and len(p.strip(AROUND)) == 1]
    run: list[int] = []
    for i in [*single, -1]:
        if run and i == run[-1] + 1:
            run.append(i)
            continue
        if len(run) > 2:
            parts.append(" ".join(parts[k].strip(AROUND) or parts[k] for k in run))
        run = [i]
    return parts


def joined_fragments(parts: list[str]) -> set[str]:
    """What two or three short neighbouring parts give together."""
    bare = [p.strip(AROUND) if len(p) <= FRAGMENT + 2 else "" for p in parts]
    bare = [p if len(p) <= FRAGMENT else "" for p in bare]
    pairs = [a + b if a and b else "" for a, b in zip(bare, bare[1:])]
    return {*pairs, *(ab + c for ab, c in zip(pairs, bare[2:]) if ab and c)}


class ToxicityModel:
    """Scores whole texts from 0 to 1 by the words that they stand for."""

    def __init__(self, restorer: Restorer, weights: dict[str, float], bias: float, split: Set[str] = frozenset()) -> None:
        self.restorer, self.weights, self.bias = restorer, weights, bias
        self.split = split  # weighed words that also count when neighbouring fragments give them
        self.known: dict[str, tuple[str, ...]] = {}

    def weighed(self, part: str) -> tuple[str, ...]:
        if len(self.known) >= REMEMBERED_WORDS:
            self.known.clear()
        found = self.known[part] = tuple(w for w in self.restorer.words(part) if w in self.weights)
        return found

    def score(self, text: str) -> float:
        known, weighed = self.known, self.weighed
        found: set[str] = set()
        parts = text_parts(text)
        found.update(self.split & joined_fragments(parts))
        for part in parts:
            words = known.get(part)
            if words is None:
                words = weighed(part)
            if words:
                found.update(words)
        total = self.bias + sum(self.weights[w] for w in sorted(found))
        return 1 / (1 + math.exp(-max(-500.0, min(500.0, total))))


def training_words(texts: DataFrame, restorer: Restorer) -> DataFrame:
    """``(row, label, words, joined)``: what each labelled text says, and what its neighbouring fragments would give."""
    shared = texts.sparkSession.sparkContext.broadcast(restorer)
    kind = pa.struct([("words", pa.list_(pa.string())), ("joined", pa.list_(pa.string()))])

    @F.arrow_udf(StructType().add("words", ArrayType(StringType())).add("joined", ArrayType(StringType())))
    def read(column: pa.Array) -> pa.Array:
        said = []  # an Arrow array per text, which is far smaller than its words as objects
        for text in column:
            parts = text_parts(text.as_py())
            words = {w for p in set(parts) for w in shared.value.words(p)}
            said.append(pa.array([{"words": sorted(words), "joined": sorted(joined_fragments(parts))}], kind))
        return pa.concat_arrays(said) if said else pa.array([], kind)

    found = texts.select("label", read("text").alias("said"))
    return stored(found.select(F.monotonically_increasing_id().alias("row"), "label", "said.*"), "training-words")


def telling_words(texts: DataFrame) -> DataFrame:
    """The words that toxic texts use clearly more often than others, by chi-square.

    ``split`` tells which of them also count when neighbouring fragments give
    them: those that no clean text's fragments do, as "now here" may give
    "nowhere".
    """
    n, toxic = texts.agg(F.count(F.lit(1)), F.coalesce(F.sum("label"), F.lit(0))).first()
    share = toxic / n if n else 0.0
    above = F.col("toxic") - share * F.col("n")
    counts = (
        texts.select("label", F.explode("words").alias("word"))
        .groupBy("word")
        .agg(F.sum("label").alias("toxic"), F.count(F.lit(1)).alias("n"))
        .filter((above > 0) & (above * above >= LEAST_CHI_SQUARE * F.col("n") * share * (1 - share)) & F.lit(toxic < n))
    )
    harmless = texts.filter("label = 0").select(F.explode("joined").alias("word")).distinct().withColumn("harmless", F.lit(True))
    return stored(counts.join(harmless, "word", "left").select("word", F.col("harmless").isNull().alias("split")), "telling-words")


def fit_weights(texts: DataFrame, telling: DataFrame) -> tuple[dict[str, float], float]:
    """A weight for each telling word and the bias: a logistic model on the words that scoring finds in each text.

    Only telling words and the mixes of them in the bounded sample come to the
    driver.  Weights move by their own curvature, shared among a text's words.
    """
    said = texts.select("row", "label", F.explode_outer("words").alias("word")).join(telling.select("word"), "word", "left_semi")
    split = texts.select("row", "label", F.explode("joined").alias("word")).join(telling.filter("split").select("word"), "word", "left_semi")
    found = texts.select("row", "label", F.lit(None).cast("string").alias("word")).unionByName(said).unionByName(split)
    mixes = found.groupBy("row", "label").agg(F.sort_array(F.collect_set("word")).alias("words")).groupBy("label", "words").count().collect()
    mixes.sort(key=lambda r: (r["label"], r["words"]))
    words = sorted({w for m in mixes for w in m["words"]})
    column = {w: i for i, w in enumerate(words)}
    bias = len(words)  # every text has it
    sizes = [len(m["words"]) + 1 for m in mixes]
    row = np.repeat(np.arange(len(mixes)), sizes)
    col = np.array([i for m in mixes for i in (*(column[w] for w in m["words"]), bias)], np.int64)
    labels, times = (np.array([r[k] for r in mixes], float) for k in ("label", "count"))
    penalty = np.append(np.full(bias, 0.05), 1e-3)
    beta = np.zeros(bias + 1)
    for _ in range(3000):
        p = 1 / (1 + np.exp(-np.clip(np.bincount(row, beta[col], len(mixes)), -30, 30)))
        slope = np.bincount(col, (times * (labels - p))[row], bias + 1) - penalty * beta
        curve = np.bincount(col, (times * p * (1 - p) * sizes)[row], bias + 1) + penalty
        step = np.clip(slope / curve, -1, 1)
        beta += step
        if np.abs(step).max() < 1e-6:
            break
    return dict(zip(words, beta[:-1].tolist(), strict=True)), float(beta[-1])


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    sample: int = TRAINING_DOCUMENTS,
) -> ToxicityModel:
    """Fit on ``labels`` (``id_col`` and ``label_col``) and the texts of ``docs``; null labels are left out.

    At most ``sample`` labelled rows take part, chosen by the hash of their
    id; equal texts count once, as toxic if any is.
    """
    restorer = Restorer(character_costs(docs, text_col))
    chosen = (
        labels.filter(F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
        .select(F.col(id_col).alias("__id"), F.col(label_col).cast("int").alias("__label"))
        .orderBy(F.xxhash64("__id"), "__label")
        .limit(sample)
    )
    rows = docs.join(F.broadcast(chosen), docs[id_col] == chosen["__id"])
    rows = rows.groupBy(text_of(text_col).alias("text")).agg(F.max("__label").alias("label"))
    texts = training_words(rows, restorer)
    telling = telling_words(texts)
    weights, bias = fit_weights(texts, telling)
    return ToxicityModel(restorer, weights, bias, {r["word"] for r in telling.filter("split").collect()})


def toxicity_score(docs: DataFrame, model: ToxicityModel, text_col: str = "text"):
    """Column with the score of each whole text; null counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array([shared.value.score(t.as_py()) for t in texts], pa.float64())

    return score(text_of(text_col))


def held_out(id_col: str = "doc_id"):
    """Rows that no model learns from: crc32 of the id's digits leaves 1 when divided by 3."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def score_documents(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``id_col``, ``held_out``, ``score`` and ``predicted``.

    Labels of held-out rows are not used.  Null and empty texts get the score
    of a text without telling words; so do all texts if no label says toxic.
    Other columns are not read.
    """
    model = fit_toxicity(docs, labels.filter(~held_out(id_col)), id_col, text_col)
    scored = docs.select(id_col, held_out(id_col).alias("held_out"), toxicity_score(docs, model, text_col).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def drop_toxic(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the documents that the model calls toxic."""
    model = fit_toxicity(docs, labels.filter(~held_out(id_col)), id_col, text_col)
    return docs.filter(toxicity_score(docs, model, text_col) < TOXIC_FROM)


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of all ``documents``, learned from ``labels``."""
    return score_documents(corpus_table(spark, data_dir, "documents"), corpus_table(spark, data_dir, "labels"))
