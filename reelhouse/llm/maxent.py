"""Log probabilities of texts under a hashed maximum-entropy language model.

A token is a word or the end of its text.  Its probability is that of its class after the
words before it, times that of the word within the class.  Classes go by word endings, so
unseen words have one too.  Both factors are softmaxes:

* classes: one weight per (feature, class), where features are hashed words, word pairs and
  skips over the last three words.  Tasks train on their own rows from common weights, and
  the weights are then averaged by tokens, slice after slice of the training rows;
* words: one weight per word, whose best value is the logarithm of its smoothed count.

Word counts are summed over all training rows and grow with them.  Frequent words, a fixed
number at most, are looked up inside the tasks.  All others are joined to the count table.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.llm import words as W

CLASSES = 64  # class 0 holds the end token alone
ROWS = 1 << 13
TEMPLATES = 5
SLICES = 3
STEP_TOKENS = 4096
RATE = 0.3
HEAD_WORDS = 1 << 17
CHUNKS = 16
END = np.uint64(0)
BEFORE = np.uint64(1)  # stands for the words before a text
HALF = 0.5


@dataclass
class Tokens:
    """The tokens of some texts, one text after another."""

    words: np.ndarray  # hashes; END closes every text
    classes: np.ndarray
    bounds: np.ndarray


def tokens(block: W.Block) -> Tokens:
    lower = W.LOWER[block.raw].astype(np.uint64)
    at = np.arange(len(block.starts)) + block.text_of_word()
    bounds = block.word_bounds + np.arange(block.n + 1)
    words = np.full(int(bounds[-1]), END)
    words[at] = np.maximum(W.hash_spans(block.raw, block.starts, block.ends, lower=True), np.uint64(2))
    ending = np.zeros(len(at), np.uint64)
    for back in range(1, 4):
        place = block.ends - back
        ending = ending << np.uint64(8) | np.where(place >= block.starts, lower[np.maximum(place, 0)], np.uint64(0))
    classes = np.zeros(len(words), np.int64)
    classes[at] = 1 + (W.mix(ending) % np.uint64(CLASSES - 1)).astype(np.int64)
    return Tokens(words, classes, bounds)


def features(t: Tokens) -> np.ndarray:
    """Rows of the weight table for each token, tokens x TEMPLATES."""
    text = np.repeat(np.arange(len(t.bounds) - 1), np.diff(t.bounds))
    place = np.arange(len(t.words)) - t.bounds[:-1][text]
    before = []
    for back in (1, 2, 3):
        word = np.full(len(t.words), BEFORE)
        word[back:] = t.words[:-back]
        word[place < back] = BEFORE
        before.append(word)
    one, two, three = before
    odd = np.uint64(0x9E3779B97F4A7C15)
    keys = [one, two * odd, three * odd * odd, one * odd + two, one * odd * odd + three]
    return np.stack([W.mix(k + np.uint64(n)) % np.uint64(ROWS) for n, k in enumerate(keys)], 1).astype(np.uint16)


def raw_odds(weights: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Summed weights of the classes, 0 for the likeliest; the last weight row is a constant."""
    odds = np.take(weights, rows[:, 0], axis=0)
    for n in range(1, TEMPLATES):
        odds += np.take(weights, rows[:, n], axis=0)
    odds += weights[ROWS]
    odds -= odds.max(1, keepdims=True)
    return odds


def class_odds(weights: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Log probabilities of the classes, tokens x CLASSES."""
    odds = raw_odds(weights, rows)
    return odds - np.log(np.exp(odds).sum(1, keepdims=True))


class Trainer:
    """Gradient steps on one task's rows (AdaGrad with one step size per weight row)."""

    def __init__(self, weights: np.ndarray):
        self.weights, self.squares, self.seen = weights.copy(), np.full((ROWS + 1, 1), 1e-3, np.float32), 0

    def step(self, rows: np.ndarray, classes: np.ndarray) -> None:
        slope = raw_odds(self.weights, rows)
        np.exp(slope, out=slope)
        slope /= slope.sum(1, keepdims=True)
        slope[np.arange(len(classes)), classes] -= 1
        self.seen += len(classes)
        flat = rows.ravel()
        order = np.argsort(flat, kind="stable")
        sorted_rows = flat[order]
        first = np.flatnonzero(np.append(True, sorted_rows[1:] != sorted_rows[:-1]))
        sums = np.add.reduceat(slope[order // TEMPLATES], first) / len(classes) ** 0.5
        self._move(sorted_rows[first], sums)
        self._move(np.array([ROWS]), slope.sum(0, keepdims=True) / len(classes) ** 0.5)

    def _move(self, rows: np.ndarray, slopes: np.ndarray) -> None:
        self.squares[rows] += np.einsum("rc,rc->r", slopes, slopes)[:, None]
        self.weights[rows] -= RATE * slopes / np.sqrt(self.squares[rows])


def _average(rows: DataFrame, weights: np.ndarray) -> np.ndarray:
    """One slice: every task trains from ``weights``; the results are averaged by tokens.

    Task results meet in chunks of the weight table and are summed as they arrive, so no
    task holds more than its chunks, however many tasks there are.
    """
    size = -(-weights.size // CHUNKS)

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trainer = Trainer(weights)
        for batch in batches:
            for block in W.blocks(batch["text"]):
                t = tokens(block)
                rows = features(t)
                for k in range(0, len(rows), STEP_TOKENS):
                    trainer.step(rows[k : k + STEP_TOKENS], t.classes[k : k + STEP_TOKENS])
        if trainer.seen:
            moved = ((trainer.weights - weights) * trainer.seen).astype(np.float32).ravel()
            parts = [moved[k * size : (k + 1) * size].tobytes() for k in range(CHUNKS)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(CHUNKS), pa.int32()), pa.array([trainer.seen] * CHUNKS, pa.int64()), pa.array(parts, pa.binary())],
                ["chunk", "seen", "moved"],
            )

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, list] = {}
        for batch in batches:
            for chunk, seen, moved in zip(*(batch[c].to_pylist() for c in ("chunk", "seen", "moved")), strict=True):
                entry = sums.setdefault(chunk, [0, 0.0])
                entry[0] += seen
                entry[1] = entry[1] + np.frombuffer(moved, np.float32).astype(np.float64)
        if sums:
            yield pa.RecordBatch.from_arrays(
                [pa.array(sums, pa.int32()), pa.array([s for s, _ in sums.values()], pa.int64()), pa.array([m.tobytes() for _, m in sums.values()], pa.binary())],
                ["chunk", "seen", "moved"],
            )

    schema = "chunk int, seen long, moved binary"
    found = rows.select("text").mapInArrow(learn, schema).repartition(CHUNKS, "chunk").mapInArrow(add, schema).collect()
    out = weights.copy().ravel()
    for r in found:
        out[r["chunk"] * size : (r["chunk"] + 1) * size] += np.frombuffer(r["moved"]) / r["seen"]
    return out.reshape(weights.shape)


def count_words(rows: DataFrame) -> DataFrame:
    """word, class and c of every token in column ``text``, summed within tasks first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in W.blocks(batch["text"], 16 * W.BLOCK_BYTES):
                t = tokens(block)
                found, first, counts = np.unique(t.words, return_index=True, return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found.view(np.int64)), pa.array(t.classes[first], pa.int32()), pa.array(counts.astype(np.int64))],
                    ["word", "class", "c"],
                )

    found = rows.select("text").mapInArrow(run, "word long, class int, c long")
    return found.groupBy("word").agg(F.first("class").alias("class"), F.sum("c").alias("c"))


@dataclass
class Model:
    weights: np.ndarray
    counts: DataFrame  # word, class, c of all training rows
    class_tokens: np.ndarray
    class_words: np.ndarray
    head: np.ndarray  # the most frequent words, sorted, and their counts
    head_counts: np.ndarray


def fit(rows: DataFrame, folder: str) -> Model:
    """Learn from all ``rows``; their word counts are stored under ``folder``.

    A null text counts as empty and still has its end token.
    """
    spark = rows.sparkSession
    count_words(rows).write.mode("overwrite").parquet(f"{folder}/counts")
    counts = spark.read.parquet(f"{folder}/counts")
    totals = counts.groupBy("class", F.floor(F.log2("c")).alias("size")).agg(F.sum("c").alias("c"), F.count("*").alias("v")).collect()
    class_tokens, class_words = np.zeros(CLASSES, np.int64), np.zeros(CLASSES, np.int64)
    by_size = np.zeros(64, np.int64)
    for r in totals:
        class_tokens[r["class"]] += r["c"]
        class_words[r["class"]] += r["v"]
        by_size[r["size"]] += r["v"]
    fits = np.cumsum(by_size[::-1])[::-1] <= HEAD_WORDS
    head = counts.where(F.col("c") >= 2 ** int(np.argmax(fits))).select("word", "c").toArrow()
    words, order = head["word"].to_numpy().view(np.uint64), None
    order = np.argsort(words)
    weights = np.zeros((ROWS + 1, CLASSES), np.float32)
    weights[ROWS] = np.log((class_tokens + HALF) / (class_tokens.sum() + HALF * CLASSES))
    for k in range(SLICES):
        weights = _average(rows.where(F.pmod(F.xxhash64("text"), F.lit(SLICES)) == k), weights)
    return Model(weights, counts, class_tokens, class_words, words[order], head["c"].to_numpy()[order])


def score(docs: DataFrame, model: Model, folder: str, carried: dict[str, Column]) -> DataFrame:
    """The ``carried`` columns, then n_tokens, n_known, base_score and score of every row.

    ``base_score`` is the log10 probability by smoothed word counts alone, ``score`` that of
    the model.  A null text counts as empty.  Rows go through one Python pass, whose result
    is stored under ``folder`` with the words that are not frequent.
    """
    spark = docs.sparkSession
    weights, head, head_counts = model.weights, model.head, model.head_counts
    total, words = int(model.class_tokens.sum()), int(model.class_words.sum())
    own_total = np.log10(model.class_tokens + HALF * (model.class_words + 1))
    picked = docs.select(*[c.alias(name) for name, c in carried.items()], F.col("text").alias("_rh_text"))
    added = "n_tokens long, head_known long, head_sum double, class_sum double, rest array<long>"
    schema = W.schema_with(picked.drop("_rh_text"), added)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in W.blocks(batch["_rh_text"]):
                t = tokens(block)
                rows, part = features(t), np.empty(len(t.words))
                for k in range(0, len(rows), STEP_TOKENS):
                    classes = t.classes[k : k + STEP_TOKENS]
                    odds = raw_odds(weights, rows[k : k + STEP_TOKENS])
                    own = odds[np.arange(len(classes)), classes]
                    part[k : k + STEP_TOKENS] = own - np.log(np.exp(odds, out=odds).sum(1))
                part = part / np.log(10) - own_total[t.classes]
                found, which = np.unique(t.words, return_inverse=True)
                at = np.minimum(np.searchsorted(head, found), max(0, len(head) - 1))
                frequent = (head[at] == found)[which] if len(head) else np.zeros(len(which), bool)
                logs = np.log10(head_counts[at] + HALF)[which] if len(head) else np.zeros(len(which))
                sums = lambda x: np.add.reduceat(x, t.bounds[:-1]) if block.n else x[:0]
                rest = np.concatenate([[0], np.cumsum(~frequent)])[t.bounds]
                yield pa.RecordBatch.from_arrays(
                    [
                        *[c.slice(block.first, block.n) for c in batch.columns[:-1]],
                        pa.array(np.diff(t.bounds)),
                        pa.array(sums(frequent.astype(np.int64))),
                        pa.array(sums(np.where(frequent, logs, 0.0))),
                        pa.array(sums(part)),
                        pa.ListArray.from_arrays(pa.array(rest, pa.int32()), pa.array(t.words[~frequent].view(np.int64))),
                    ],
                    schema.names,
                )

    picked.mapInArrow(run, schema).withColumn("_rh_row", F.monotonically_increasing_id()).write.mode("overwrite").parquet(
        f"{folder}/scored"
    )
    scored = spark.read.parquet(f"{folder}/scored")
    others = (
        scored.select("_rh_row", F.explode("rest").alias("word"))
        .join(model.counts.select("word", "c"), "word", "left")
        .groupBy("_rh_row")
        .agg(F.count("c").alias("known"), F.sum(F.log10(F.coalesce("c", F.lit(0)) + HALF)).alias("log_sum"))
    )
    log_sum = F.col("head_sum") + F.coalesce("log_sum", F.lit(0.0))
    denominator = F.log10(F.lit(total + HALF * (words + 1)))
    return scored.join(others, "_rh_row", "left").select(
        *carried,
        "n_tokens",
        (F.col("head_known") + F.coalesce("known", F.lit(0))).alias("n_known"),
        (log_sum - F.col("n_tokens") * denominator).alias("base_score"),
        (log_sum + F.col("class_sum")).alias("score"),
    )
