"""Toxicity of whole texts by a small recurrent network over overlapping windows.

A word enters as its own vector, if enough training texts hold it, plus the mean of its
hashed character trigram vectors.  A gated recurrent unit reads each window of ``WINDOW``
words in both directions, attention pools the states, and a logistic output scores the
window.  Windows overlap and cover the whole text, and the highest one is the text's score,
so an insult counts wherever it stands.

Everything is numpy.  Training takes a bounded number of labelled bytes on the driver;
scoring runs in Spark tasks, block by block, with memory that does not grow with the data.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.llm import words as W
from reelhouse.llm.sampling import labelled_texts

WINDOW = 32
STRIDE = 24
HIDDEN = 8
WIDTH = 8
TRIGRAM_ROWS = 1 << 13
MIN_TEXTS = 4  # a word seen in fewer training texts has no vector of its own
THRESHOLD = 0.3
TRAINING_BYTES = 8 << 20
TOGETHER = 2048  # windows that are read side by side

_LETTER = np.zeros(256, bool)
_LETTER[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True
_LOWER = np.arange(256, dtype=np.uint64)
_LOWER[65:91] += np.uint64(32)


@dataclass
class Inputs:
    """The distinct words of some texts and the texts as windows over them."""

    words: np.ndarray  # hashes of the distinct words
    trigram_rows: np.ndarray  # rows of the trigram table, word after word
    trigram_bounds: np.ndarray
    windows: np.ndarray  # windows x WINDOW distinct-word numbers
    filled: np.ndarray  # windows x WINDOW, False behind the end of a text
    text: np.ndarray  # the text of each window


def inputs(raw: np.ndarray, bounds: np.ndarray) -> Inputs:
    """Cut texts into words (runs of letters and digits) and words into windows."""
    starts, ends = W.spans(_LETTER[raw], bounds)
    words, first, which = np.unique(
        W.hash_spans(raw, starts, ends, lower=True), return_index=True, return_inverse=True
    )
    counts = np.maximum(ends[first] - starts[first] - 2, 0)
    trigram_bounds = np.concatenate([[0], np.cumsum(counts)])
    at = np.repeat(starts[first] - trigram_bounds[:-1], counts) + np.arange(trigram_bounds[-1])
    letters = [_LOWER[raw[at + k]] << np.uint64(8 * k) for k in range(3)]
    trigram_rows = W.mix(letters[0] | letters[1] | letters[2]) % np.uint64(TRIGRAM_ROWS)

    word_bounds = np.searchsorted(starts, bounds)
    lengths = np.diff(word_bounds)
    per_text = np.where(lengths > 0, np.maximum(0, -(-(lengths - WINDOW) // STRIDE)) + 1, 0)
    text = np.repeat(np.arange(len(lengths)), per_text)
    order = np.arange(len(text)) - np.repeat(np.cumsum(per_text) - per_text, per_text)
    place = (word_bounds[:-1][text] + order * STRIDE)[:, None] + np.arange(WINDOW)
    filled = place < word_bounds[1:][text][:, None]
    windows = which[np.where(filled, place, 0)] if len(which) else np.zeros((0, WINDOW), np.int64)
    return Inputs(words, trigram_rows.astype(np.int64), trigram_bounds, windows, filled, text)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


class Network:
    """Parameters, scores and gradients of the network."""

    def __init__(self, known: np.ndarray, seed: int = 7):
        """``known``: sorted hashes of the words that get a vector of their own."""
        self.known = known
        rng = np.random.default_rng(seed)
        normal = lambda scale, *shape: (scale * rng.standard_normal(shape)).astype(np.float32)
        self.p = {
            "word": np.zeros((len(known) + 1, WIDTH), np.float32),  # the last row stays zero
            "trigram": normal(0.05, TRIGRAM_ROWS, WIDTH),
            "into": normal(WIDTH**-0.5, WIDTH, 6 * HIDDEN),
            "bias": np.zeros(6 * HIDDEN, np.float32),
            "ahead": normal(HIDDEN**-0.5, HIDDEN, 3 * HIDDEN),
            "back": normal(HIDDEN**-0.5, HIDDEN, 3 * HIDDEN),
            "attend": normal(0.1, 2 * HIDDEN),
            "out": normal(0.3, 2 * HIDDEN),
            "level": np.full(1, -2, np.float32),
        }

    def word_rows(self, words: np.ndarray) -> np.ndarray:
        """Rows of the word table; the last one for all other words."""
        at = np.searchsorted(self.known, words)
        found = at < len(self.known)
        found[found] = self.known[at[found]] == words[found]
        return np.where(found, at, len(self.known))

    def vectors(self, x: Inputs) -> np.ndarray:
        """One input vector for each distinct word."""
        sums = self.p["word"][self.word_rows(x.words)]
        counts = np.diff(x.trigram_bounds)
        some = counts > 0
        if some.any():
            grams = self.p["trigram"][x.trigram_rows]
            sums[some] += np.add.reduceat(grams, x.trigram_bounds[:-1][some]) / counts[some, None]
        return sums

    def _read(self, fed: np.ndarray, windows: np.ndarray, filled: np.ndarray, way: str, keep: list | None) -> np.ndarray:
        """States of one direction, windows x WINDOW x HIDDEN."""
        inner, half = self.p[way], 0 if way == "ahead" else 1
        state = np.zeros((len(windows), HIDDEN), np.float32)
        states = np.empty((WINDOW, len(windows), HIDDEN), np.float32)
        for t in range(WINDOW) if way == "ahead" else reversed(range(WINDOW)):
            given, held = fed[half][windows[:, t]], state @ inner
            gates = _sigmoid(given[:, : 2 * HIDDEN] + held[:, : 2 * HIDDEN])
            update, reset = gates[:, :HIDDEN], gates[:, HIDDEN:]
            fresh = np.tanh(given[:, 2 * HIDDEN :] + reset * held[:, 2 * HIDDEN :])
            if keep is not None:
                keep.append((t, state, update, reset, fresh, held[:, 2 * HIDDEN :]))
            state = (state + update * (fresh - state)) * filled[:, t, None]
            states[t] = state
        return states

    def feed(self, vectors: np.ndarray) -> np.ndarray:
        """What each distinct word adds to the gates, for both directions."""
        into, bias = np.hsplit(self.p["into"], 2), np.split(self.p["bias"], 2)
        return np.stack([vectors @ m + b for m, b in zip(into, bias, strict=True)])

    def windows(
        self, x: Inputs, pick: np.ndarray | slice = slice(None), keep: dict | None = None, fed: np.ndarray | None = None
    ) -> np.ndarray:
        """The log-odds of each picked window; ``fed`` may hold what ``feed`` gives for ``x``."""
        if fed is None:
            vectors = self.vectors(x)
            fed = self.feed(vectors)
        windows, filled = x.windows[pick], x.filled[pick]
        steps = {"ahead": [], "back": []} if keep is not None else {"ahead": None, "back": None}
        states = np.concatenate([self._read(fed, windows, filled, way, steps[way]) for way in steps], axis=2)
        weight = np.where(filled.T, states @ self.p["attend"], -np.inf)
        weight = np.exp(weight - weight.max(0, initial=-1e30))
        weight /= np.maximum(weight.sum(0), 1e-30)
        pooled = np.einsum("tn,tnh->nh", weight, states)
        if keep is not None:
            keep.update(vectors=vectors, windows=windows, filled=filled, steps=steps, states=states, weight=weight, pooled=pooled)
        return pooled @ self.p["out"] + self.p["level"]

    def all_windows(self, x: Inputs) -> np.ndarray:
        """The log-odds of every window, some at a time so that the states stay in the cache."""
        fed = self.feed(self.vectors(x))
        return np.concatenate(
            [self.windows(x, slice(k, k + TOGETHER), fed=fed) for k in range(0, max(1, len(x.text)), TOGETHER)]
        )

    def gradient(self, x: Inputs, pick: np.ndarray, slope: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients for ``slope``, the loss's derivative by each picked window's log-odds.

        The word and trigram tables get theirs as (rows, values).
        """
        kept: dict = {}
        self.windows(x, pick, kept)
        states, weight, windows = kept["states"], kept["weight"], kept["windows"]
        p, g = self.p, {}
        g["level"], g["out"] = slope.sum(keepdims=True), kept["pooled"].T @ slope
        d_pooled = slope[:, None] * p["out"]
        d_weight = np.einsum("nh,tnh->tn", d_pooled, states)
        d_weight = weight * (d_weight - (weight * d_weight).sum(0))
        g["attend"] = np.einsum("tn,tnh->h", d_weight, states)
        d_states = weight[:, :, None] * d_pooled + d_weight[:, :, None] * p["attend"]
        d_fed = np.zeros((len(kept["vectors"]), 6 * HIDDEN), np.float32)
        order = np.argsort(windows.T, axis=None, kind="stable")
        used, first = np.unique(windows.T.ravel()[order], return_index=True)
        for way, half in (("ahead", 0), ("back", 1)):
            inner, after = p[way], np.zeros((len(windows), HIDDEN), np.float32)
            g[way], d_given = np.zeros_like(inner), np.empty((WINDOW, len(windows), 3 * HIDDEN), np.float32)
            for t, state, update, reset, fresh, held in reversed(kept["steps"][way]):
                d = (after + d_states[t, :, half * HIDDEN : (half + 1) * HIDDEN]) * kept["filled"][:, t, None]
                d_fresh = d * update * (1 - fresh**2)
                d_update = d * (fresh - state) * update * (1 - update)
                d_reset = d_fresh * held * reset * (1 - reset)
                d_held = np.concatenate([d_update, d_reset, d_fresh * reset], 1)
                g[way] += state.T @ d_held
                after = d * (1 - update) + d_held @ inner.T
                d_given[t] = np.concatenate([d_update, d_reset, d_fresh], 1)
            columns = slice(half * 3 * HIDDEN, (half + 1) * 3 * HIDDEN)
            d_fed[used, columns] = np.add.reduceat(d_given.reshape(-1, 3 * HIDDEN)[order], first)
        g["bias"], g["into"] = d_fed.sum(0), kept["vectors"][used].T @ d_fed[used]
        d_vectors = d_fed[used] @ p["into"].T
        rows = self.word_rows(x.words[used])
        g["word"] = (rows[rows < len(self.known)], d_vectors[rows < len(self.known)])
        counts = np.diff(x.trigram_bounds)[used]
        first = np.cumsum(counts) - counts
        at = np.repeat(x.trigram_bounds[used] - first, counts) + np.arange(counts.sum())
        g["trigram"] = (x.trigram_rows[at], np.repeat(d_vectors / np.maximum(counts, 1)[:, None], counts, axis=0))
        return g


def top_windows(scores: np.ndarray, text: np.ndarray, n: int) -> np.ndarray:
    """Each text's highest window score; minus infinity for a text without words."""
    best = np.full(n, -np.inf)
    np.maximum.at(best, text, scores)
    return best


def shared_words(parts: list[Inputs], min_texts: int = MIN_TEXTS) -> np.ndarray:
    """Sorted hashes of the words that occur in ``min_texts`` texts or more."""
    found = [np.zeros(0, np.uint64)]
    for x in parts:
        text = np.broadcast_to(x.text[:, None], x.windows.shape)[x.filled]
        pairs = np.unique(text.astype(np.int64) * (len(x.words) + 1) + x.windows[x.filled])
        found.append(x.words[pairs % (len(x.words) + 1)])
    words, counts = np.unique(np.concatenate(found), return_counts=True)
    return words[counts >= min_texts]


def train(column: pa.Array, toxic: np.ndarray, turns: int = 12, rate: float = 0.05, seed: int = 7) -> Network:
    """Fit a network to texts with labels 0 and 1.

    A label tells that some window is toxic, not which.  The first turns therefore use up to
    eight windows of every text with its label; later ones only each text's highest window.
    Few texts are gone through more often.
    """
    rng = np.random.default_rng(seed)
    raw, bounds = W.utf8_columns(column)
    parts = [(inputs(raw[bounds[a] : bounds[b]], bounds[a : b + 1] - bounds[a]), toxic[a:b]) for a, b in W.row_blocks(bounds, 1 << 17)]
    net = Network(shared_words([x for x, _ in parts]), seed)
    turns = max(turns, min(40, 12_000 // max(1, len(toxic))))
    squares = {k: np.full((len(v), 1) if k in ("word", "trigram") else v.shape, 1e-6, np.float32) for k, v in net.p.items()}
    for turn in range(turns):
        step = rate / (1 + turn / 4)
        for part in rng.permutation(len(parts)):
            x, truth = parts[part]
            if not len(x.text):
                continue
            if turn < turns // 4:
                order = np.lexsort((rng.random(len(x.text)), x.text))
                sizes = np.bincount(x.text)
                pick = order[np.arange(len(order)) - np.repeat(np.cumsum(sizes) - sizes, sizes) < 8]
                weight = 1 / np.minimum(sizes, 8)[x.text[pick]]
            else:
                scores = net.all_windows(x)
                order = np.lexsort((scores, x.text))
                pick = order[np.append(x.text[order[1:]] != x.text[order[:-1]], True)]
                weight = np.ones(len(pick))
            for some in np.array_split(rng.permutation(len(pick)), 1 + len(pick) // 64):
                rows = pick[some]
                slope = (_sigmoid(net.windows(x, rows)) - truth[x.text[rows]]) * weight[some]
                found = net.gradient(x, rows, (slope / max(1.0, weight[some].sum())).astype(np.float32))
                for name, slopes in found.items():
                    if isinstance(slopes, tuple):
                        rows_of, which = np.unique(slopes[0], return_inverse=True)
                        values = np.zeros((len(rows_of), WIDTH), np.float32)
                        np.add.at(values, which, slopes[1])
                        squares[name][rows_of] += (values**2).mean(1, keepdims=True)
                        net.p[name][rows_of] -= step * values / np.sqrt(squares[name][rows_of])
                    else:
                        squares[name] += slopes**2
                        net.p[name] -= step * slopes / np.sqrt(squares[name])
    return net


def fit(docs: DataFrame, labels: DataFrame, max_bytes: int = TRAINING_BYTES) -> Network:
    """Learn from labelled texts (doc_id, toxic 0 or 1) of ``max_bytes`` in all at most.

    Null labels and texts are left out.  Without any labelled text the network stays as it
    begins and calls nothing toxic.
    """
    known = labels.where(F.col("toxic").isNotNull()).groupBy("doc_id").agg(F.max("toxic").alias("_rh_toxic"))
    sample = labelled_texts(docs, known, max_bytes)
    table = sample.toArrow().sort_by([("doc_id", "ascending"), ("text", "ascending")]).combine_chunks()
    return train(table["text"], table["_rh_toxic"].to_numpy().astype(np.float32))


def score(docs: DataFrame, net: Network) -> DataFrame:
    """All columns of ``docs`` and ``toxicity``, 0 to 1, from the text alone.

    A null text or one without letters scores 0.  A column that is already named
    ``toxicity`` is replaced.
    """
    docs = docs.drop("toxicity")
    schema = W.schema_with(docs, "toxicity double")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = np.zeros(batch.num_rows)
            raw, bounds = W.utf8_columns(batch["text"])
            for row, last in W.row_blocks(bounds):
                x = inputs(raw[bounds[row] : bounds[last]], bounds[row : last + 1] - bounds[row])
                scores[row:last] = _sigmoid(np.maximum(top_windows(net.all_windows(x), x.text, last - row), -700))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], [*batch.schema.names, "toxicity"])

    return docs.mapInArrow(W.tidy(run), schema)
