"""Which lines of a text are content and which are boilerplate, by a linear-chain model.

Every line gets a few measures of its words.  A conditional random field with two labels
scores a line by them and by the label of the line before; Viterbi decoding picks the best
labels of a whole text, and the share of words in content lines decides whether the text
stays.  Plain repetition and length rules come before that verdict.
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

MIN_WORDS = 20
REPEAT_WINDOW = 8
MAX_REPEAT_PERCENT = 30
MIN_CONTENT_SHARE = 0.5
TRAINING_BYTES = 8 << 20

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True
_STOP = np.zeros(256, bool)
_STOP[list(b".,;:?!")] = True
_DIGIT = np.zeros(256, bool)
_DIGIT[48:58] = True
_UPPER = np.zeros(256, bool)
_UPPER[65:91] = True
_LEAD = np.ones(256, bool)
_LEAD[0x80:0xC0] = False

MEASURES = (
    "bias", "log_words", "word_length", "symbols", "stops", "bangs", "digits", "capitals",
    "same_as_last_word", "repeats_earlier_line", "in_repeated_window", "last_line",
)
COUNTS = "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


def _per_range(marks: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of ``marks`` between neighbouring bounds."""
    return np.diff(np.concatenate([[0], np.cumsum(marks, dtype=np.int64)])[bounds])


def _seen_before(keys: np.ndarray) -> np.ndarray:
    """True where an earlier element has the same key."""
    order = np.argsort(keys, kind="stable")
    again = np.zeros(len(keys), bool)
    again[order[1:]] = keys[order[1:]] == keys[order[:-1]]
    return again


def _in_repeats(words: np.ndarray, block: W.Block, size: int) -> np.ndarray:
    """Marks words of any ``size``-word window that occurs at least twice in its text."""
    covered = np.zeros(len(words) + 1, np.int64)
    at = np.flatnonzero(W.window_starts(block.word_bounds, size)[: max(0, len(words) - size + 1)])
    keys = W.shingle_hashes(words, size)[at] ^ W.mix(block.text_of_word()[at])
    order = np.argsort(keys)
    same = keys[order[1:]] == keys[order[:-1]]
    repeated = np.zeros(len(at), bool)
    repeated[order[1:][same]] = True
    repeated[order[:-1][same]] = True
    covered[at[repeated]] += 1
    np.add.at(covered, at[repeated] + size, -1)
    return np.cumsum(covered[:-1]) > 0


@dataclass
class Lines:
    """The lines with words of a block's texts."""

    bounds: np.ndarray  # offsets of the texts among the lines
    words: np.ndarray
    measures: np.ndarray  # one row of MEASURES for each line
    counts: dict[str, np.ndarray]  # the texts' plain counts


def measure(block: W.Block) -> Lines:
    raw, word_hash = block.raw, W.hash_spans(block.raw, block.starts, block.ends)
    breaks = np.flatnonzero(raw == 10)
    edges = np.unique(np.concatenate([block.bounds, breaks, breaks + 1]))  # a line break stands alone
    starts, ends = edges[:-1], edges[1:]
    word_at = np.searchsorted(block.starts, edges)
    filled = np.diff(word_at) > 0
    starts, ends, first, last = starts[filled], ends[filled], word_at[:-1][filled], word_at[1:][filled]
    line_bounds = np.searchsorted(starts, block.bounds)
    text_of_line = np.repeat(np.arange(block.n), np.diff(line_bounds))
    again = _seen_before(W.hash_spans(raw, starts, ends) ^ W.mix(text_of_line))
    repeats = _in_repeats(word_hash, block, REPEAT_WINDOW)
    inside = np.zeros(len(raw) + 1, np.int8)
    inside[block.starts] += 1
    inside[block.ends[block.ends < len(raw)]] -= 1
    letters = (np.cumsum(inside[:-1], dtype=np.int8) > 0) & _LEAD[raw] if len(raw) else np.zeros(0, bool)
    same_word = np.zeros(len(word_hash), bool)
    same_word[1:] = word_hash[1:] == word_hash[:-1]

    def of_lines(marks: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(marks, dtype=np.int64)])
        return sums[ends] - sums[starts]

    def of_words(marks: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(marks, dtype=np.int64)])
        return sums[last] - sums[first]

    n_words, n_letters = last - first, of_lines(letters)
    closing = np.zeros(len(starts), bool)
    closing[line_bounds[1:][np.diff(line_bounds) > 0] - 1] = True
    measures = np.stack(
        [
            np.ones(len(starts)),
            np.log1p(n_words) / 4,
            n_letters / n_words / 8,
            of_lines(_SYMBOL[raw]) / n_words,
            of_lines(_STOP[raw]) / n_words,
            of_lines(raw == 33) / n_words,
            of_lines(_DIGIT[raw]) / n_letters,
            of_lines(_UPPER[raw]) / n_letters,
            of_words(same_word) / n_words,
            again,
            of_words(repeats) / n_words,
            closing,
        ],
        axis=1,
    )
    counts = {
        "n_words": np.diff(block.word_bounds),
        "word_chars": _per_range(letters, block.bounds),
        "n_symbols": _per_range(_SYMBOL[raw], block.bounds),
        "n_dup_lines": _per_range(again, line_bounds),
        "n_repeat_words": _per_range(repeats, block.word_bounds),
    }
    return Lines(line_bounds, n_words, measures, counts)


def _in_step(bounds: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(sequences, elements) at step 0, 1, ...: the sequences that are that long."""
    lengths = np.diff(bounds)
    order = np.argsort(-lengths, kind="stable")
    lengths, starts = lengths[order], bounds[:-1][order]
    for step in range(int(lengths[0]) if len(lengths) else 0):
        alive = len(lengths) - int(np.searchsorted(lengths[::-1], step, side="right"))
        yield order[:alive], starts[:alive] + step


@dataclass(frozen=True)
class Field:
    """Weights of the two labels (0 boilerplate, 1 content) and of label pairs."""

    weights: np.ndarray  # measures x 2
    pairs: np.ndarray  # label before x label

    def label(self, lines: Lines) -> np.ndarray:
        """Viterbi: the best label of every line."""
        own = lines.measures @ self.weights
        score = np.zeros((len(lines.bounds) - 1, 2))
        came = np.zeros((len(own), 2), np.int8)
        steps = list(_in_step(lines.bounds))
        for k, (text, line) in enumerate(steps):
            if k:
                paths = score[text][:, :, None] + self.pairs
                came[line] = paths.argmax(1)
                score[text] = paths.max(1) + own[line]
            else:
                score[text] = own[line]
        label = np.zeros(len(own), np.int8)
        best = score.argmax(1).astype(np.int8)
        for text, line in reversed(steps):
            label[line] = best[text]
            best[text] = came[line, best[text]]
        return label


def train(measures: np.ndarray, bounds: np.ndarray, labels: np.ndarray, rounds: int = 150, rate: float = 0.5) -> Field:
    """Raise the labels' conditional log-likelihood by gradient steps (forward-backward, Adam)."""
    weights, pairs = np.zeros((measures.shape[1], 2)), np.zeros((2, 2))
    steps = list(_in_step(bounds))
    truth = np.eye(2)[labels]
    linked = np.ones(len(labels), bool)
    linked[bounds[:-1][np.diff(bounds) > 0]] = False
    at = np.flatnonzero(linked)
    seen_pairs = np.zeros((2, 2))
    np.add.at(seen_pairs, (labels[at - 1], labels[at]), 1)
    moment = [np.zeros((len(weights) + 2, 2)), np.zeros((len(weights) + 2, 2))]
    for turn in range(1, rounds + 1):
        own = measures @ weights
        ahead, behind = np.zeros_like(own), np.zeros_like(own)
        for k, (_, line) in enumerate(steps):
            ahead[line] = own[line]
            if k:
                ahead[line] += np.logaddexp.reduce(ahead[line - 1][:, :, None] + pairs, axis=1)
        for (_, line) in reversed(steps[1:]):
            behind[line - 1] = np.logaddexp.reduce(pairs + (own[line] + behind[line])[:, None, :], axis=2)
        both = ahead + behind
        total = np.logaddexp(both[:, 0], both[:, 1])[:, None]
        each = truth - np.exp(both - total)
        two = ahead[at - 1][:, :, None] + pairs + (own[at] + behind[at])[:, None, :]
        slope = np.concatenate([measures.T @ each, seen_pairs - np.exp(two - total[at][:, :, None]).sum(0)])
        slope = slope / max(1, len(labels)) - 1e-4 * np.concatenate([weights, pairs])
        moment[0] = 0.9 * moment[0] + 0.1 * slope
        moment[1] = 0.99 * moment[1] + 0.01 * slope**2
        change = rate * (moment[0] / (1 - 0.9**turn)) / (np.sqrt(moment[1] / (1 - 0.99**turn)) + 1e-8) / np.sqrt(turn)
        weights, pairs = weights + change[:-2], pairs + change[-2:]
    return Field(weights, pairs)


def fit(docs: DataFrame, quality: DataFrame, max_bytes: int = TRAINING_BYTES) -> Field:
    """Learn from labelled texts (doc_id, quality 0 or 1) of ``max_bytes`` in all at most.

    A line counts as content when its text is a good one and as boilerplate when its text
    is a poor one.  Poor texts also hold ordinary lines; these occur far more often in good
    texts, so the model learns what sets the other lines apart.  Without labelled texts
    every line is content.
    """
    known = quality.where(F.col("quality").isNotNull()).groupBy("doc_id").agg(F.max("quality").alias("quality"))
    rows = labelled_texts(docs, known, max_bytes).select("text", "quality").toArrow().combine_chunks()
    good = rows["quality"].to_numpy().astype(np.int64)
    measures, bounds, labels = [np.zeros((0, len(MEASURES)))], [np.zeros(1, np.int64)], [np.zeros(0, np.int64)]
    for block in W.blocks(rows["text"]):
        lines = measure(block)
        measures.append(lines.measures)
        labels.append(np.repeat(good[block.first : block.first + block.n], np.diff(lines.bounds)))
        bounds.append(lines.bounds[1:] + bounds[-1][-1])
    if not sum(map(len, labels)):
        return Field(np.eye(len(MEASURES), 2, 1), np.zeros((2, 2)))
    return train(np.concatenate(measures), np.concatenate(bounds), np.concatenate(labels))


def judge(docs: DataFrame, model: Field, min_content_share: float = MIN_CONTENT_SHARE) -> DataFrame:
    """Plain counts, content share and verdict of every row.

    A null text has no words.  ``base_failed`` marks texts of fewer than 20 words or with
    over 30 % of their words in repeated 8-word windows; they are not kept.  Of the others,
    those whose content lines hold at least ``min_content_share`` of the words are.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in W.blocks(batch["text"]):
                lines = measure(block)
                content = _per_range(lines.words * model.label(lines), lines.bounds)
                n_words = lines.counts["n_words"]
                share = content / np.maximum(n_words, 1)
                failed = (n_words < MIN_WORDS) | (100 * lines.counts["n_repeat_words"] > MAX_REPEAT_PERCENT * n_words)
                columns = [batch["doc_id"].slice(block.first, block.n), *map(pa.array, lines.counts.values())]
                columns += [pa.array(failed), pa.array(~failed & (share >= min_content_share)), pa.array(share)]
                yield pa.RecordBatch.from_arrays(
                    columns, ["doc_id", *lines.counts, "base_failed", "kept", "content_share"]
                )

    schema = f"{COUNTS}, base_failed boolean, kept boolean, content_share double"
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, schema)
