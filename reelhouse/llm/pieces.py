"""Encoding texts into SentencePiece pieces and back, many words at a time.

The vocabulary's pieces form an Aho-Corasick automaton over bytes.  One pass over the
bytes finds every piece that ends at each position by following the automaton's output
links, and keeps one of them; walking back gives the pieces of the text.  In a vocabulary
of merges that is the piece which merging in order leaves there after the piece before it,
in any other the last piece of the highest total score.  Characters without a piece fall back to the vocabulary's byte pieces, so
every text can be restored exactly.

No piece of a usual vocabulary joins the end of a word to the next space, so texts are cut
there and each distinct word of a block is solved once, all of them side by side in numpy.
Long runs without a blank, as in encoded data or Chinese text, are cut into parts as well.
Pieces stand in the order of merges exactly when every two neighbours do, so only borders
where two parts do not fit are solved again, with more text around them each time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.llm import words as W

SPACE = "▁"  # stands for a space inside pieces
BLOCK_BYTES = 4 << 20
CELLS = 4 << 20  # positions that are solved side by side
PART_BYTES = 128  # of a long word that are solved in step
WIDEST = 8192  # text around a border that does not fit, before the whole word is solved again
ENCODED = "doc_id long, n_pieces long, pieces array<int>, restored boolean"


@dataclass(frozen=True)
class Vocabulary:
    """Pieces as bytes (a space for the space mark), their scores, and the byte pieces' ids."""

    pieces: tuple[bytes, ...]
    scores: tuple[float, ...]
    usable: tuple[bool, ...]
    byte_ids: tuple[int, ...]
    merges: bool  # scores are the order of merges, not log probabilities


def read_vocabulary(path: str) -> Vocabulary:
    """Read a SentencePiece model file that has byte pieces and keeps white space as it is."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    size = model.get_piece_size()
    byte_ids = {int(model.id_to_piece(i)[3:5], 16): i for i in range(size) if model.is_byte(i)}
    if len(byte_ids) != 256:
        raise ValueError(f"{path} has no piece for some bytes, so not every text could be restored")
    of_byte = {i: bytes([b]) for b, i in byte_ids.items()}
    scores = [model.get_score(i) for i in range(size)]
    special = [model.is_control(i) or model.is_unknown(i) or model.is_unused(i) for i in range(size)]
    return Vocabulary(
        tuple(b"" if special[i] else of_byte.get(i) or model.id_to_piece(i).replace(SPACE, " ").encode() for i in range(size)),
        tuple(scores),
        tuple(not special[i] and i not in of_byte for i in range(size)),
        tuple(byte_ids[b] for b in range(256)),
        all(score.is_integer() for score in scores),
    )


class Merges:
    """Which piece can stand after which when neighbours are merged in the vocabulary's order."""

    def __init__(self, vocabulary: Vocabulary):
        own = {p.decode(): i for i, p in enumerate(vocabulary.pieces) if vocabulary.usable[i]}
        order = {p: 1 - vocabulary.scores[i] for p, i in own.items()}
        self.size = len(vocabulary.pieces)
        self.rank = np.zeros(self.size, np.int64)  # 0 for single characters and bytes
        self.left, self.right = np.arange(self.size), np.arange(self.size)
        pairs = {}
        for piece, i in own.items():
            if len(piece) == 1:
                continue
            self.rank[i] = order[piece]
            for k in range(1, len(piece)):
                if piece[:k] in own and piece[k:] in own:
                    pairs[own[piece[:k]] * self.size + own[piece[k:]]] = order[piece]
            parts = list(piece)
            while len(parts) > 2:
                ranks = [order.get(a + b, np.inf) for a, b in zip(parts, parts[1:])]
                k = ranks.index(min(ranks))
                if ranks[k] == np.inf:
                    break
                parts[k : k + 2] = [parts[k] + parts[k + 1]]
            if len(parts) == 2 and parts[0] in own and parts[1] in own:
                self.left[i], self.right[i] = own[parts[0]], own[parts[1]]
            else:
                self.rank[i] = -1  # no order of merges makes this piece
        self.keys = np.array(sorted(pairs), np.int64)
        self.made = np.array([pairs[k] for k in self.keys.tolist()], np.int64)

    def allow(self, before: np.ndarray, piece: np.ndarray) -> np.ndarray:
        """Whether merging the text of both leaves exactly these two pieces.

        Undoes the merges next to the border from the last to the first.  None may leave two
        neighbours there that would have merged sooner.
        """
        out = (self.rank[piece] >= 0) & (self.rank[before] >= 0)
        if not len(self.keys):
            return out
        at = np.flatnonzero(out)
        a, b = before[at].astype(np.int64), piece[at].astype(np.int64)
        limit = np.full(len(at), np.iinfo(np.int64).max)
        while len(at):
            key = a * self.size + b
            found = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            merged = (self.keys[found] == key) & (self.made[found] < limit)
            out[at[merged]] = False
            rank_a, rank_b = self.rank[a], self.rank[b]
            more = ~merged & ((rank_a > 0) | (rank_b > 0))
            at, a, b, rank_a, rank_b = at[more], a[more], b[more], rank_a[more], rank_b[more]
            first = rank_a > rank_b  # of equal merges the left one came first
            limit = np.where(first, rank_a, rank_b + 1)
            a, b = np.where(first, self.right[a], a), np.where(first, b, self.left[b])
        return out


class Automaton:
    """The pieces' trie with failure transitions filled in, and its output links."""

    def __init__(self, vocabulary: Vocabulary):
        self.score = np.array(vocabulary.scores)
        self.merges = Merges(vocabulary) if vocabulary.merges else None
        self.byte_ids = np.array(vocabulary.byte_ids, np.int32)
        self.length = np.array([len(p) for p in vocabulary.pieces], np.int64)
        self.text = np.frombuffer(b"".join(vocabulary.pieces), np.uint8)
        self.text_start = np.concatenate([[0], np.cumsum(self.length)])
        own = [(p, i) for i, p in enumerate(vocabulary.pieces) if vocabulary.usable[i]]
        #: Words can be solved apart when no piece has a space after another character.
        self.by_word = not any(b" " in p.lstrip(b" ") for p, _ in own)
        #: Any piece is better than bytes, so bytes appear only where nothing else fits.
        self.byte_score = 10 * min(-1.0, float(self.score.min()))
        children: list[dict[int, int]] = [{}]
        piece = [-1]
        for text, i in own:
            node = 0
            for byte in text:
                if byte not in children[node]:
                    children[node][byte] = len(children)
                    children.append({})
                    piece.append(-1)
                node = children[node][byte]
            piece[node] = i
        self.piece = np.array(piece, np.int32)
        used = sorted({b for p, _ in own for b in p})
        self.letter = np.zeros(256, np.int64)
        self.letter[used] = np.arange(1, len(used) + 1)
        self.letters = len(used) + 1
        self.next = np.zeros((len(children), self.letters), np.int32)
        fail = np.zeros(len(children), np.int64)
        self.link = np.zeros(len(children), np.int32)  # the next shorter piece ending here
        queue = [0]
        for node in queue:
            if node:
                self.next[node] = self.next[fail[node]]
                self.link[node] = fail[node] if piece[fail[node]] >= 0 else self.link[fail[node]]
            for byte, child in children[node].items():
                if node:
                    fail[child] = self.next[fail[node], self.letter[byte]]
                queue.append(child)
            for byte, child in children[node].items():
                self.next[node, self.letter[byte]] = child
        self.first = np.where(self.piece >= 0, np.arange(len(piece)), self.link).astype(np.int32)
        self.next = self.next.ravel()


_automata: dict[Vocabulary, Automaton] = {}


def automaton(vocabulary: Vocabulary) -> Automaton:
    """Built once in each Python worker."""
    if vocabulary not in _automata:
        _automata.clear()
        _automata[vocabulary] = Automaton(vocabulary)
    return _automata[vocabulary]


def best_pieces(auto: Automaton, raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(piece ids, offsets): the best pieces of each byte range, one range after another."""
    long = (ends - starts > 2 * PART_BYTES) & (auto.merges is not None)
    short, long = np.flatnonzero(~long), np.flatnonzero(long)
    long = long[np.argsort(starts[long])]
    counts = np.zeros(len(starts), np.int64)
    ids, counts[short] = _side_by_side(auto, raw, starts[short], ends[short])
    long_ids, counts[long] = _in_parts(auto, raw, starts[long], ends[long])
    offsets = np.concatenate([[0], np.cumsum(counts)])
    out = np.empty(int(offsets[-1]), np.int32)
    out[_ranges(offsets[short], counts[short])] = ids
    out[_ranges(offsets[long], counts[long])] = long_ids
    return out, offsets


def _side_by_side(auto: Automaton, raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(piece ids, number per range), ranges of like length together."""
    lengths = ends - starts
    order = np.argsort(-lengths, kind="stable")
    found: list[np.ndarray] = [np.zeros(0, np.int32)]
    counts = np.zeros(len(starts), np.int64)
    row = 0
    while row < len(order):
        group = order[row : row + max(1, CELLS // (int(lengths[order[row]]) + 1))]
        ids, counts[group] = _solve(auto, raw, starts[group], lengths[group])
        found.append(ids)
        row += len(group)
    offsets = np.concatenate([[0], np.cumsum(counts)])
    out = np.empty(int(offsets[-1]), np.int32)
    out[_ranges(offsets[:-1][order], counts[order])] = np.concatenate(found)
    return out, counts


def _in_parts(auto: Automaton, raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(piece ids, number per range) of long ranges in ascending order."""
    if not len(starts):
        return np.zeros(0, np.int32), np.zeros(0, np.int64)
    lengths = ends - starts
    edges = _ranges(np.zeros(len(starts), np.int64), -(-lengths // PART_BYTES)) * PART_BYTES
    edges += np.repeat(starts, -(-lengths // PART_BYTES))
    edges = edges[(raw[edges] & 0xC0 != 0x80) | np.isin(edges, starts)]  # never inside a character
    stops = np.minimum(np.append(edges[1:], ends[-1]), ends[np.searchsorted(starts, edges, side="right") - 1])
    ids, counts = _side_by_side(auto, raw, edges, stops)
    at = np.repeat(edges, counts) + _within(auto.length[ids], counts)
    borders, width = np.setdiff1d(edges, starts), PART_BYTES
    while True:
        right = np.searchsorted(at, borders)
        wrong = borders[~auto.merges.allow(ids[right - 1], ids[right])]
        if not len(wrong):
            return ids, np.diff(np.append(np.searchsorted(at, starts), len(at)))
        word = np.searchsorted(starts, wrong, side="right") - 1
        low = at[np.searchsorted(at, np.maximum(wrong - width, starts[word]), side="right") - 1]
        place = np.searchsorted(at, wrong + width)
        high = np.minimum(np.where(place < len(at), at[np.minimum(place, len(at) - 1)], ends[-1]), ends[word])
        apart = np.append(True, low[1:] >= high[:-1])
        low, high = low[apart], high[np.append(apart[1:], True)]
        new, counts = _side_by_side(auto, raw, low, high)
        region = np.searchsorted(low, at, side="right") - 1
        kept = (region < 0) | (at >= high[region])
        at = np.concatenate([at[kept], np.repeat(low, counts) + _within(auto.length[new], counts)])
        ids = np.concatenate([ids[kept], new])
        order = np.argsort(at, kind="stable")
        at, ids = at[order], ids[order]
        borders, width = np.setdiff1d(np.union1d(low, high), np.union1d(starts, ends)), 4 * width if width < WIDEST else len(raw)


def _within(lengths: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Where each piece starts in its own range."""
    sums = np.concatenate([[0], np.cumsum(lengths)])
    return sums[:-1] - np.repeat(sums[np.cumsum(counts) - counts], counts)


def _ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The positions start, start + 1, ... of each range, one range after another."""
    ends = np.cumsum(counts)
    return np.repeat(starts - (ends - counts), counts) + np.arange(int(ends[-1]) if len(ends) else 0)


def _solve(auto: Automaton, raw: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Best pieces of ranges that are sorted from long to short, all ranges in step."""
    n, longest = len(starts), int(lengths[0])
    best = np.full((longest + 1) * n, -np.inf)
    best[:n] = 0
    back = np.empty((longest + 1) * n, np.int32)
    state = np.zeros(n, np.int64)
    active = n - np.searchsorted(lengths[::-1], np.arange(longest), side="right")
    columns = np.arange(n)
    for at in range(longest):
        m = int(active[at])
        byte = raw[starts[:m] + at]
        state = auto.next[state[:m] * auto.letters + auto.letter[byte]].astype(np.int64)
        here = (at + 1) * n
        score, choice = best[at * n : at * n + m] + auto.byte_score, auto.byte_ids[byte]
        node, column = auto.first[state], columns[:m]
        while True:
            live = np.flatnonzero(node)
            if not len(live):
                break
            node, column = node[live], column[live]
            piece = auto.piece[node]
            if auto.merges:
                start = at + 1 - auto.length[piece]
                fits = start == 0
                later = np.flatnonzero(~fits)
                fits[later] = auto.merges.allow(back[start[later] * n + column[later]], piece[later])
                fits &= auto.merges.rank[piece] >= 0
                choice[column[fits]] = piece[fits]
                node, column = auto.link[node[~fits]], column[~fits]
                continue
            reach = best[(at + 1 - auto.length[piece]) * n + column] + auto.score[piece]
            better = reach > score[column]
            score[column[better]] = reach[better]
            choice[column[better]] = piece[better]
            node = auto.link[node]
        best[here : here + m] = score
        back[here : here + m] = choice
    place, column, steps = lengths.copy(), columns, []
    while True:
        live = np.flatnonzero(place)
        if not len(live):
            break
        place, column = place[live], column[live]
        piece = back[place * n + column]
        steps.append((column, piece))
        place = place - auto.length[piece]
    counts = np.bincount(np.concatenate([c for c, _ in steps]), minlength=n) if steps else np.zeros(n, np.int64)
    last = np.cumsum(counts) - 1
    out = np.empty(int(counts.sum()), np.int32)
    for k, (column, piece) in enumerate(steps):
        out[last[column] - k] = piece
    return out, counts


def encode_column(auto: Automaton, column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(piece ids, offsets per text, restored per text) for blocks of a text column.

    A text starts with one added space, as the vocabulary expects; an empty text has no
    pieces.  ``restored`` is the result of decoding the pieces and comparing all bytes.
    """
    raw, bounds = W.utf8_columns(column)
    for row, last in W.row_blocks(bounds, BLOCK_BYTES):
        sizes = np.diff(bounds[row : last + 1])
        some = sizes > 0
        own = np.concatenate([[0], np.cumsum(sizes + some)])
        text = np.full(int(own[-1]), 0x20, np.uint8)
        text[_ranges(own[:-1] + some, sizes)] = raw[bounds[row] : bounds[last]]
        if auto.by_word:
            blank = text == 0x20
            begins = blank.copy()
            begins[1:] &= ~blank[:-1]
            begins[own[:-1][some]] = True
            starts = np.flatnonzero(begins)
        else:
            starts = own[:-1][some]
        ends = np.append(starts[1:], len(text)) if len(starts) else starts
        _, first, which = np.unique(W.hash_spans(text, starts, ends), return_index=True, return_inverse=True)
        ids, offsets = best_pieces(auto, text, starts[first], ends[first])
        counts = np.diff(offsets)[which]
        pieces = ids[_ranges(offsets[which], counts)]
        piece_bounds = np.concatenate([[0], np.cumsum(counts)])[np.searchsorted(starts, own)]
        yield pieces, piece_bounds, _restored(auto, pieces, piece_bounds, text, own)


def decode_bytes(auto: Automaton, pieces: np.ndarray) -> np.ndarray:
    """The bytes that pieces stand for, the added leading space included."""
    return auto.text[_ranges(auto.text_start[pieces], auto.length[pieces])]


def _restored(auto: Automaton, pieces: np.ndarray, piece_bounds: np.ndarray, text: np.ndarray, own: np.ndarray) -> np.ndarray:
    ends = np.concatenate([[0], np.cumsum(auto.length[pieces])])[piece_bounds]
    same = ends == own
    if not same.all():
        return same[1:] & same[:-1]
    wrong = np.concatenate([[0], np.cumsum(decode_bytes(auto, pieces) != text)])
    return wrong[own[1:]] == wrong[own[:-1]]


def encode(docs: DataFrame, model_path: str) -> DataFrame:
    """doc_id, n_pieces, pieces and restored of every row.

    A null or empty text has no pieces.  ``pieces`` are the model's own ids, without
    begin or end marks; ``restored`` tells that they decode to the text byte for byte.
    """
    vocabulary = read_vocabulary(model_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        auto = automaton(vocabulary)
        for batch in batches:
            row = 0
            for pieces, bounds, restored in encode_column(auto, batch["text"]):
                ids = batch["doc_id"].slice(row, len(restored))
                row += len(restored)
                lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(pieces, pa.int32()))
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array(np.diff(bounds), pa.int64()), lists, pa.array(restored)],
                    ["doc_id", "n_pieces", "pieces", "restored"],
                )

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, ENCODED)


def decode(encoded: DataFrame, model_path: str) -> DataFrame:
    """doc_id and text of encoded rows; null pieces give an empty text."""
    vocabulary = read_vocabulary(model_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        auto = automaton(vocabulary)
        for batch in batches:
            texts = []
            for ids in batch["pieces"]:
                pieces = np.array(ids.as_py() or [], np.int64)
                texts.append(decode_bytes(auto, pieces).tobytes()[1:].decode("utf-8", "replace"))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(texts, pa.string())], ["doc_id", "text"])

    return encoded.select("doc_id", "pieces").mapInArrow(run, "doc_id long, text string")
