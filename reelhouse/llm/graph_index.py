"""Nearest neighbours by inner product, through navigable small-world graphs.

Vectors are dealt into shards of about ``SHARD_ROWS``.  Each shard has a graph in layers: every
vector is in the lowest, one in ``LINKS`` also in the next, and so on.  A vector links to near ones
in several directions, so a search that starts at the top and always moves closer arrives at the
nearest within a few steps.  ``build`` stores the links as flat arrays of places in the
shard; ``search`` answers blocks of queries in every shard and merges what the shards found.

No task holds more than one shard and one block of queries, whatever the size of the table.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.llm import vectors as V
from reelhouse.operators.ids import ensure_checkpoint_dir

SHARD_ROWS = 8_192
QUERY_ROWS = 8_192
LINKS = 16  # links of a vector in each upper layer; twice as many in the lowest
CANDIDATES = 64  # near vectors among which links are chosen
BEAM = 96  # best vectors that a search keeps while it moves on
_STEP = 4  # vectors of the beam whose links are followed at once
_BLOCK = 256


def lifted(x: np.ndarray) -> np.ndarray:
    """Vectors with one more component that makes all of them as long as the longest.

    Among vectors of one length, the nearest by angle is the nearest by inner product.
    """
    squares = np.einsum("nd,nd->n", x, x, dtype=np.float64)
    more = np.sqrt(squares.max() - squares)
    return np.column_stack([x, more]).astype(np.float32)


def _top(near: np.ndarray, places: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Per row, the ``count`` places with the largest ``near``, largest first."""
    if near.shape[1] > count:
        some = np.argpartition(-near, count - 1, axis=1)[:, :count]
        near, places = np.take_along_axis(near, some, 1), np.take_along_axis(places, some, 1)
    order = np.argsort(-near, axis=1, kind="stable")
    return np.take_along_axis(near, order, 1), np.take_along_axis(places, order, 1)


def _spread(x: np.ndarray, near: np.ndarray, places: np.ndarray, count: int) -> np.ndarray:
    """Per row, up to ``count`` of ``places``: first those closer to the row than to any chosen one.

    Free slots go to the nearest of the rest.  Columns are sorted by ``near``; -inf marks none.
    """
    points = x[places]
    between = points @ points.transpose(0, 2, 1)
    closest = np.full(near.shape, -np.inf, np.float32)
    chosen = np.zeros(near.shape, bool)
    for c in range(near.shape[1]):
        take = (near[:, c] > closest[:, c]) & (chosen.sum(1) < count)
        chosen[:, c] = take
        np.maximum(closest, np.where(take[:, None], between[:, c], -np.inf), out=closest)
    order = np.argsort(~chosen, axis=1, kind="stable")[:, :count]
    return np.where(np.take_along_axis(near, order, 1) > -np.inf, np.take_along_axis(places, order, 1), -1)


def layer_links(x: np.ndarray, width: int) -> np.ndarray:
    """Links of every vector to others of its layer, -1 where it has fewer than ``width``.

    Vectors join one after another.  Each links to near ones that came before it, also to far ones
    while the layer is still sparse; then each chooses anew among these and those that link to it.
    """
    n = len(x)
    near, other = [], []
    for a in range(0, n, _BLOCK):
        b = min(a + _BLOCK, n)
        inner = x[a:b] @ x[:b].T
        inner[np.arange(b) >= np.arange(a, b)[:, None]] = -np.inf
        best, places = _top(inner, np.broadcast_to(np.arange(b), inner.shape), CANDIDATES)
        chosen = _spread(x, best, places, width // 2)
        chosen = np.pad(chosen, ((0, 0), (0, width // 2 - chosen.shape[1])), constant_values=-1)
        other.append(chosen)
        near.append(np.where(chosen >= 0, np.einsum("bcd,bd->bc", x[chosen], x[a:b]), -np.inf))
    forward, strength = np.concatenate(other), np.concatenate(near).astype(np.float32)
    start, end = np.repeat(np.arange(n), forward.shape[1]), forward.ravel()
    start, end, strength = (np.concatenate(v)[np.tile(end >= 0, 2)] for v in ((start, end), (end, start), (strength.ravel(),) * 2))
    order = np.lexsort((-strength, start))
    start, end, strength = start[order], end[order], strength[order]
    rank = np.arange(len(start)) - np.searchsorted(start, start)
    keep = rank < CANDIDATES + width
    places, inner = np.zeros((n, CANDIDATES + width), np.int64), np.full((n, CANDIDATES + width), -np.inf, np.float32)
    places[start[keep], rank[keep]], inner[start[keep], rank[keep]] = end[keep], strength[keep]
    return np.concatenate([_spread(x, inner[a : a + _BLOCK], places[a : a + _BLOCK], width) for a in range(0, n, _BLOCK)])


class Graph:
    """One shard's vectors and their links: ``flat`` holds those of the lowest layer, then of each upper one."""

    def __init__(self, x: np.ndarray, flat: np.ndarray, starts: np.ndarray) -> None:
        self.x, self.flat, self.starts = x, flat, starts
        self.levels = (np.diff(starts) - 2 * LINKS) // LINKS

    @classmethod
    def over(cls, x: np.ndarray) -> Graph:
        """The graph of vectors of equal length, in an order that does not depend on where they lie."""
        levels = np.floor(-np.log(1 - np.random.default_rng(1).random(len(x))) / np.log(LINKS)).astype(np.int64)
        starts = np.concatenate([[0], np.cumsum(2 * LINKS + LINKS * levels)])
        flat = np.full(starts[-1], -1, np.int32)
        for level in range(levels.max() + 1):
            width = LINKS if level else 2 * LINKS
            members = np.flatnonzero(levels >= level)
            links = layer_links(x[members], width)
            own = starts[members] + (LINKS * (level + 1) if level else 0)
            flat[own[:, None] + np.arange(links.shape[1])] = np.where(links >= 0, members[links], -1)
        return cls(x, flat, starts)

    def _linked(self, places: np.ndarray, level: int) -> np.ndarray:
        own = self.starts[places] + (LINKS * (level + 1) if level else 0)
        return self.flat[own[..., None] + np.arange(LINKS if level else 2 * LINKS)]

    def search(self, queries: np.ndarray, beam: int) -> np.ndarray:
        """Places of up to ``beam`` vectors near each query, -1 where there are fewer."""
        count = len(queries)
        at = np.full(count, int(np.argmax(self.levels)))
        best = queries @ self.x[at[0]]
        for level in range(int(self.levels.max()), 0, -1):
            moving = np.arange(count)
            while len(moving):
                linked = self._linked(at[moving], level)
                near = np.where(linked >= 0, np.einsum("qcd,qd->qc", self.x[linked], queries[moving]), -np.inf)
                first = near.argmax(1)
                top = near[np.arange(len(moving)), first]
                closer = top > best[moving]
                at[moving[closer]], best[moving[closer]] = linked[closer, first[closer]], top[closer]
                moving = moving[closer]
        places, near = np.full((count, beam), -1), np.full((count, beam), -np.inf, np.float32)
        places[:, 0], near[:, 0] = at, best
        followed, seen = np.zeros((count, beam), bool), np.zeros((count, len(self.x)), bool)
        seen[np.arange(count), at] = True
        moving = np.arange(count)
        while len(moving):
            rank = np.argsort(np.where(followed[moving], np.inf, -near[moving]), axis=1, kind="stable")[:, :_STEP]
            row = moving[:, None]
            going = ~followed[row, rank] & (places[row, rank] >= 0)
            moving, rank, going = moving[going.any(1)], rank[going.any(1)], going[going.any(1)]
            row = moving[:, None]
            followed[row, rank] = True
            linked = np.where(going[..., None], self._linked(np.maximum(places[row, rank], 0), 0), -1).reshape(len(moving), 2 * LINKS * rank.shape[1])
            linked.sort(axis=1)
            new = (linked >= 0) & ~seen[row, linked]
            new[:, 1:] &= linked[:, 1:] != linked[:, :-1]
            seen[np.broadcast_to(row, linked.shape)[new], linked[new]] = True
            found = np.where(new, np.einsum("qcd,qd->qc", self.x[linked], queries[moving]), -np.inf)
            all_near = np.column_stack([near[moving], found])
            some = np.argpartition(-all_near, beam - 1, axis=1)[:, :beam]
            near[moving] = np.take_along_axis(all_near, some, 1)
            places[moving] = np.take_along_axis(np.column_stack([places[moving], np.where(new, linked, -1)]), some, 1)
            followed[moving] = np.take_along_axis(np.column_stack([followed[moving], np.zeros(found.shape, bool)]), some, 1)
        return places


def _shard_graph(table: pa.Table) -> pa.Table:
    """The different vectors of one shard, each with the ids that have it and its links."""
    table = table.sort_by("id")
    raw, ids = V.matrix(table["vector"]), table["id"].to_numpy()
    _, first, which = np.unique(raw + 0, axis=0, return_index=True, return_inverse=True)
    turn = np.random.default_rng(0).permutation(len(first))  # ids in a row may belong together, so mix them
    raw, place = raw[first[turn]], np.argsort(turn)[which]
    graph = Graph.over(lifted(raw))
    edges = np.concatenate([[0], np.cumsum(np.bincount(place))])
    same = pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(ids[np.argsort(place, kind="stable")]))
    links = pa.ListArray.from_arrays(pa.array(graph.starts, pa.int32()), pa.array(graph.flat))
    keys = [pa.repeat(table[c][0], len(raw)) for c in ("dim", "shard")]
    return pa.table([*keys, pa.array(np.arange(len(raw)), pa.int32()), same, V.lists(raw), links], _INDEX_COLUMNS)


_INDEX_COLUMNS = ["dim", "shard", "place", "ids", "vector", "links"]


def _usable(rows: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    vector = F.col(vector_col)
    return V.one_per_id(rows.where(V.is_finite(vector) & F.exists(vector, lambda x: x != 0)), id_col, vector_col)


def build(rows: DataFrame, folder: str, id_col: str = "id", vector_col: str = "vector", shard_rows: int = SHARD_ROWS) -> DataFrame:
    """The index of all usable vectors of ``rows``, stored in ``folder``.

    Null vectors, zero vectors and those with null or non-finite components are left out, and so
    are rows without an id.  Vectors of different lengths go to different shards.
    """
    spark = rows.sparkSession
    _usable(rows, id_col, vector_col).write.parquet(f"{folder}/vectors")
    stored = spark.read.parquet(f"{folder}/vectors")
    shards = -(-stored.count() // shard_rows)
    kind = stored.schema["vector"].dataType.simpleString()
    dealt = stored.select("id", "vector", F.size("vector").alias("dim"), V.bucket_of("id", shards).alias("shard"))
    (
        dealt.repartition(max(1, shards), "dim", "shard")
        .groupBy("dim", "shard")
        .applyInArrow(_shard_graph, f"dim int, shard int, place int, ids array<long>, vector {kind}, links array<int>")
        .write.parquet(f"{folder}/graphs")
    )
    return spark.read.parquet(f"{folder}/graphs")


def _answers(count: int, beam: int):
    """Searches one shard for one block of queries."""

    def run(index: pa.Table, asked: pa.Table) -> pa.Table:
        found = [[np.zeros(0, t)] for t in (np.int64, np.int64, np.float64)]
        if index.num_rows and asked.num_rows:
            index = index.sort_by("place")
            raw, links, ids = V.matrix(index["vector"]), index["links"].combine_chunks(), index["ids"].combine_chunks()
            graph = Graph(lifted(raw), links.flatten().to_numpy(), np.concatenate([[0], np.cumsum(links.value_lengths())]))
            owners, sizes = ids.flatten().to_numpy(), ids.value_lengths().to_numpy()
            starts = np.cumsum(sizes) - sizes
            own, queries = asked["query_id"].to_numpy(), V.matrix(asked["query"])
            for a in range(0, len(own), _BLOCK):
                block = queries[a : a + _BLOCK]
                places = graph.search(np.column_stack([block, np.zeros(len(block))]).astype(np.float32), beam)
                row, column = np.nonzero(places >= 0)
                place = places[row, column]
                score = np.einsum("nd,nd->n", block[row].astype(np.float64), raw[place].astype(np.float64))
                copies = np.minimum(sizes[place], count + 1)  # one of them may be the query itself
                nth = np.arange(copies.sum()) - np.repeat(np.cumsum(copies) - copies, copies)
                row, score, hit = np.repeat(row, copies), np.repeat(score, copies), owners[np.repeat(starts[place], copies) + nth]
                order = np.lexsort((hit, -score, row))
                order = order[hit[order] != own[a + row[order]]]
                order = order[V.first_of_each(row[order], count)]
                for values, more in zip(found, (own[a + row[order]], hit[order], score[order]), strict=True):
                    values.append(more)
        return pa.table([np.concatenate(v) for v in found], ["query_id", "id", "score"])

    return run


def search(index: DataFrame, queries: DataFrame, count: int, id_col: str = "id", vector_col: str = "vector", beam: int = BEAM) -> DataFrame:
    """query_id, rank, id and score of the ``count`` largest inner products found for each query.

    The nearest comes first, and of equal ones that with the smaller id.  A row with the query's
    own id is no answer.  Scores are exact, in double precision.  A query that ``build`` would
    leave out has no answers; of queries that share an id, one is asked.
    """
    ensure_checkpoint_dir(queries.sparkSession)
    asked = _usable(queries, id_col, vector_col).checkpoint()
    blocks = -(-asked.count() // QUERY_ROWS)
    asked = asked.select(F.col("id").alias("query_id"), F.col("vector").alias("query"), F.size("vector").alias("dim"), V.bucket_of("id", blocks, 1).alias("block"))
    found = V.meet(index, asked, blocks).applyInArrow(_answers(count, max(beam, 2 * count)), "query_id long, id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count).select("query_id", "rank", "id", "score")
