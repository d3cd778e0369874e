"""Groups of texts that share most of their word shingles.

Two texts link when the Jaccard similarity of their shingle sets reaches a threshold.  A set
can reach it only with sets that share one of its first tokens, its prefix, under any order
of all tokens.  Orders that put rare tokens first make this filter sharp, and candidates must
pass it under several such orders before their sets are compared.

1. Texts become sets; equal sets count once.
2. Tokens meet by hash and are counted.  A token in one set only can link nothing, so just
   the others return to their sets.  Most sets then have a prefix of unshared tokens and are
   done: they have no partner.
3. Sets that share a prefix token are compared, first with a few partners each and only then,
   where groups have not yet merged, pair by pair.  Large groups of near copies merge
   early, so they never produce all their pairs; no link between groups is missed.

Bulk data moves as packed arrays, one for each pair of tasks.  Sets are told apart by 64-bit
digests.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.llm import words as W
from reelhouse.operators.ids import run_folder
from reelhouse.session import batches_of

SHINGLE = 5
PERCENT = 80
ORDERS = 3
FLUSH_TOKENS = 1 << 20  # that a task gathers before it sends them
PART_TOKENS = 2 << 20  # that meet in one task
STAR_ROUNDS = 3
PARTNERS = 8  # sets that each set is compared with in one round; the last step has no limit
BROADCAST_BYTES = 48 << 20
BLOCK_BYTES = 1 << 18  # of text that become sets at once; their arrays take many times as much
BATCH_ROWS = 1000  # that a task hands to Python at once: texts, or pairs of sets with their tokens

_ENTRY = np.dtype([("key", "<i8"), ("size", "<u4"), ("count", "<u4")])


def shingle_sets(block: W.Block, size: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """(tokens, offsets per text): each text's distinct shingles, sorted.

    A text of fewer words is one shingle; one without words has none.
    """
    word = W.hash_spans(block.raw, block.starts, block.ends, lower=True)
    at = np.flatnonzero(W.window_starts(block.word_bounds, size)[: max(0, len(word) - size + 1)])
    tokens, text = W.shingle_hashes(word, size)[at], block.text_of_word()[at]
    counts = np.diff(block.word_bounds)
    short = np.flatnonzero((counts > 0) & (counts < size))
    whole = counts[short].astype(np.uint64)
    for k in range(size - 1):
        place = block.word_bounds[:-1][short] + k
        there = place < block.word_bounds[1:][short]
        whole = W.mix(whole * np.uint64(31) + np.where(there, word[np.where(there, place, 0)] if len(word) else 0, np.uint64(k)))
    tokens, text = np.concatenate([tokens, whole]), np.concatenate([text, short])
    order = np.lexsort((tokens, text))
    tokens, text = tokens[order], text[order]
    new = np.ones(len(tokens), bool)
    new[1:] = (tokens[1:] != tokens[:-1]) | (text[1:] != text[:-1])
    return tokens[new], np.searchsorted(text[new], np.arange(block.n + 1))


def set_keys(tokens: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A digest of each set."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(W.mix(tokens ^ np.uint64(0x5BD1E995)), dtype=np.uint64)])
    return W.mix((sums[bounds[1:]] - sums[bounds[:-1]]) ^ np.diff(bounds).astype(np.uint64)).view(np.int64)


def text_key() -> Column:
    return F.xxhash64(F.coalesce(F.col("text"), F.lit("")))


def describe_sets(docs: DataFrame) -> DataFrame:
    """doc_id, text_key, n_shingles and set_key of every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in W.blocks(batch["text"], BLOCK_BYTES):
                tokens, bounds = shingle_sets(block)
                ids = [batch[c].slice(block.first, block.n) for c in ("doc_id", "text_key")]
                yield pa.RecordBatch.from_arrays(
                    [*ids, pa.array(np.diff(bounds)), pa.array(set_keys(tokens, bounds))], ["doc_id", "text_key", "n_shingles", "set_key"]
                )

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_key().alias("text_key"), "text")
    return rows.mapInArrow(W.tidy(run), "doc_id long, text_key long, n_shingles long, set_key long")


def _ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    return np.repeat(starts - (np.cumsum(counts) - counts), counts) + np.arange(int(counts.sum()))


def _pack(entries: np.ndarray, values: np.ndarray, width: int, parts: np.ndarray, n_parts: int) -> pa.RecordBatch | None:
    """One row per part: its (set, count) entries and the low ``width`` bytes of its values."""
    edges, value_edges = np.searchsorted(parts, np.arange(n_parts + 1)), np.concatenate([[0], np.cumsum(entries["count"], dtype=np.int64)])
    cut = values.view(np.uint8).reshape(len(values), -1)[:, :width]
    full = np.flatnonzero(np.diff(edges))
    own = [entries[edges[p] : edges[p + 1]].tobytes() for p in full]
    data = [cut[value_edges[edges[p]] : value_edges[edges[p + 1]]].tobytes() for p in full]
    return pa.RecordBatch.from_arrays([pa.array(full, pa.int32()), pa.array(own, pa.binary()), pa.array(data, pa.binary())], ["part", "sets", "data"])


def _unpack(batches: Iterator[pa.RecordBatch], width: int) -> tuple[np.ndarray, np.ndarray]:
    """All (set, count) entries and values of a task's rows."""
    entries, values = [np.zeros(0, _ENTRY)], [np.zeros((0, width), np.uint8)]
    for batch in batches:
        entries += [np.frombuffer(x.as_buffer(), _ENTRY) for x in batch["sets"]]
        values += [np.frombuffer(x.as_buffer(), np.uint8).reshape(-1, width) for x in batch["data"]]
    return np.concatenate(entries), np.concatenate(values)


def _widened(values: np.ndarray) -> np.ndarray:
    out = np.zeros((len(values), 8), np.uint8)
    out[:, : values.shape[1]] = values
    return out.view(np.uint64).ravel()


_PACKED = "part int, sets binary, data binary"
_TOKEN_BYTES = 5


def shared_tokens(docs: DataFrame, parts: int, percent: int = PERCENT) -> DataFrame:
    """set_key, size, prefix and tokens of every set that may have a partner.

    ``tokens`` are those that occur in other sets too, rarest first; the first ``prefix`` of
    them are the ones to join on.  All other sets have a prefix of unshared tokens.
    """

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(0, np.int64)
        held: list[tuple[np.ndarray, ...]] = []

        def flush() -> pa.RecordBatch:
            keys, sizes, tokens = (np.concatenate(x) for x in zip(*held, strict=True))
            part = ((tokens >> np.uint64(40)) % np.uint64(parts)).astype(np.int64)
            owner = np.repeat(np.arange(len(keys)), sizes)
            order = np.argsort(part, kind="stable")
            part, owner = part[order], owner[order]
            first = np.flatnonzero(np.append(True, (part[1:] != part[:-1]) | (owner[1:] != owner[:-1])))
            entries = np.zeros(len(first), _ENTRY)
            entries["key"], entries["size"] = keys[owner[first]], sizes[owner[first]]
            entries["count"] = np.diff(np.append(first, len(part)))
            return _pack(entries, tokens[order], _TOKEN_BYTES, part[first], parts)

        for batch in batches:
            for block in W.blocks(batch["text"], BLOCK_BYTES):
                tokens, bounds = shingle_sets(block)
                keys = set_keys(tokens, bounds)
                _, first = np.unique(keys, return_index=True)
                first = first[(np.diff(bounds)[first] > 0) & ~np.isin(keys[first], seen)]
                seen = np.concatenate([seen, keys[first]])
                sizes = np.diff(bounds)[first]
                held.append((keys[first], sizes, tokens[_ranges(bounds[:-1][first], sizes)]))
                if sum(len(x[2]) for x in held) > FLUSH_TOKENS:
                    yield flush()
                    held.clear()
        if sum(len(x[2]) for x in held):
            yield flush()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries, values = _unpack(batches, _TOKEN_BYTES)
        if not len(entries):
            return
        starts = np.concatenate([[0], np.cumsum(entries["count"], dtype=np.int64)])[:-1]
        _, first = np.unique(entries["key"], return_index=True)  # other tasks may have sent equal sets
        counts = entries["count"][first].astype(np.int64)
        tokens = _widened(values[_ranges(starts[first], counts)])
        owner = np.repeat(first, counts)
        order = np.argsort(tokens)
        tokens, owner = tokens[order], owner[order]
        edges = np.flatnonzero(np.append(True, tokens[1:] != tokens[:-1]))
        found = np.diff(np.append(edges, len(tokens)))
        found = np.repeat(found, found)
        shared = found > 1
        tokens, owner, found = tokens[shared], owner[shared], found[shared]
        part = (entries["key"][owner].view(np.uint64) % np.uint64(parts)).astype(np.int64)
        order = np.lexsort((owner, part))
        tokens, owner, found, part = tokens[order], owner[order], found[order], part[order]
        first = np.flatnonzero(np.append(True, owner[1:] != owner[:-1])) if len(owner) else np.zeros(0, np.int64)
        out = entries[owner[first]].copy()
        out["count"] = np.diff(np.append(first, len(owner)))
        #: Rarity above the token; tokens of different tasks stay apart by their own bytes.
        ranked = np.minimum(found, 0xFFFF).astype(np.uint64) << np.uint64(40) | tokens
        if len(out):
            yield _pack(out, ranked, 7, part[first], parts)

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries, values = _unpack(batches, 7)
        if not len(entries):
            return
        keys, first, which = np.unique(entries["key"], return_index=True, return_inverse=True)
        size = entries["size"][first].astype(np.int64)
        shared = np.bincount(which, entries["count"]).astype(np.int64)
        prefix = size - (-(-percent * size // 100)) + 1 - (size - shared)
        open_ = prefix > 0
        owner = np.repeat(which, entries["count"])
        keep = open_[owner]
        tokens, owner = _widened(values[keep]), owner[keep]
        order = np.lexsort((tokens, owner))
        tokens, offsets = tokens[order], np.concatenate([[0], np.cumsum(shared[open_])])
        for a in range(0, int(open_.sum()), 1000):
            b = min(a + 1000, int(open_.sum()))
            lists = pa.ListArray.from_arrays(pa.array(offsets[a : b + 1] - offsets[a], pa.int32()), pa.array(tokens[offsets[a] : offsets[b]].view(np.int64)))
            columns = [pa.array(x[open_][a:b]) for x in (keys, size, np.minimum(prefix, shared))]
            yield pa.RecordBatch.from_arrays([*columns, lists], ["set_key", "size", "prefix", "tokens"])

    packed = docs.select("text").mapInArrow(W.tidy(send), _PACKED).repartitionById(parts, "part")
    returned = packed.mapInArrow(W.tidy(count), _PACKED).repartitionById(parts, "part")
    return returned.mapInArrow(W.tidy(gather), "set_key long, size long, prefix long, tokens array<long>")


def _linked(percent: int):
    """Which pairs of sets share prefix tokens under every order and are similar enough."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        orders = [np.uint64(0x9E3779B97F4A7C15 * (2 * k + 1) % 2**64) for k in range(1, ORDERS)]

        def prefixes(tokens: np.ndarray, prefix: int) -> list[np.ndarray]:
            """The prefix under each further order: equally rare tokens in another sequence."""
            rarity = tokens >> np.uint64(40)
            return [tokens[np.lexsort((W.mix(tokens * o), rarity))[:prefix]] for o in orders]

        for batch in batches:
            sets: dict[int, tuple] = {}
            good = np.zeros(batch.num_rows, bool)
            columns = {c: batch[c].to_numpy(zero_copy_only=False) for c in ("a", "size_a", "prefix_a", "b", "size_b", "prefix_b")}
            for k in range(batch.num_rows):
                pair = []
                for side in "ab":
                    key = columns[side][k]
                    if key not in sets:
                        tokens = batch[f"tokens_{side}"][k].values.to_numpy().view(np.uint64)
                        sets[key] = np.sort(tokens), prefixes(tokens, columns[f"prefix_{side}"][k])
                    pair.append(sets[key])
                (own, first), (other, second) = pair
                if all(len(np.intersect1d(x, y, assume_unique=True)) for x, y in zip(first, second, strict=True)):
                    both = len(np.intersect1d(own, other, assume_unique=True))
                    good[k] = 100 * both >= percent * (columns["size_a"][k] + columns["size_b"][k] - both)
            yield pa.RecordBatch.from_arrays([batch["a"].filter(pa.array(good)), batch["b"].filter(pa.array(good))], ["a", "b"])

    return run


def verify(pairs: DataFrame, sets: DataFrame, percent: int = PERCENT) -> DataFrame:
    """The pairs (a, b) of set keys that link.

    Later rounds ask about few of the sets, so the pairs go to the sets where their number
    allows it, and only tokens of sets in a pair are shuffled.
    """
    pairs = pairs.checkpoint()
    own, other = (
        sets.select(F.col("set_key").alias(side), *[F.col(c).alias(f"{c}_{side}") for c in ("size", "prefix", "tokens")])
        for side in "ab"
    )
    asked = other.join(_broadcast_if_small(pairs.select("b").distinct()), "b", "left_semi")
    near = 100 * F.least("size_a", "size_b") >= percent * F.greatest("size_a", "size_b")
    both = own.join(_broadcast_if_small(pairs), "a").join(asked, "b").where(near)
    return both.mapInArrow(W.tidy(_linked(percent)), "a long, b long")


def components(links: DataFrame) -> DataFrame:
    """set_key and group, the smallest key that links reach, for every key in ``links``.

    Alternates between tying each key's larger and smaller neighbours to the smallest one,
    until nothing changes.
    """
    edges = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u <> v").distinct().checkpoint()
    mark = None
    while True:
        both = edges.union(edges.select("v", "u").toDF("u", "v"))
        low = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        larger = both.where("v > u").join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u <> v").distinct()
        low = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = larger.join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u <> v").union(low.select("u", "m"))
        edges = smaller.distinct().checkpoint()
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == mark:
            return edges.select(F.col("u").alias("set_key"), F.col("v").alias("group"))
        mark = now


def _may_link(x: str, y: str, percent: int, first: bool = False) -> Column:
    """Whether sets that share a token at these ranks can be similar enough.

    What they share is at most the tokens before the rank in both, this one, and those behind
    it in both; sets of too different sizes never link.  ``first`` asks whether they can with
    this as the first token that they share, which holds at one token of every pair that links.
    """
    before = F.lit(0) if first else F.least(f"{x}.rank", f"{y}.rank")
    behind = F.least(F.col(f"{x}.shared") - F.col(f"{x}.rank"), F.col(f"{y}.shared") - F.col(f"{y}.rank"))
    sizes = F.col(f"{x}.size") + F.col(f"{y}.size")
    return (100 + percent) * (before + behind) >= percent * sizes


def link_sets(sets: DataFrame, percent: int = PERCENT) -> DataFrame:
    """set_key and group of every set that links with another one."""
    own = ("set_key", "size", F.size("tokens").alias("shared"))
    tokens = sets.select(*own, F.posexplode(F.slice("tokens", 1, F.col("prefix").cast("int"))).alias("rank", "token")).checkpoint()
    links = sets.sparkSession.createDataFrame([], "a long, b long")
    groups = links.toDF("set_key", "group")
    for turn in range(STAR_ROUNDS + 1):
        placed = tokens.join(groups, "set_key", "left").withColumn("group", F.coalesce("group", "set_key"))
        one = F.struct("set_key", "group", "size", "shared", "rank")
        #: The set with the fewest tokens of its own is nearest to all its copies; later rounds vary.
        order = F.xxhash64("set_key", "token", F.lit(turn)) if turn else F.struct(1 - F.col("shared") / F.col("size"), "set_key")
        #: Tokens whose sets are all in one group have nothing left to link.
        of_token = placed.groupBy("token").agg(
            F.min("group").alias("low"), F.max("group").alias("high"), F.min_by(one, order).alias("y")
        ).where("low <> high")
        if turn < STAR_ROUNDS:
            near = placed.select("token", one.alias("x")).join(of_token, "token").where("x.group <> y.group").where(_may_link("x", "y", percent))
            partner = F.struct(F.xxhash64("y.set_key", F.lit(turn)), F.col("y.set_key").alias("key"))
            some = F.slice(F.sort_array(F.collect_set(partner)), 1, PARTNERS)
            pairs = near.groupBy(F.col("x.set_key").alias("a")).agg(some.alias("some")).select("a", F.explode("some.key").alias("b"))
        else:
            left = placed.join(of_token.select("token"), "token", "left_semi").select("token", one.alias("x")).checkpoint()
            both = left.join(left.select("token", F.col("x").alias("y")), "token").where("x.group < y.group").where(_may_link("x", "y", percent, first=True))
            pairs = both.select(F.col("x.set_key").alias("a"), F.col("y.set_key").alias("b"))
        pairs = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
        found = verify(pairs, sets, percent).checkpoint()
        if not found.isEmpty():
            links = links.union(found)
            groups = components(links)
    return groups


def link(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """doc_id, text_key, n_shingles, group and component_id of every row.

    ``component_id`` is the smallest doc_id that links reach.  A null text or one without
    words links with nothing, so its component is its own doc_id and its group is null.
    Repeated rows, and rows without a doc_id, take part like all others.
    """
    spark, folder = docs.sparkSession, run_folder(docs.sparkSession, "near-copies")
    with batches_of(spark, BATCH_ROWS):
        describe_sets(docs).write.parquet(f"{folder}/rows")
        rows = spark.read.parquet(f"{folder}/rows")
        parts = 1 + (rows.agg(F.sum("n_shingles")).first()[0] or 0) // PART_TOKENS
        shared_tokens(docs, parts, percent).write.parquet(f"{folder}/sets")
        groups = link_sets(spark.read.parquet(f"{folder}/sets"), percent)
    sets = rows.where("n_shingles > 0").groupBy("set_key").agg(F.min("doc_id").alias("least"))
    sets = sets.join(groups, "set_key", "left").withColumn("group", F.coalesce("group", "set_key"))
    least = sets.groupBy("group").agg(F.min("least").alias("component_id"))
    of_set = sets.select("set_key", "group").join(least, "group")
    own = F.when(F.col("n_shingles") > 0, F.col("set_key"))
    return (
        rows.withColumn("set_key", own)
        .join(of_set, "set_key", "left")
        .select("doc_id", "text_key", "n_shingles", "group", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))
    )


def _broadcast_if_small(keys: DataFrame) -> DataFrame:
    """Rows of one or two keys, broadcast when their number shows that they are small."""
    return F.broadcast(keys) if 64 * keys.count() <= BROADCAST_BYTES else keys


def keep_one(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """The rows of ``docs`` without all but one of each group of near copies.

    The row with the smallest doc_id stays.  Rows without words form no groups and stay.
    """
    grouped = link(docs, percent).where("group is not null").select("group", "doc_id", "text_key").checkpoint()
    first = grouped.groupBy("group").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_key")).alias("k"), F.count("*").alias("n")
    ).where("n > 1")
    marked = grouped.join(first, "group").withColumn("stays", F.col("doc_id").eqNullSafe(F.col("k.doc_id")) & (F.col("text_key") == F.col("k.text_key")))
    rows = marked.groupBy(F.col("doc_id").alias("_rh_id"), F.col("text_key").alias("_rh_text")).agg(F.first("stays").alias("stays"), F.count("*").alias("n")).checkpoint()
    same = F.col("doc_id").cast("long").eqNullSafe(F.col("_rh_id")) & (text_key() == F.col("_rh_text"))
    repeated = rows.where("stays and n > 1").select("_rh_id", "_rh_text")
    gone = rows.where("not stays or n > 1").select("_rh_id", "_rh_text")
    kept = docs.join(_broadcast_if_small(gone), same, "left_anti")
    if repeated.isEmpty():
        return kept
    once = docs.join(_broadcast_if_small(repeated), same, "left_semi").dropDuplicates(["doc_id", "text"])
    return kept.unionByName(once)
