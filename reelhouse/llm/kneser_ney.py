"""Quality of texts by their perplexity under a model of trusted text.

The model is an interpolated modified Kneser-Ney model over byte n-grams.  Spark counts the
n-grams of all trusted texts and joins counts, context totals and lower orders, each
partitioned by n-gram, into one probability for every n-gram.  Tasks hold that table as a
hash table and score whole texts with it.  Where it is too large for that, they hold its most
frequent n-grams, and a join finds the probabilities of all others.

A text is kept when its perplexity is about as near to the middle of the trusted texts in its
language as theirs are.  Text that is far too regular fails as well as text that is far too odd.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.llm import words as W
from reelhouse.operators.ids import ensure_checkpoint_dir, run_folder

ORDER = 5
HELD_GRAMS = 1 << 20  # n-grams that each task holds, of 32 to 64 bytes
BROADCAST_IDS = 500_000
QUANTILES = (0.005, 0.995)
POOLED_TEXTS = 50  # what all languages show about the spread weighs as much as so many texts of one's own
PRIOR_BYTES = 40  # every text counts as this much longer, at its language's usual perplexity


def padded(raw: np.ndarray, bounds: np.ndarray, order: int = ORDER) -> tuple[np.ndarray, np.ndarray]:
    """(n-gram that ends at each byte, text of each byte); line breaks stand before a text.

    An n-gram is a number with its last byte lowest.
    """
    lengths = np.diff(bounds)
    text = np.repeat(np.arange(len(lengths)), lengths)
    place = np.arange(len(raw)) - bounds[:-1][text]
    grams = raw.astype(np.int64)
    for back in range(1, order):
        before = np.full(len(raw), 10, np.int64)
        before[back:] = raw[:-back] if back < len(raw) else raw[:0]
        before[place < back] = 10
        grams |= before << (8 * back)
    return grams, text


def count_grams(texts: DataFrame, order: int = ORDER) -> DataFrame:
    """gram and c, the occurrences of every n-gram in column ``text``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw, bounds = W.utf8_columns(batch["text"])
            for row, last in W.row_blocks(bounds, 8 * W.BLOCK_BYTES):
                grams, _ = padded(raw[bounds[row] : bounds[last]], bounds[row : last + 1] - bounds[row], order)
                found, counts = np.unique(grams, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(counts.astype(np.int64))], ["gram", "c"])

    return texts.select("text").mapInArrow(run, "gram long, c long").groupBy("gram").agg(F.sum("c").alias("c"))


def discounts(n: dict[int, int]) -> tuple[float, float, float]:
    """The discounts of counts 1, 2 and 3 or more, from how many n-grams have counts 1 to 4."""
    n1, n2, n3, n4 = (n.get(k, 0) for k in (1, 2, 3, 4))
    if not (n1 and n2 and n3 and n4):  # too little text for these estimates
        return 0.5, 0.75, 0.9
    y = n1 / (n1 + 2 * n2)
    found = 1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3
    return tuple(min(max(d, 0.05), k - 0.05) for d, k in zip(found, (1, 2, 3), strict=True))


def probabilities(counts: DataFrame, order: int = ORDER) -> DataFrame:
    """n, gram, p and back for every n-gram of 1 to ``order`` bytes.

    ``p`` is the probability of the last byte after the others.  ``back`` is the share that a
    context of these bytes leaves to shorter contexts; it is null where none is known.
    Shorter n-grams count the different bytes before them, not their occurrences.
    """
    by_length = {order: counts}
    for n in range(order - 1, 0, -1):
        shorter = F.col("gram").bitwiseAND(F.lit((1 << 8 * n) - 1))
        by_length[n] = by_length[n + 1].groupBy(shorter.alias("gram")).agg(F.count("*").alias("c")).checkpoint()
    lower, tables, contexts = None, [], {}
    for n in range(1, order + 1):
        rows = by_length[n]
        of_count = {r["c"]: r["n"] for r in rows.where("c <= 4").groupBy("c").agg(F.count("*").alias("n")).collect()}
        d = discounts(of_count)
        rows = rows.withColumn("context", F.shiftright("gram", 8)).withColumn(
            "d", F.when(F.col("c") == 1, d[0]).when(F.col("c") == 2, d[1]).otherwise(d[2])
        )
        contexts[n] = rows.groupBy("context").agg(
            F.sum("c").alias("total"), (F.sum("d") / F.sum("c")).alias("back")
        ).checkpoint()
        rows = rows.join(contexts[n], "context").withColumn("own", (F.col("c") - F.col("d")) / F.col("total"))
        if lower is None:
            lower = rows.select("gram", (F.col("own") + F.col("back") / 256).alias("p"))
        else:
            shorter = lower.select(F.col("gram").alias("tail"), F.col("p").alias("p_tail"))
            lower = (
                rows.withColumn("tail", F.col("gram").bitwiseAND(F.lit((1 << 8 * (n - 1)) - 1)))
                .join(shorter, "tail")
                .select("gram", (F.col("own") + F.col("back") * F.col("p_tail")).alias("p"))
            )
        lower = lower.checkpoint()  # every order uses the one below
        tables.append(lower.withColumn("n", F.lit(n)))
    out = None
    for n, table in enumerate(tables, 1):
        if n < order:
            after = contexts[n + 1].select(F.col("context").alias("gram"), "back")
            table = table.join(after, "gram", "full").withColumn("n", F.lit(n))
        else:
            table = table.withColumn("back", F.lit(None).cast("double"))
        out = table.select("n", "gram", "p", "back") if out is None else out.unionByName(table.select("n", "gram", "p", "back"))
    start = contexts[1].select(F.lit(0).alias("n"), F.lit(0).cast("long").alias("gram"), F.lit(1 / 256).alias("p"), "back")
    return out.unionByName(start)


class Table:
    """N-grams to values by open addressing, looked up in whole arrays."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        self.mask = (1 << int(2 * len(keys) + 2).bit_length()) - 1
        self.keys = np.full(self.mask + 1, -1, np.int64)
        self.values = np.zeros((self.mask + 1, values.shape[1]), np.float32)
        slot, left = self._slot(keys), np.arange(len(keys))
        while len(left):
            free = self.keys[slot[left]] == -1
            taken, first = np.unique(slot[left][free], return_index=True)
            now = left[free][first]
            self.keys[taken], self.values[taken] = keys[now], values[now]
            left = np.setdiff1d(left, now, assume_unique=True)
            slot[left] = (slot[left] + 1) & self.mask

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        mixed = keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return (mixed >> np.uint64(64 - self.mask.bit_length())).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key, or -1."""
        slot = self._slot(keys)
        there = self.keys[slot]
        left = np.flatnonzero((there != keys) & (there != -1))
        out = np.where(there == keys, slot, -1)
        slot = slot[left]
        while len(left):
            slot = (slot + 1) & self.mask
            there = self.keys[slot]
            out[left[there == keys[left]]] = slot[there == keys[left]]
            more = (there != keys[left]) & (there != -1)
            left, slot = left[more], slot[more]
        return out


@dataclass
class Model:
    """One table for each n-gram length: log probability and log share left to shorter ones.

    Where not all n-grams fit into the tables, these have only frequent ones of full length,
    and ``stored`` has all, as ``probabilities`` gives them.
    """

    tables: list[Table]
    whole: bool = True
    stored: DataFrame | None = None

    @property
    def order(self) -> int:
        return len(self.tables) - 1

    def log_probabilities(self, grams: np.ndarray) -> np.ndarray:
        """Natural log probability of each n-gram's last byte after its other bytes.

        It is NaN where only ``stored`` can tell.
        """
        if not self.whole:
            at = self.tables[self.order].find(grams)
            return np.where(at >= 0, self.tables[self.order].values[at, 0], np.float32(np.nan))
        out = np.zeros(len(grams), np.float32)
        left = np.arange(len(grams))
        for n in range(self.order, 0, -1):
            table, keys = self.tables[n], grams[left] & ((1 << 8 * n) - 1)
            at = table.find(keys)
            known = (at >= 0) & (table.values[at, 0] < 1)
            out[left[known]] += table.values[at[known], 0]
            left, keys = left[~known], keys[~known]
            context = self.tables[n - 1].find(keys >> 8)
            out[left[context >= 0]] += self.tables[n - 1].values[context[context >= 0], 1]
        out[left] -= np.log(256)
        return out

    def per_text(self, raw: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Summed natural log probability of each text's bytes, and how many bytes it leaves out."""
        grams, text = padded(raw, bounds, self.order)
        found = self.log_probabilities(grams)
        left = np.isnan(found)
        return tuple(np.bincount(text, x, minlength=len(bounds) - 1) for x in (np.where(left, 0, found), left))

    def left_out(self, raw: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(text, n-gram, occurrences) of all that ``per_text`` leaves out."""
        grams, text = padded(raw, bounds, self.order)
        left = np.isnan(self.log_probabilities(grams))
        grams, text = grams[left], text[left]
        order = np.lexsort((grams, text))
        grams, text = grams[order], text[order]
        first = np.flatnonzero(np.append(True, (grams[1:] != grams[:-1]) | (text[1:] != text[:-1]))[: len(grams)])
        return text[first], grams[first], np.diff(np.append(first, len(grams)))


def _tables(rows: DataFrame, order: int) -> list[Table]:
    found = rows.select("n", "gram", "p", "back").toArrow()
    n, gram, p, back = (found[c].to_numpy() for c in ("n", "gram", "p", "back"))
    values = np.stack([np.where(np.isnan(p), 2, np.log(np.where(np.isnan(p), 1, p))), np.log(np.where(np.isnan(back), 1, back))], 1)
    return [Table(gram[n == k], values[n == k]) for k in range(order + 1)]


def fit(docs: DataFrame, labels: DataFrame, held_grams: int = HELD_GRAMS, order: int = ORDER) -> Model:
    """Learn from half of the texts that are labelled good (quality 1).

    The other half sets the limits in ``judge``: a model finds its own training texts too likely.
    ``held_grams`` bounds what tasks hold, not what is learnt.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    ids = trusted(labels).select("doc_id")
    if ids.count() <= BROADCAST_IDS:
        ids = F.broadcast(ids)
    texts = docs.where(~_for_limits() & (F.octet_length("text") > 0)).select("doc_id", "text").join(ids, "doc_id", "left_semi")
    counts = count_grams(texts, order).checkpoint()
    stored = probabilities(counts, order).checkpoint()
    if stored.count() <= held_grams:
        return Model(_tables(stored, order))
    share = max(0.0, 1 - held_grams / counts.count())
    rare = counts.agg(F.percentile_approx("c", share, 10_000)).first()[0]
    frequent = stored.where(F.col("n") == order).join(counts.where(F.col("c") > rare), "gram", "left_semi")
    return Model(_tables(frequent, order), False, stored)


def look_up(asked: DataFrame, stored: DataFrame, order: int) -> DataFrame:
    """gram and value: what ``Model.log_probabilities`` says of different n-grams, found by joins."""
    if order == 0:
        return asked.select("gram", F.lit(-float(np.log(256))).alias("value"))
    own = stored.where((F.col("n") == order) & F.col("p").isNotNull()).select("gram", "p")
    found = asked.join(own, "gram", "left").checkpoint()
    tail = F.col("gram").bitwiseAND(F.lit((1 << 8 * (order - 1)) - 1))
    left = found.where("p is null").select("gram", F.shiftright("gram", 8).alias("context"), tail.alias("tail"))
    shares = stored.where(F.col("n") == order - 1).select(F.col("gram").alias("context"), "back")
    shorter = look_up(left.select(F.col("tail").alias("gram")).distinct(), stored, order - 1).withColumnRenamed("gram", "tail")
    backed_off = left.join(shares, "context", "left").join(shorter, "tail")
    return found.where("p is not null").select("gram", F.log("p").alias("value")).unionByName(
        backed_off.select("gram", (F.coalesce(F.log("back"), F.lit(0.0)) + F.col("value")).alias("value"))
    )


def trusted(labels: DataFrame) -> DataFrame:
    """The ids of texts whose label says good."""
    return labels.where("quality = 1").select("doc_id", "quality").distinct()


def _for_limits() -> Column:
    return F.pmod(F.xxhash64("doc_id", F.lit("limits")), F.lit(2)) == 0


def score(docs: DataFrame, model: Model) -> DataFrame:
    """All columns of ``docs``, ``log_probability`` (natural, whole text) and ``text_bytes``.

    Columns that already have these names are replaced.  A null or empty text has 0 of both.
    """
    docs, held = docs.drop("log_probability", "text_bytes"), replace(model, stored=None)
    if not held.whole:
        docs = docs.withColumn("_rh_text", F.xxhash64("text"))
    added = ["log_probability", "text_bytes", "_rh_left"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw, bounds = W.utf8_columns(batch["text"])
            sums = [(np.zeros(0), np.zeros(0))]
            for row, last in W.row_blocks(bounds):
                sums.append(held.per_text(raw[bounds[row] : bounds[last]], bounds[row : last + 1] - bounds[row]))
            known, left = (np.concatenate(x) for x in zip(*sums, strict=True))
            columns = pa.array(known), pa.array(np.diff(bounds)), pa.array(left)
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], [*batch.schema.names, *added])

    scored = docs.mapInArrow(W.tidy(run), W.schema_with(docs, "log_probability double, text_bytes long, _rh_left double"))
    if held.whole:
        return scored.drop("_rh_left")
    #: A mean for each different text, since copies of a text add up here.
    rest = scored.join(_means_left_out(docs, held, model.stored), "_rh_text", "left")
    total = F.col("log_probability") + F.coalesce(F.col("_rh_left") * F.col("_rh_mean"), F.lit(0.0))
    return rest.withColumn("log_probability", total).select(*[c for c in scored.columns if not c.startswith("_rh_")])


def _means_left_out(docs: DataFrame, held: Model, stored: DataFrame) -> DataFrame:
    """_rh_text and _rh_mean, the mean log probability of the bytes that ``held`` leaves out of a text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw, bounds = W.utf8_columns(batch["text"])
            for row, last in W.row_blocks(bounds):
                text, grams, counts = held.left_out(raw[bounds[row] : bounds[last]], bounds[row : last + 1] - bounds[row])
                keys = batch["_rh_text"].take(pa.array(row + text))
                yield pa.RecordBatch.from_arrays([keys, pa.array(grams), pa.array(counts.astype(np.int32))], ["_rh_text", "gram", "c"])

    spark = docs.sparkSession
    path = f"{run_folder(spark, 'rare-n-grams')}/rows"
    docs.select("_rh_text", "text").mapInArrow(W.tidy(run), "_rh_text long, gram long, c int").write.parquet(path)
    rows = spark.read.parquet(path)
    values = look_up(rows.select("gram").distinct(), stored, held.order)
    return rows.join(values, "gram").groupBy("_rh_text").agg((F.sum(F.col("c") * F.col("value")) / F.sum("c")).alias("_rh_mean"))


def limits(scored: DataFrame, quantiles: tuple[float, float] = QUANTILES) -> DataFrame:
    """lang, usual, low and high: the middle and the two limits of trusted, scored texts.

    Limits lie around a language's own middle, as far off as the quantiles of its texts and
    those of all texts around their languages' middles, weighed by its number of texts.  The
    row whose lang is null covers all languages together.
    """
    each = scored.where("text_bytes > 0").select(
        F.explode(F.array_distinct(F.array("lang", F.lit(None)))).alias("lang"), "log_probability", "text_bytes"
    )
    rate = -F.col("log_probability") / F.col("text_bytes")
    middle = each.groupBy("lang").agg(F.percentile_approx(rate, 0.5).alias("usual"))
    off = (smoothed_rate(F.col("usual")) - F.col("usual")).alias("off")
    near = each.alias("e").join(middle.alias("m"), F.expr("e.lang <=> m.lang")).select("m.lang", "usual", off)
    ends = lambda *names: [F.percentile_approx("off", q, 100_000).alias(c) for q, c in zip(quantiles, names, strict=True)]
    found = near.groupBy("lang").agg(F.first("usual").alias("usual"), F.count("*").alias("n"), *ends("own_low", "own_high"))
    pooled = near.where("lang is not null").agg(*ends("all_low", "all_high"))
    share = F.col("n") / (F.col("n") + POOLED_TEXTS)
    limit = lambda end: F.col("usual") + F.when(F.col("lang").isNull(), F.col(f"own_{end}")).otherwise(
        share * F.col(f"own_{end}") + (1 - share) * F.col(f"all_{end}")
    )
    return found.select("*", *[pooled.select(c).scalar().alias(c) for c in pooled.columns]).select("lang", "usual", limit("low").alias("low"), limit("high").alias("high"))


def smoothed_rate(usual: Column) -> Column:
    """Nats per byte, as if ``PRIOR_BYTES`` more came at the usual rate: short texts vary most."""
    return (PRIOR_BYTES * usual - F.col("log_probability")) / (F.col("text_bytes") + PRIOR_BYTES)


def judge(docs: DataFrame, labels: DataFrame, model: Model, quantiles: tuple[float, float] = QUANTILES) -> DataFrame:
    """All columns of ``docs``, perplexity (per byte) and kept.

    The limits come from all trusted texts that ``fit`` left for them: those of a row's
    language, or of all together where its own is null or has none.  A null or empty text has
    no perplexity and is not kept; without any trusted text all others are.  Columns that already have these names are replaced.
    """
    # Labels meet scores, not texts: every text of this half is scored, so that none is shuffled.
    held = score(docs.select("doc_id", "text", "lang").where(_for_limits()), model).drop("text")
    bounds = limits(held.join(trusted(labels), "doc_id", "left_semi").checkpoint(), quantiles).checkpoint()
    every = bounds.where("lang is null").first() or {"usual": 0.0, "low": -1e9, "high": 1e9}
    scored = score(docs.drop("perplexity", "kept"), model)
    own = bounds.where("lang is not null").select(F.col("lang").alias("_rh_lang"), *[F.col(c).alias(f"_rh_{c}") for c in ("usual", "low", "high")])
    usual, low, high = (F.coalesce(f"_rh_{c}", F.lit(every[c])) for c in ("usual", "low", "high"))
    filled = F.col("text_bytes") > 0
    perplexity = F.when(filled, F.exp(-F.col("log_probability") / F.col("text_bytes")))
    kept = filled & smoothed_rate(usual).between(low, high)
    return (
        scored.join(own, scored["lang"] == own["_rh_lang"], "left")
        .withColumns({"perplexity": perplexity, "kept": kept})
        .drop("log_probability", "text_bytes", *own.columns)
    )
