"""Benchmark passages inside documents, found by a prefix-filtered join.

Every benchmark item is cut into windows of consecutive words.  A document that contains a
window contains all of its shingles, so it is enough to join each window on one of them: the
one that is rarest among the documents.  The shingle's place fixes where the window must
begin; windows that would not fit there are dropped, and the rest are compared word by word.

Everything is DataFrame operations.  One pass over the documents finds the shingles they
share with the benchmark, a second one compares whole windows.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = 10
SHINGLE = 5
BROADCAST_BYTES = 48 << 20
SEPARATORS = r"[\x00-/:-`{-\x7f]+"


def words_of(text: Column) -> Column:
    """Runs of ASCII letters and digits and of all other characters beyond ASCII, A-Z in lower case."""
    plain = F.octet_length(text) == F.char_length(text)
    lower = F.when(plain, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )
    return F.filter(F.split(F.coalesce(lower, F.lit("")), SEPARATORS), lambda w: w != "")


def shingles(words: Column, size: int) -> Column:
    """Hashes of every ``size`` consecutive words, by place; empty for fewer words."""
    last = F.size(words) - size
    places = F.when(last >= 0, F.sequence(F.lit(0), last)).otherwise(F.array().cast("array<int>"))
    return F.transform(places, lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(size)]))


def item_windows(items: DataFrame, window: int = WINDOW) -> DataFrame:
    """words, size and item_ids of every different window; a shorter item is one window."""
    cut = items.select(F.col("item_id").cast("string").alias("item_id"), words_of(F.col("text")).alias("all")).where(F.size("all") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("all") - window + 1, F.lit(1)))
    each = cut.select("item_id", F.explode(F.transform(starts, lambda i: F.slice("all", i, window))).alias("words"))
    return each.groupBy("words").agg(F.sort_array(F.collect_set("item_id")).alias("item_ids")).withColumn("size", F.size("words"))


def _bounded(frame: DataFrame, size: Column) -> DataFrame:
    """``frame`` to be broadcast if its measured bytes allow it, else as it is."""
    total = frame.agg(F.sum(size)).first()[0] or 0
    return F.broadcast(frame) if total <= BROADCAST_BYTES else frame


def candidates(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """digest and places: where windows may begin in the texts with that digest.

    A place has start (from 0), size, words and item_ids.
    """
    sizes = [r["n"] for r in windows.select(F.least("size", F.lit(SHINGLE)).alias("n")).distinct().collect()]  # SHINGLE values at most
    own = None
    for n in sizes:
        part = windows.where(F.least("size", F.lit(SHINGLE)) == n).select(
            "words", "size", "item_ids", F.posexplode(shingles(F.col("words"), n)).alias("offset", "shingle")
        )
        own = part if own is None else own.unionByName(part)
    own = own.checkpoint()
    keys = _bounded(own.select("shingle").distinct(), F.lit(8))
    cut = docs.select(F.unhex(F.md5(F.col("text").cast("binary"))).alias("digest"), words_of(F.col("text")).alias("words"))
    in_docs = F.concat(*[F.transform(shingles(F.col("words"), n), lambda s, i: F.struct(i.alias("at"), s.alias("shingle"))) for n in sizes])
    shared = (
        cut.select("digest", F.size("words").alias("n_words"), F.explode(in_docs).alias("s"))
        .select("digest", "n_words", "s.at", "s.shingle")
        .join(keys, "shingle", "left_semi")
        .checkpoint()
    )
    rarity = shared.groupBy("shingle").agg(F.count("*").alias("seen"))
    rarest = (
        own.join(rarity, "shingle", "left")
        .groupBy("words", "size", "item_ids")
        .agg(F.min(F.struct(F.coalesce("seen", F.lit(0)).alias("seen"), "shingle", "offset")).alias("p"))
        .where("p.seen > 0")
        .select("words", "size", "item_ids", "p.shingle", "p.offset")
        .checkpoint()
    )
    start = F.col("at") - F.col("offset")
    place = F.struct(start.alias("start"), "size", "words", "item_ids")
    return (
        shared.join(_bounded(rarest, F.lit(24) + 16 * F.col("size")), "shingle")
        .where((start >= 0) & (start + F.col("size") <= F.col("n_words")))
        .groupBy("digest")
        .agg(F.collect_set(place).alias("places"))
    )


def find_items(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """All columns of ``docs``, n_words, hits and item_ids.

    ``hits`` lists the word places, from 0, that lie inside any occurrence of a window, and
    ``item_ids`` the items with such windows, sorted as text; both are empty for a clean text.
    A null text has no words.  Columns of ``docs`` with these names are replaced.
    """
    docs = docs.drop("n_words", "hits", "item_ids")
    windows = item_windows(items, window).checkpoint()
    if windows.isEmpty():
        found = docs.limit(0).select(F.lit(None).cast("binary").alias("_rh_digest"), F.lit(None).cast(
            "array<struct<start:int,size:int,words:array<string>,item_ids:array<string>>>").alias("_rh_places"))
    else:
        found = candidates(docs, windows).select(F.col("digest").alias("_rh_digest"), F.col("places").alias("_rh_places")).checkpoint()
    found = _bounded(found, F.aggregate("_rh_places", F.lit(16).cast("long"), lambda n, p: n + 64 + 12 * p["size"]))
    words = F.col("_rh_words")
    cut = docs.withColumns({"_rh_digest": F.unhex(F.md5(F.col("text").cast("binary"))), "_rh_words": words_of(F.col("text"))})
    true_places = F.filter(F.coalesce("_rh_places", F.array()), lambda p: F.slice(words, p["start"] + 1, p["size"]) == p["words"])
    inside = F.transform(F.col("_rh_true"), lambda p: F.sequence(p["start"], p["start"] + p["size"] - 1))
    return (
        cut.join(found, "_rh_digest", "left")
        .withColumn("_rh_true", true_places)
        .select(
            *[cut[c] for c in docs.columns],
            F.size(words).cast("long").alias("n_words"),
            F.sort_array(F.array_distinct(F.flatten(inside))).alias("hits"),
            F.sort_array(F.array_distinct(F.flatten(F.transform("_rh_true", lambda p: p["item_ids"])))).alias("item_ids"),
        )
    )
