"""Near-equal shards from a fixed set of virtual slots and a stored slot-to-shard map.

Every record hashes into one of ``slots`` virtual slots, which never change.  Only the
map from slots to shards does: it is planned from the bytes in each slot, stored with a
version, and edited when shards are added or drift apart, so rebalancing moves whole
slots and leaves all other records where they are.  The plan looks at one row per slot,
whatever the number of records.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SLOTS = 8192
RECORD_OVERHEAD = 8


def with_slots(docs: DataFrame, slots: int = SLOTS) -> DataFrame:
    """doc_id, size, text_crc32 and virtual_slot of every row.

    The size is the text's UTF-8 bytes plus a record overhead; a null text counts as
    empty.  The slot hashes id and text together, so null or repeated ids with different
    texts still spread.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    return docs.select(
        "doc_id",
        (F.octet_length(text) + RECORD_OVERHEAD).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    ).withColumn("virtual_slot", F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(slots)).cast("int"))


def slot_totals(slotted: DataFrame) -> dict[int, tuple[int, int]]:
    """Bytes and rows of every slot in use: one small row per slot."""
    rows = slotted.groupBy("virtual_slot").agg(F.sum("size").alias("b"), F.count("*").alias("n")).collect()
    return {r["virtual_slot"]: (r["b"], r["n"]) for r in rows}


def plan_map(sizes: dict[int, int], shards: int) -> dict[int, int]:
    """A first map: the heaviest slot goes to the lightest shard, again and again."""
    loads = [(0, shard) for shard in range(shards)]
    mapping = {}
    for slot in sorted(sizes, key=lambda s: (-sizes[s], s)):
        load, shard = heapq.heappop(loads)
        mapping[slot] = shard
        heapq.heappush(loads, (load + sizes[slot], shard))
    return mapping


def rebalance(mapping: dict[int, int], sizes: dict[int, int], shards: int, tolerance: float = 0.01) -> dict[int, int]:
    """Edit a map for new sizes or more shards, moving few slots.

    New slots go to the lightest shard.  Then the heaviest shard hands the lightest one
    the largest slot that still narrows their gap, until the heaviest is within
    ``tolerance`` of the mean or no single move helps.
    """
    mapping = {s: shard for s, shard in mapping.items() if shard < shards}
    load = dict.fromkeys(range(shards), 0)
    held: dict[int, list[tuple[int, int]]] = {shard: [] for shard in load}
    for slot, shard in mapping.items():
        load[shard] += sizes.get(slot, 0)
    for slot in sorted(set(sizes) - set(mapping), key=lambda s: (-sizes[s], s)):
        shard = min(load, key=lambda k: (load[k], k))
        mapping[slot] = shard
        load[shard] += sizes[slot]
    for slot, shard in mapping.items():
        held[shard].append((sizes.get(slot, 0), slot))
    mean = sum(load.values()) / shards
    while True:
        high, low = max(load, key=lambda k: (load[k], k)), min(load, key=lambda k: (load[k], -k))
        gap = load[high] - load[low]
        fitting = [x for x in held[high] if 0 < x[0] <= gap / 2]
        if load[high] <= mean * (1 + tolerance) or not fitting:
            return mapping
        size, slot = max(fitting)
        held[high].remove((size, slot))
        held[low].append((size, slot))
        mapping[slot] = low
        load[high] -= size
        load[low] += size


def store_map(spark: SparkSession, mapping: dict[int, int], path: str, version: int) -> None:
    """Write one version of the map under ``path``; earlier versions stay readable."""
    rows = spark.createDataFrame(sorted(mapping.items()), "virtual_slot int, shard int")
    rows.coalesce(1).write.mode("overwrite").parquet(f"{path.rstrip('/')}/version={version}")


def read_map(spark: SparkSession, path: str, version: int) -> dict[int, int]:
    rows = spark.read.schema("virtual_slot int, shard int").parquet(f"{path.rstrip('/')}/version={version}")
    return {r["virtual_slot"]: r["shard"] for r in rows.collect()}


def assign_shards(docs: DataFrame, shards: int, map_path: str, version: int = 1, slots: int = SLOTS) -> DataFrame:
    """Put every row into a shard and number the rows of each shard from 0.

    With ``version`` 1 the map is planned anew; a later version edits the one before it.
    Returns doc_id, size, text_crc32, virtual_slot, shard and slot, the row's place in its
    shard.  Places are counted within each virtual slot and shifted by the rows of the
    shard's earlier slots, so no task holds a whole shard.  An empty table gives no rows.
    """
    spark = docs.sparkSession
    slotted = with_slots(docs, slots)
    totals = slot_totals(slotted)
    sizes = {slot: size for slot, (size, _) in totals.items()}
    if version > 1:
        mapping = rebalance(read_map(spark, map_path, version - 1), sizes, shards)
    else:
        mapping = plan_map(sizes, shards)
    store_map(spark, mapping, map_path, version)
    placed, before = [], dict.fromkeys(range(shards), 0)
    for slot, shard in sorted(mapping.items()):
        placed.append((slot, shard, before[shard]))
        before[shard] += totals.get(slot, (0, 0))[1]
    places = spark.createDataFrame(placed, "virtual_slot int, shard int, _rh_before long")
    within = Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32", "size")
    return (
        slotted.withColumn("_rh_place", F.row_number().over(within))
        .join(F.broadcast(places), "virtual_slot")  # one row per virtual slot, a fixed number
        .select(
            "doc_id", "size", "text_crc32", "virtual_slot", "shard",
            (F.col("_rh_before") + F.col("_rh_place") - 1).alias("slot"),
        )
    )
