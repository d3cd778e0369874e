"""Jobs over the stored tables: each runs one operator on a whole table.

A job takes (spark, folder) with one Parquet table per name in the folder.  Anything a
job stores for its own run goes to a new folder inside ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm import chat, decontamination, fill_middle, graph_index, hard_negatives, kneser_ney, lines, maxent, near_copies, pieces, sharding, token_counts, toxicity
from reelhouse.operators.ids import ensure_checkpoint_dir, run_folder
from reelhouse.sources.tables import table_path

SHARDS = 24
CONTEXT_TOKENS = 512


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Documents dealt into 24 shards of near-equal bytes."""
    placed = sharding.assign_shards(read(spark, folder, "documents"), SHARDS, run_folder(spark, "slot-map"))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "virtual_slot",
    )


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document, and whether it passes a 512-token context."""
    counted = token_counts.count_tokens(
        read(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"), run_folder(spark, "token-cache")
    )
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"))


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as SentencePiece ids, with a check that they restore its text."""
    return pieces.encode(read(spark, folder, "documents"), tokenizer_file("piece_bpe_32k.model"))


def document_line_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether its lines are mostly content."""
    docs = read(spark, folder, "documents")
    return lines.judge(docs, lines.fit(docs, read(spark, folder, "labels")))


def conversation_digests(conversations: DataFrame, tokenizer_path: str) -> DataFrame:
    """Format conversations as token ids, then digest what reads back from the ids alone."""
    restored = chat.read_back(chat.format_conversations(conversations, tokenizer_path), tokenizer_path)
    spoken = F.array_join(
        F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""
    )
    trained = F.array_join("trained", "")
    return restored.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(spoken, 256).alias("turns_sha256"),
        F.length(trained).cast("long").alias("loss_chars"),
        F.sha2(trained, 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def fold(parts: int) -> Column:
    """The part that a document belongs to, by the CRC-32 of its id as text."""
    return F.pmod(F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")), F.lit(parts))


def document_perplexity(spark: SparkSession, folder: str) -> DataFrame:
    """Perplexity of every document under a model of good text, and whether it is usual for its language."""
    docs, labels = read(spark, folder, "documents"), read(spark, folder, "labels")
    ensure_checkpoint_dir(spark)
    judged = kneser_ney.judge(docs.select("doc_id", "lang", "text"), labels, kneser_ney.fit(docs, labels))
    return judged.select("doc_id", "lang", "perplexity", "kept")


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document under a model learnt from four fifths of them."""
    docs, store = read(spark, folder, "documents"), run_folder(spark, "maxent")
    held_out = fold(5) == 1
    model = maxent.fit(docs.where(~held_out), store)
    scored = maxent.score(docs, model, store, {"doc_id": F.col("doc_id"), "held_out": held_out})
    return scored.select(
        "doc_id", "held_out", "n_tokens", "n_known",
        F.lit(int(model.class_tokens.sum())).cast("long").alias("train_tokens"), "base_score", "score",
    )


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learnt from labels of three quarters of them."""
    docs = read(spark, folder, "documents")
    held_out = fold(4) == 2
    net = toxicity.fit(docs.where(~held_out), read(spark, folder, "labels"))
    scored = toxicity.score(docs.select("doc_id", held_out.alias("held_out"), "text"), net)
    score = F.col("toxicity")
    return scored.select("doc_id", "held_out", score.alias("score"), (score >= toxicity.THRESHOLD).cast("int").alias("predicted"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document repeat ten-word passages of the benchmark, and of which items."""
    ensure_checkpoint_dir(spark)
    found = decontamination.find_items(read(spark, folder, "documents").select("doc_id", "text"), read(spark, folder, "benchmark"))
    n_hit = F.size("hits").cast("long")
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"),
    )


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the smallest id among its near copies."""
    ensure_checkpoint_dir(spark)
    return near_copies.link(read(spark, folder, "documents")).select("doc_id", "n_shingles", "component_id")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest rows to every twentieth embedding, by inner product."""
    rows = read(spark, folder, "embeddings")
    index = graph_index.build(rows, run_folder(spark, "graph-index"), "vec_id", "embedding")
    found = graph_index.search(index, rows.where("vec_id % 20 = 0"), 20, "vec_id", "embedding")
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def middle_filling(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as a fill-in-the-middle text, with digests of it and of the text restored from it."""
    return fill_middle.digests(read(spark, folder, "documents"))


def labelled_negatives(spark: SparkSession, embeddings: DataFrame) -> DataFrame:
    """Hard negatives for the positives of every hundredth embedding."""
    return hard_negatives.mine(embeddings, run_folder(spark, "hard-negatives"), F.col("id") % 100 == 0, "vec_id", "embedding")
