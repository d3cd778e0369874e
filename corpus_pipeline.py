"""From raw documents to training pieces: five filters and encodings, one after another.

Every stage takes (spark, docs, folder) with the documents that the stage before it kept and
the folder of the other tables.  ``run`` stores each stage's result before the next begins,
so a lost executor costs at most one stage's work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm import decontamination, kneser_ney, near_copies, pieces, toxicity
from reelhouse.llm.jobs import read, tokenizer_file
from reelhouse.operators.ids import ensure_checkpoint_dir, run_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose most toxic window stays under the threshold."""
    net = toxicity.fit(docs, read(spark, folder, "labels"))
    return toxicity.score(docs, net).where(F.col("toxicity") < toxicity.THRESHOLD).select(*docs.columns)


def keep_good_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose perplexity is usual for good text in their language."""
    ensure_checkpoint_dir(spark)
    labels = read(spark, folder, "labels")
    return kneser_ney.judge(docs, labels, kneser_ney.fit(docs, labels)).where("kept").select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies, and all others."""
    ensure_checkpoint_dir(spark)
    return near_copies.keep_one(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without any passage of the benchmark."""
    ensure_checkpoint_dir(spark)
    found = decontamination.find_items(docs, read(spark, folder, "benchmark"))
    return found.where(F.size("hits") == 0).select(*docs.columns)


def encode_pieces(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document as piece ids, with a check that they restore its text."""
    return pieces.encode(docs, tokenizer_file("piece_bpe_32k.model"))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality classifier", keep_good_text),
    ("n-gram Jaccard join", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("SentencePiece encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``."""
    docs, store = read(spark, sf_dir, "documents"), run_folder(spark, "corpus-pipeline")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{store}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
