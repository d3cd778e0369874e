"""Token counts of whole texts through a stored cache of counts by content digest.

A text's count depends on its content and on the tokenizer, so counts are stored under
the two digests.  A run encodes only the distinct contents that the cache lacks, appends
their counts, and joins every row to its count.
"""

from __future__ import annotations

import base64
import hashlib
import json
import re
from collections.abc import Iterator
from functools import cached_property

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CACHE_SCHEMA = "tokenizer string, content binary, n_tokens long"

#: The split pattern of the byte-level vocabularies.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Longer runs of white space are encoded apart, since the split pattern gives up on them.
_BLANKS = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")


def _byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in a byte-level vocabulary file."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


def read_vocabulary(path: str) -> tuple[dict[bytes, int], dict[str, int]]:
    """(ranks by token bytes, special tokens) of a byte-level BPE .json or .tiktoken file."""
    with open(path, "rb") as file:
        data = file.read()
    if not path.endswith(".json"):
        return {base64.b64decode(t): int(r) for t, r in map(bytes.split, data.splitlines())}, {}
    spec = json.loads(data)
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    letters = _byte_letters()
    ranks = {bytes(letters[c] for c in t): i for t, i in spec["model"]["vocab"].items() if t not in special}
    return ranks, special


def tokenizer_digest(path: str) -> str:
    with open(path, "rb") as file:
        return hashlib.sha256(file.read() + PATTERN.encode()).hexdigest()


class Encoder:
    """Token ids of whole texts under a byte-level vocabulary, however long their runs of white space are."""

    def __init__(self, ranks: dict[bytes, int], special: dict[str, int] | None = None) -> None:
        import tiktoken

        self.ranks, self.special = ranks, special or {}
        self.codec = tiktoken.Encoding("texts", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=self.special)
        self.cut = re.compile("|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) or "(?!)")

    @cached_property
    def one_piece(self):
        """The vocabulary for runs that are a piece by themselves; most inputs have none."""
        import tiktoken

        return tiktoken.Encoding("piece", pat_str="(?s:.+)", mergeable_ranks=self.ranks, special_tokens={})

    def encode(self, text: str) -> list[int]:
        """The ids of ``text``, special strings in it as their own ids."""
        if not self.special:
            return self._plain(text)
        if not _BLANKS.search(text):
            return self.codec.encode(text, allowed_special=set(self.special), disallowed_special=())
        ids, at = [], 0
        for found in self.cut.finditer(text):
            ids += [*self._plain(text[at : found.start()]), self.special[found[0]]]
            at = found.end()
        return ids + self._plain(text[at:])

    def _plain(self, text: str) -> list[int]:
        """A run of white space is one piece, but for its last character if more text follows."""
        ids, at = [], 0
        for run in _BLANKS.finditer(text):
            end = run.end() - (run.end() < len(text))
            ids += self.codec.encode_ordinary(text[at : run.start()]) + self.one_piece.encode_ordinary(text[run.start() : end])
            at = end
        return ids + self.codec.encode_ordinary(text[at:])


def _encode_counts(ranks: dict[bytes, int], special: dict[str, int], tokenizer: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(ranks, special)
        for batch in batches:
            counts = [len(encoder.encode(t.as_py())) for t in batch["text"]]
            names = pa.array([tokenizer] * len(counts), pa.string())
            yield pa.RecordBatch.from_arrays(
                [names, batch["content"], pa.array(counts, pa.int64())], ["tokenizer", "content", "n_tokens"]
            )

    return run


def read_cache(spark: SparkSession, path: str, tokenizer: str) -> DataFrame:
    """(content, n_tokens) stored for a tokenizer; empty before the first run.

    Two runs that met the same content at once may both have stored it; one row is kept.
    """
    try:
        stored = spark.read.schema(CACHE_SCHEMA).parquet(path)
        stored.isEmpty()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        stored = spark.createDataFrame([], CACHE_SCHEMA)
    return stored.where(F.col("tokenizer") == tokenizer).groupBy("content").agg(F.max("n_tokens").alias("n_tokens"))


def count_tokens(docs: DataFrame, tokenizer_path: str, cache_path: str) -> DataFrame:
    """doc_id, n_bytes, content and n_tokens of every row.

    A null text counts as empty and has no tokens.  Special strings inside a text become
    their single token; nothing is added, cut or padded, however long a text is.  Repeated texts are encoded once
    per cache, not once per row.
    """
    spark = docs.sparkSession
    tokenizer = tokenizer_digest(tokenizer_path)
    ranks, special = read_vocabulary(tokenizer_path)
    text = F.coalesce(F.col("text"), F.lit(""))
    keyed = docs.select("doc_id", text.alias("text")).withColumn("content", F.unhex(F.sha2(F.col("text"), 256)))
    known = read_cache(spark, cache_path, tokenizer)
    missing = (
        keyed.select("content", "text")
        .groupBy("content")
        .agg(F.any_value("text").alias("text"))
        .join(known, "content", "left_anti")
    )
    missing.select("content", "text").mapInArrow(_encode_counts(ranks, special, tokenizer), CACHE_SCHEMA).write.mode(
        "append"
    ).parquet(cache_path)
    counts = read_cache(spark, cache_path, tokenizer)
    sized = keyed.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), "content")
    return sized.join(counts, "content", "left").select("doc_id", "n_bytes", "content", "n_tokens")
