"""Token counts of texts, kept in a cache keyed by content and tokenizer digests.

The cache is a Parquet table that only grows.  A run joins its texts' digests to it,
encodes each distinct text that is missing once, appends those counts and reads the rest.
"""

from __future__ import annotations

import functools
import hashlib
import json
import os
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
import tiktoken
import tokenizers
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from archivepulse.llm.common import pieces, ready, table
from archivepulse.llm.token_alignment import byte_level_encoding
from archivepulse.session import fresh_location, path_exists

TOKENIZER_FILE = "byte_bpe_50k.json"
LIMIT = 1024
ENCODE_BYTES = 1 << 20
_CACHE = "digest binary, tokenizer string, n_tokens long"

#: tiktoken fails on white space of a million characters.
_LONG_SPACE = re.compile(r"(?<!\s)\s{100000}")


def tokenizer_version(definition: str) -> str:
    """Digest of what decides a count: the tokenizer's definition and the libraries' versions."""
    return hashlib.sha256(f"{tokenizers.__version__} {tiktoken.__version__}\n{definition}".encode()).hexdigest()


def merges_by_rank(definition: str) -> bool:
    """True if tiktoken, which merges bytes by rank alone, gives this tokenizer's tokens.

    That holds for a plain byte-level tokenizer whose every token is encoded as itself: no two
    neighbours can then spell a token without being the pair that it is merged from.
    """
    try:
        byte_level_encoding(definition)
    except (KeyError, ValueError):
        return False
    found = json.loads(definition)
    if found["model"].get("dropout") or found["model"].get("ignore_merges"):
        return False
    model = tokenizers.Tokenizer.from_str(definition).model
    added = {token["id"] for token in found["added_tokens"]}
    vocabulary = found["model"]["vocab"].items()
    return all([token.id for token in model.tokenize(name)] == [k] for name, k in vocabulary if k not in added)


def token_counter(definition: str, by_rank: bool) -> Callable[[str], int]:
    """Counts a text's tokens; ``by_rank`` says what :func:`merges_by_rank` found.

    tiktoken takes a fraction of the time, so the tokenizers library only reads texts that need it:
    those that hold an added token and those with very long white space.
    """

    @functools.cache
    def library() -> tokenizers.Tokenizer:
        # Spark runs one task per core already.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = tokenizers.Tokenizer.from_str(definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def read_by_library(text: str) -> int:
        return len(library().encode_batch_fast([text], add_special_tokens=False)[0])

    if not by_rank:
        return read_by_library
    encoding, _ = byte_level_encoding(definition)
    added = [token["content"] for token in json.loads(definition)["added_tokens"]]

    def count(text: str) -> int:
        if any(token in text for token in added) or _LONG_SPACE.search(text):
            return read_by_library(text)
        return len(encoding.encode_ordinary(text))

    return count


def _encode(definition: str, version: str, by_rank: bool) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = token_counter(definition, by_rank)
        for batch in pieces(batches, "text", ENCODE_BYTES):
            counts = pa.array([count(text) for text in batch.column("text").to_pylist()], pa.int64())
            names = pa.array([version] * len(counts), pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("digest"), names, counts], ["digest", "tokenizer", "n_tokens"])

    return run


def count_tokens(docs: DataFrame, definition: str, cache: str) -> DataFrame:
    """doc_id, n_bytes and n_tokens of every row of ``docs`` (doc_id, text, ...).

    ``definition`` is a tokenizer's JSON text and ``cache`` the folder of the cache table,
    made if missing.  No special tokens are added; those written in a text are read as the
    tokenizer does by default.  Null counts as the empty text, and only that is normalised,
    since any other change of a text can change its count.  Repeated rows come back as often
    as they came in; other columns are ignored.
    """
    spark = ready(docs.sparkSession)
    version = tokenizer_version(definition)
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select(
        F.col("doc_id").cast("long"), text.alias("text"), F.unhex(F.sha2(text.cast("binary"), 256)).alias("digest")
    )

    def stored() -> DataFrame:
        # Two runs at a time may both add a text; their counts are equal.
        known = spark.read.schema(_CACHE).parquet(cache).where(F.col("tokenizer") == version)
        return known.groupBy("digest").agg(F.first("n_tokens").alias("n_tokens"))

    missing = rows.select("digest", "text")
    if path_exists(spark, cache):
        missing = missing.join(stored(), "digest", "left_anti")
    distinct = missing.groupBy("digest").agg(F.first("text").alias("text"))
    distinct.mapInArrow(_encode(definition, version, merges_by_rank(definition)), _CACHE).write.mode("append").parquet(cache)
    sizes = rows.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), "digest")
    return sizes.join(stored(), "digest").select("doc_id", "n_bytes", "n_tokens")


def document_token_counts(
    spark: SparkSession, root: str, tokenizer: str | None = None, cache: str | None = None
) -> DataFrame:
    """Token counts of the documents table, and which exceed the context limit.

    ``tokenizer`` is a JSON file, by default the byte-level one in the folder that
    TOKENIZER_DIR names; without ``cache`` a new one is begun.
    """
    docs = table(spark, root, "documents")
    with open(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        definition = file.read()
    counts = count_tokens(docs, definition, cache or fresh_location(spark, "token-counts"))
    return counts.withColumn("over_limit", F.col("n_tokens") > LIMIT)
