"""Prepares a training corpus: each stage takes the documents that the one before it kept.

Stages return the columns they were given, texts included.  The first adds the language (``lang_pred``
and ``score``), the last how many words the mix takes of each document (``taken``).  Between stages the
documents are written as Parquet.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from archivepulse.llm.common import ready, table
from archivepulse.llm.contamination import contaminated_documents
from archivepulse.llm.exact_dedup import exact_duplicates
from archivepulse.llm.language import fit, has_letter, held_out, with_language
from archivepulse.llm.mixing import mix_sources
from archivepulse.llm.simhash import near_duplicates
from archivepulse.session import fresh_location


def _only(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose doc_id, null included, is in ``kept``."""
    ids = kept.select(F.col("doc_id").alias("kept_id")).distinct()
    return docs.join(ids, docs["doc_id"].eqNullSafe(ids["kept_id"]), "left_semi")


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Adds each document's language and its score; drops documents without text or without a letter.

    Where no document has a label to learn from, the language stays unknown and all texts are kept.
    """
    ready(spark)
    model = fit(docs.where(~F.coalesce(held_out(F.col("doc_id")), F.lit(False))))
    return with_language(docs.where(has_letter(F.col("text"))), model)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of equal texts."""
    ready(spark)
    return _only(docs, exact_duplicates(docs).where("kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each near-duplicate group."""
    ready(spark)
    return _only(docs, near_duplicates(docs).where("doc_id <=> component_id"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold a benchmark passage."""
    found = contaminated_documents(docs, table(spark, sf_dir, "benchmark"))
    return _only(docs, found.where("not contaminated"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Adds ``taken``: how many words of each document the mix of sources takes, repeats counted.

    Rows that repeat a doc_id all get the most that is taken of one of them.
    """
    found = mix_sources(docs).groupBy(F.col("doc_id").alias("mixed_id")).agg(F.max("taken").alias("taken"))
    joined = docs.join(found, docs["doc_id"].eqNullSafe(found["mixed_id"]))
    return joined.select(*[docs[c] for c in docs.columns if c != "taken"], found["taken"])


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language", identify_language),
    ("exact_duplicates", drop_exact_copies),
    ("near_duplicates", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents table below ``sf_dir``."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        where = fresh_location(spark, f"corpus-{name}")
        found = stage(spark, docs, sf_dir)
        found.write.parquet(where)
        docs = spark.read.schema(found.schema).parquet(where)
    return docs
