"""Durable tables: the people table, tables filled by streams, text and JSON sinks.

They live below a folder the caller names (on a cluster, inside the shared checkpoint folder).
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from archivepulse.session import list_children, path_exists

PEOPLE_SCHEMA = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("emails", T.ArrayType(T.StringType())),
        T.StructField("uploads", T.LongType()),
        T.StructField("affiliation", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)


def write_batch(rows: DataFrame, path: str, batch: int) -> None:
    """Stores the rows of a stream's batch as a partition of the table at ``path``.

    Spark replaces only the partitions that are written, so a batch that is run again
    after a crash takes the place of its first attempt.
    """
    labelled = rows.withColumn("batch", F.lit(batch).cast("bigint"))
    writer = labelled.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("batch").parquet(path)


def read_batches(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The stored rows of all batches, each with its ``batch``; no rows before the first."""
    columns = T.StructType([*schema.fields, T.StructField("batch", T.LongType())])
    if not path_exists(spark, path):
        return spark.createDataFrame([], columns)
    return spark.read.schema(columns).parquet(path)


def _complete(spark: SparkSession, path: str) -> list[str]:
    """Folders below ``path`` that :func:`write_anew` has filled completely, oldest first."""
    numbers = sorted(int(n.removeprefix("written=")) for n in list_children(spark, path) if n.startswith("written="))
    return [f for f in (f"{path.rstrip('/')}/written={n}" for n in numbers) if path_exists(spark, f"{f}/_SUCCESS")]


def write_anew(rows: DataFrame, path: str) -> DataFrame:
    """Stores a whole table anew in a folder of its own below ``path``, and returns it as stored.

    Readers take the newest complete folder, so the old table stays readable while the new one
    is written, and after a write that failed.
    """
    rows.write.parquet(f"{path.rstrip('/')}/written={time.time_ns()}")
    return rows.sparkSession.read.schema(rows.schema).parquet(_complete(rows.sparkSession, path)[-1])


def write_people(people: DataFrame, path: str) -> None:
    """Stores the people table as Parquet; an unknown affiliation stays NULL."""
    write_anew(people.select([F.col(f.name).cast(f.dataType) for f in PEOPLE_SCHEMA.fields]), path)


def read_people(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(PEOPLE_SCHEMA).parquet(_complete(spark, path)[-1])


def people_exist(spark: SparkSession, path: str) -> bool:
    return bool(_complete(spark, path))


def load_or_classify(spark: SparkSession, path: str, classify, refresh: bool = False) -> DataFrame:
    """Returns the stored people table, or classifies, stores and returns it.

    ``classify`` is a no-argument callable giving the fresh people DataFrame.
    The stored table never expires on its own; ``refresh=True`` rebuilds it.
    """
    if refresh or not people_exist(spark, path):
        write_people(classify(), path)
    return read_people(spark, path)


def copy_escape(text):
    """Text-format escaping of one value: backslash, tab, newline and carriage return."""
    out = F.regexp_replace(text, r"\\", r"\\\\")
    out = F.regexp_replace(out, "\t", r"\\t")
    out = F.regexp_replace(out, "\n", r"\\n")
    return F.regexp_replace(out, "\r", r"\\r")


def write_tab_separated(df: DataFrame, columns: list[str], path: str) -> None:
    """Headerless tab-separated text with backslash escapes, no quoting."""
    line = F.concat_ws("\t", *[copy_escape(F.col(c)) for c in columns])
    df.select(line.alias("value")).write.mode("overwrite").text(path)


def read_tab_separated(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Reads back :func:`write_tab_separated` output, undoing the escapes."""
    lines = spark.read.text(path)
    parts = F.split(F.col("value"), "\t")

    def unescape(c):
        # Decode \\ last-to-first safely: protect escaped backslashes with a NUL mark.
        out = F.regexp_replace(c, r"\\\\", "\u0000")
        out = F.regexp_replace(out, r"\\t", "\t")
        out = F.regexp_replace(out, r"\\n", "\n")
        out = F.regexp_replace(out, r"\\r", "\r")
        return F.regexp_replace(out, "\u0000", "\\\\")

    return lines.select(*[unescape(parts[i]).alias(c) for i, c in enumerate(columns)])


def write_ordered_lines(df: DataFrame, order: list, line: str, path: str) -> None:
    """Writes one text line per row; part files follow ``order`` (range-partitioned sort)."""
    df.orderBy(*order).select(F.col(line).alias("value")).write.mode("overwrite").text(path)


def write_name_keyed_json(people: DataFrame, path: str) -> None:
    """Writes the people as ONE JSON object keyed by name, spread over ordered part files.

    Each person is one line ``"name":{...}``; the first line opens the object,
    every other line starts with a comma, and a final line closes it.  Concatenating
    the part files in order yields the document, yet no task holds all people.
    The first and last names are scalar subqueries.
    """
    value = F.to_json(
        F.struct(
            F.col("name"),
            F.col("emails").alias("email"),
            F.col("uploads").alias("count"),
            F.col("affiliation"),
        ),
        {"ignoreNullFields": "false"},
    )
    key = F.to_json(F.array(F.col("name")))  # ["name"], a safely quoted JSON string
    entry = F.concat(F.expr("substring({0}, 2, length({0}) - 2)".format("_key")), F.lit(":"), value)
    first = people.select(F.min("name")).scalar()
    last = people.select(F.max("name")).scalar()
    line = F.concat(
        F.when(F.col("name") == first, F.lit("{")).otherwise(F.lit(",")),
        F.col("_entry"),
        F.when(F.col("name") == last, F.lit("\n}")).otherwise(F.lit("")),
    )
    rows = people.withColumn("_key", key).withColumn("_entry", entry)
    rows.orderBy("name").select(line.alias("value")).write.mode("overwrite").text(path)


PERSON_JSON_SCHEMA = "struct<name:string, email:array<string>, count:bigint, affiliation:string>"


def read_name_keyed_json(spark: SparkSession, path: str) -> DataFrame:
    """Reads a JSON object of people keyed by name, in any layout, into one row per person.

    Lines as :func:`write_name_keyed_json` writes them each hold one person and are parsed in
    parallel.  If any line is none, as in an indented document, each file is parsed as a whole.
    """
    lines = spark.read.text(path).filter(~F.col("value").rlike(r"^\s*\}?\s*$"))
    entry = F.concat(F.lit("{"), F.regexp_replace("value", r"^[{,]", ""), F.lit("}"))
    # The last line of a document on one line closes the object itself.
    entry = F.try_parse_json(F.regexp_replace(entry, r"\}\}\}$", "}}"))
    documents = lines.select(entry.alias("document"))
    if not documents.filter("document IS NULL").isEmpty():
        documents = spark.read.text(path, wholetext=True).select(F.parse_json("value").alias("document"))
    entries = documents.lateralJoin(spark.tvf.variant_explode(F.col("document").outer()))
    person = F.variant_get("value", "$", PERSON_JSON_SCHEMA)
    return entries.select(F.col("key").alias("name"), person.alias("p")).select(
        "name",
        F.array_sort(F.col("p.email")).alias("emails"),
        F.col("p.count").alias("uploads"),
        F.col("p.affiliation").alias("affiliation"),
    )
