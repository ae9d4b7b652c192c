"""Declared schemas of the input tables and strict readers for them.

Every reader names its schema instead of inferring one, and refuses a file whose
columns do not match it: a missing or retyped column fails the job rather than
turning into a column of NULLs.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from archivepulse.session import folder_size, path_exists, state_root

UPLOADS_SCHEMA = T.StructType(
    [
        T.StructField("source", T.StringType()),
        T.StructField("version", T.StringType()),
        T.StructField("date", T.TimestampType()),
        T.StructField("distribution", T.StringType()),
        T.StructField("component", T.StringType()),
        T.StructField("changed_by_name", T.StringType()),
        T.StructField("changed_by_email", T.StringType()),
    ]
)

#: A feed of changes: the upload's columns hold its state after the change.
UPLOAD_CHANGES_SCHEMA = T.StructType(
    [
        T.StructField("change_id", T.LongType()),
        T.StructField("upload_id", T.LongType()),
        T.StructField("kind", T.StringType()),
        *UPLOADS_SCHEMA.fields,
    ]
)

LOAD_LOG_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("source", T.StringType()),
        T.StructField("command", T.StringType()),
        T.StructField("start_time", T.TimestampType()),
        T.StructField("end_time", T.TimestampType()),
    ]
)

RELEASE_SERIES_SCHEMA = T.StructType(
    [
        T.StructField("position", T.IntegerType()),
        T.StructField("name", T.StringType()),
        T.StructField("version", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("datereleased", T.TimestampType()),
    ]
)

FREEZE_DATES_SCHEMA = T.StructType(
    [T.StructField("name", T.StringType()), T.StructField("freeze_date", T.StringType())]
)

ACCOUNTS_SCHEMA = T.StructType(
    [T.StructField("email", T.StringType()), T.StructField("account_id", T.LongType())]
)

ACCOUNT_EMAILS_SCHEMA = T.StructType(
    [T.StructField("account_id", T.LongType()), T.StructField("email", T.StringType())]
)

MEMBERSHIPS_SCHEMA = T.StructType(
    [
        T.StructField("account_id", T.LongType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("team", T.StringType()),
    ]
)

MANUAL_NAMES_SCHEMA = T.StructType([T.StructField("name", T.StringType())])

SCHEMAS: dict[str, T.StructType] = {
    "uploads": UPLOADS_SCHEMA,
    "load_log": LOAD_LOG_SCHEMA,
    "release_series": RELEASE_SERIES_SCHEMA,
    "freeze_dates": FREEZE_DATES_SCHEMA,
    "accounts": ACCOUNTS_SCHEMA,
    "account_emails": ACCOUNT_EMAILS_SCHEMA,
    "memberships": MEMBERSHIPS_SCHEMA,
    "manual_names": MANUAL_NAMES_SCHEMA,
}


# File footers read at the same time.
FOOTER_READERS = 16

# Files found to match a schema, as listed in the shared state folder.
_CHECKED_FILES = "path string, length bigint, modified bigint, layout string"


class SchemaMismatch(ValueError):
    """A stored file lacks a declared column or holds it with another type."""


def _compatible(found: T.DataType, declared: T.DataType) -> bool:
    if found == declared:
        return True
    # Parquet may hold instants with or without a zone flag; both are timestamps.
    timestamps = (T.TimestampType, T.TimestampNTZType)
    return isinstance(found, timestamps) and isinstance(declared, timestamps)


def check_schema(found: T.StructType, declared: T.StructType, what: str) -> None:
    fields = {f.name: f.dataType for f in found.fields}
    problems = []
    for f in declared.fields:
        if f.name not in fields:
            problems.append(f"missing column {f.name}")
        elif not _compatible(fields[f.name], f.dataType):
            problems.append(f"column {f.name} is {fields[f.name].simpleString()}, not {f.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{what}: " + "; ".join(problems))


def footer_layout(spark: SparkSession, name: str) -> str:
    """The columns a Parquet file declares, as text; only its footer is read."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    file = jvm.org.apache.parquet.hadoop.util.HadoopInputFile.fromPath(jvm.org.apache.hadoop.fs.Path(name), conf)
    reader = jvm.org.apache.parquet.hadoop.ParquetFileReader.open(file)
    try:
        return reader.getFooter().getFileMetaData().getSchema().toString()
    finally:
        reader.close()


# Sizes of folders whose files this process has checked, keyed by (path, layout).
_SEEN: dict[tuple[str, str], tuple[int, int, int]] = {}


def check_parquet_files(spark: SparkSession, path: str, declared: T.StructType) -> None:
    """Fails, naming the file, if any Parquet file at or below ``path`` differs from ``declared``.

    Files that matched are listed in a table in the shared state folder.  An anti join with
    it leaves the files no job has checked yet, and only their footers are opened, many at
    a time.  Files written alike share one layout, and each layout is compared once.  While
    a folder keeps its number of files and its size, a session does not list it again.
    """
    layout = declared.simpleString()
    size = folder_size(spark, path)
    if _SEEN.get((path, layout)) == size:
        return
    known = f"{state_root(spark)}/checked-files"
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    modified = F.unix_micros("modificationTime").alias("modified")
    files = files.select("path", "length", modified, F.lit(layout).alias("layout"))
    if path_exists(spark, known):
        files = files.join(spark.read.schema(_CHECKED_FILES).parquet(known), files.columns, "left_anti")
    new = files.collect()
    with ThreadPoolExecutor(FOOTER_READERS) as pool:
        layouts = pool.map(lambda file: footer_layout(spark, file.path), new)
        samples = {text: file.path for file, text in zip(new, layouts, strict=True)}
    for name in samples.values():
        check_schema(spark.read.parquet(name).schema, declared, name)
    if new:
        spark.createDataFrame(new, _CHECKED_FILES).coalesce(1).write.mode("append").parquet(known)
    _SEEN[path, layout] = size


def read_declared(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """Reads all files at or below ``path`` with ``schema``, in sub-folders too.

    Files that declare their own columns are compared with it first, Parquet files once each.
    Timestamps stored without a zone are taken as UTC instants.  Text formats carry no schema
    of their own and are parsed with the declared one, failing on malformed rows.
    """
    reader = spark.read.option("recursiveFileLookup", True)
    if fmt == "parquet":
        check_parquet_files(spark, path, schema)
    elif fmt == "orc":
        check_schema(reader.format(fmt).load(path).schema, schema, path)
    else:
        reader = reader.option("mode", "FAILFAST")
    return reader.schema(schema).format(fmt).load(path)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One of the eight input tables below ``root``, read with its declared schema."""
    return read_declared(spark, table_path(root, name), SCHEMAS[name])


@dataclass(frozen=True)
class Directory:
    """A snapshot of the people directory."""

    accounts: DataFrame
    account_emails: DataFrame
    memberships: DataFrame


@dataclass(frozen=True)
class Inputs:
    """All inputs of the activity report, as lazily read DataFrames."""

    uploads: DataFrame
    load_log: DataFrame
    release_series: DataFrame
    freeze_dates: DataFrame
    directory: Directory
    manual_names: DataFrame


def load_inputs(spark: SparkSession, root: str) -> Inputs:
    def r(name: str) -> DataFrame:
        return read_table(spark, root, name)

    return Inputs(
        uploads=r("uploads"),
        load_log=r("load_log"),
        release_series=r("release_series"),
        freeze_dates=r("freeze_dates"),
        directory=Directory(r("accounts"), r("account_emails"), r("memberships")),
        manual_names=r("manual_names"),
    )
