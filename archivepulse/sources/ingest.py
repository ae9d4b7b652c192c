"""Ingest jobs: raw files in, typed tables out.

Each job reads with a declared schema (refusing files that do not match),
adds the derived columns later jobs need, and writes a Parquet table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from archivepulse.functions import sqltext
from archivepulse.functions.columns import release_of, week_start_ms
from archivepulse.operators.people import require_unique
from archivepulse.sources.tables import (
    LOAD_LOG_SCHEMA,
    UPLOADS_SCHEMA,
    Directory,
    read_declared,
)


def typed_uploads(raw: DataFrame) -> DataFrame:
    """Adds ``release`` (distribution before its first hyphen) and ``bucket_ms`` (Monday-UTC week)."""
    return raw.withColumn("release", release_of("distribution")).withColumn("bucket_ms", week_start_ms("date"))


def ingest_uploads(spark: SparkSession, source: str, target: str, fmt: str = "parquet") -> DataFrame:
    """Reads raw upload files at ``source`` and writes the typed uploads table to ``target``."""
    typed = typed_uploads(read_declared(spark, source, UPLOADS_SCHEMA, fmt))
    typed.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def ingest_load_log(spark: SparkSession, source: str, target: str, fmt: str = "parquet") -> DataFrame:
    """Reads the loader's run log with its declared schema and writes it as a typed table."""
    read_declared(spark, source, LOAD_LOG_SCHEMA, fmt).write.mode("overwrite").parquet(target)
    return spark.read.schema(LOAD_LOG_SCHEMA).parquet(target)


def directory_accounts(directory: Directory) -> DataFrame:
    """One row per account with its lookup addresses, confirmed addresses and ordered teams.

    Fails when the lookup table holds one address twice (a lookup must give at
    most one account) or the team list holds one (account, position) twice.
    The three tables are tagged, unioned and grouped once by account.
    """
    accounts = require_unique(directory.accounts, ["email"], "directory lookup holds an address twice")
    memberships = require_unique(
        directory.memberships, ["account_id", "position"], "team list holds a position twice"
    )
    team_entry = T.StructType([T.StructField("position", T.IntegerType()), T.StructField("team", T.StringType())])
    none_str = F.lit(None).cast("string")
    tagged = (
        accounts.select("account_id", F.col("email").alias("lookup"), none_str.alias("confirmed"), F.lit(None).cast(team_entry).alias("t"))
        .unionByName(
            directory.account_emails.select(
                "account_id", none_str.alias("lookup"), F.col("email").alias("confirmed"), F.lit(None).cast(team_entry).alias("t")
            )
        )
        .unionByName(
            memberships.select(
                "account_id", none_str.alias("lookup"), none_str.alias("confirmed"), F.struct("position", "team").cast(team_entry).alias("t")
            )
        )
    )
    grouped = tagged.groupBy("account_id").agg(
        F.array_sort(F.collect_list("lookup")).alias("lookup_emails"),
        F.array_sort(F.collect_set("confirmed")).alias("confirmed_emails"),
        F.array_sort(F.collect_list("t")).alias("_teams"),
    )
    return grouped.select(
        "account_id", "lookup_emails", "confirmed_emails", F.transform("_teams", lambda e: e["team"]).alias("teams")
    )


def partition_key(release: str = "release") -> F.Column:
    """Partition value for a release that keeps NULL and '' apart: non-NULL values get a '=' prefix."""
    return F.concat(F.lit("="), F.col(release))


def store_partitioned_uploads(uploads: DataFrame, target: str) -> None:
    """Writes uploads partitioned by release and UTC month, replacing the table on re-runs.

    ``release_key`` is the release with a '=' prefix, so '' and NULL land in
    different partitions (NULL uses Spark's default partition).  Months are
    'YYYY-MM'.  The rebalance hint clusters rows by the partition columns, so
    each task writes few files, and lets adaptive execution split a busy
    release-month into several tasks and merge quiet ones.
    """
    rows = uploads.withColumn("release", release_of("distribution")).withColumn(
        "month", F.date_format("date", "yyyy-MM")
    )
    rows = rows.withColumn("release_key", partition_key())
    (
        rows.hint("rebalance", "release_key", "month")
        .write.mode("overwrite")
        .partitionBy("release_key", "month")
        .parquet(target)
    )


PARTITIONED_UPLOADS_SCHEMA = T.StructType(
    UPLOADS_SCHEMA.fields
    + [
        T.StructField("release", T.StringType()),
        T.StructField("release_key", T.StringType()),
        T.StructField("month", T.StringType()),
    ]
)


def read_partitioned_uploads(
    spark: SparkSession, target: str, releases: list[str] | None = None, months: list[str] | None = None
) -> DataFrame:
    """Reads the partitioned store; filters on releases and months prune partitions."""
    df = spark.read.schema(PARTITIONED_UPLOADS_SCHEMA).parquet(target)
    if releases is not None:
        df = df.filter(F.col("release_key").isin(["=" + r for r in releases]))
    if months is not None:
        df = df.filter(F.col("month").isin(months))
    return df.drop("release_key")


# Reference SQL (DuckDB) for the ingest jobs.
UPLOAD_INGEST_SQL = f"""
SELECT source, version, date, distribution, component, changed_by_name, changed_by_email,
       {sqltext.release()} AS release, {sqltext.week_ms("date")} AS bucket_ms
FROM uploads
"""
LOAD_LOG_INGEST_SQL = "SELECT id, source, command, start_time, end_time FROM load_log"
UPLOAD_PARTITIONED_STORE_SQL = f"""
SELECT source, version, date, distribution, component, changed_by_name, changed_by_email,
       {sqltext.release()} AS release, strftime(date AT TIME ZONE 'UTC', '%Y-%m') AS month
FROM uploads
"""
DIRECTORY_ACCOUNTS_SQL = """
WITH ids AS (SELECT account_id FROM accounts UNION SELECT account_id FROM account_emails
             UNION SELECT account_id FROM memberships)
SELECT i.account_id,
       coalesce((SELECT list(email ORDER BY email) FROM accounts a WHERE a.account_id = i.account_id), []) AS lookup_emails,
       coalesce((SELECT list(DISTINCT email ORDER BY email) FROM account_emails e WHERE e.account_id = i.account_id), [])
         AS confirmed_emails,
       coalesce((SELECT list(team ORDER BY position) FROM memberships m WHERE m.account_id = i.account_id), []) AS teams
FROM ids i
"""
