"""Loads the people directory and the release list as their web service gives them: nested and ordered.

The service answers with JSON documents, one per account and one for the release list.  In
them the order of a list is its only sign of position.  They are loaded into the flat tables
that all other jobs read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from archivepulse.sources.tables import (
    ACCOUNT_EMAILS_SCHEMA,
    ACCOUNTS_SCHEMA,
    MEMBERSHIPS_SCHEMA,
    RELEASE_SERIES_SCHEMA,
)

ACCOUNT_DOCUMENT = "account_id bigint, lookup_emails array<string>, confirmed_emails array<string>, teams array<string>"
RELEASES_DOCUMENT = "releases array<struct<name: string, version: string, status: string, datereleased: string>>"

LOADED = {
    "accounts": ACCOUNTS_SCHEMA,
    "account_emails": ACCOUNT_EMAILS_SCHEMA,
    "memberships": MEMBERSHIPS_SCHEMA,
    "release_series": RELEASE_SERIES_SCHEMA,
}


def _parsed(documents: DataFrame, schema: str) -> DataFrame:
    """The documents' values; white space between them does not matter, and a malformed document fails the job."""
    return documents.select(F.from_json("document", schema, {"mode": "FAILFAST"}).alias("d")).select("d.*")


def flat_tables(accounts: DataFrame, releases: DataFrame) -> dict[str, DataFrame]:
    """The four tables held in account documents and in the release list's document (both: one ``document`` a row).

    Positions count from 0 in the order of the lists.  Times are ISO texts and keep their microseconds.
    """
    people = _parsed(accounts, ACCOUNT_DOCUMENT)

    def listed(column: str) -> Column:
        return F.posexplode(column).alias("position", "value")

    release = _parsed(releases, RELEASES_DOCUMENT).select(listed("releases")).select("position", "value.*")
    return {
        "accounts": people.select("account_id", listed("lookup_emails")).withColumnRenamed("value", "email"),
        "account_emails": people.select("account_id", listed("confirmed_emails")).withColumnRenamed("value", "email"),
        "memberships": people.select("account_id", listed("teams")).withColumnRenamed("value", "team"),
        "release_series": release.withColumn("datereleased", F.col("datereleased").cast("timestamp")),
    }


def load_snapshot(spark: SparkSession, accounts: DataFrame, releases: DataFrame, target: str) -> DataFrame:
    """Writes the flat tables below ``target``, named as all jobs expect them, and returns all their rows.

    ``table_name`` tells the table of a row; columns that it lacks are NULL.
    """
    rows = None
    for name, table in flat_tables(accounts, releases).items():
        schema, path = LOADED[name], f"{target}/{name}.parquet"
        table.select([F.col(f.name).cast(f.dataType) for f in schema.fields]).write.parquet(path)
        stored = spark.read.schema(schema).parquet(path).select(F.lit(name).alias("table_name"), *schema.fieldNames())
        rows = stored if rows is None else rows.unionByName(stored, allowMissingColumns=True)
    return rows.select(
        "table_name", "account_id", "email", "position", "team", "name", "version", "status", "datereleased"
    )


SERVICE_SNAPSHOT_SQL = """
SELECT 'accounts' AS table_name, account_id, email, NULL AS position, NULL AS team, NULL AS name, NULL AS version,
       NULL AS status, NULL AS datereleased FROM accounts
UNION ALL SELECT 'account_emails', account_id, email, NULL, NULL, NULL, NULL, NULL, NULL FROM account_emails
UNION ALL SELECT 'memberships', account_id, NULL, row_number() OVER (PARTITION BY account_id ORDER BY position) - 1, team,
       NULL, NULL, NULL, NULL FROM memberships
UNION ALL SELECT 'release_series', NULL, NULL, row_number() OVER (ORDER BY position) - 1, NULL, name, version, status,
       datereleased FROM release_series
"""
