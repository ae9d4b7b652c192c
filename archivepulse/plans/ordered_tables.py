"""The report's series and uploader counts as tables that read from top to bottom."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from archivepulse.functions import sqltext
from archivepulse.operators.affiliation import weekly_by_affiliation
from archivepulse.operators.ordering import global_rank
from archivepulse.operators.rankings import uploader_counts
from archivepulse.operators.weekly import weekly_by_component
from archivepulse.policy import DEFAULT_POLICY, Policy


def _write_in_order(rows: DataFrame, order: list[Column], path: str) -> None:
    """Numbers the rows and writes them so that the files, taken by name, hold them in order."""
    numbered = global_rank(rows, order, "line").withColumn("line", F.col("line").cast("bigint"))
    numbered.orderBy("line").write.parquet(path)


def ordered_report_tables(uploads: DataFrame, people: DataFrame, location: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Writes three ordered tables below the new folder ``location`` and returns all their rows.

    The weekly series run by week and then by component or label; the uploader counts by
    release, then from the most uploads down.  NULL weeks and releases come last.  An
    unknown or missing component fails the job.
    """
    no_name = F.lit(None).cast("string").alias("name")
    by_week = [F.col("bucket_ms").asc_nulls_last(), F.col("series").asc()]
    components = weekly_by_component(uploads, policy).select("bucket_ms", F.col("component").alias("series"), no_name, "uploads")
    labels = weekly_by_affiliation(uploads, people, policy).select("bucket_ms", F.col("affiliation").alias("series"), no_name, "uploads")
    counts = uploader_counts(uploads, policy).select(
        F.lit(None).cast("bigint").alias("bucket_ms"), F.col("release").alias("series"), "name", "uploads"
    )
    by_release = [F.col("series").asc_nulls_last(), F.col("uploads").desc(), F.col("name").asc()]
    tables = {
        "weekly_by_component": (components, by_week),
        "weekly_by_affiliation": (labels, by_week),
        "uploader_counts": (counts, by_release),
    }
    for table, (rows, order) in tables.items():
        _write_in_order(rows.withColumn("table_name", F.lit(table)), order, f"{location}/{table}")
    written = uploads.sparkSession.read.parquet(*[f"{location}/{table}" for table in tables])
    return written.select("table_name", "line", "bucket_ms", "series", "name", "uploads")


ORDERED_REPORT_TABLES_SQL = f"""
WITH {sqltext.PEOPLE_CTES},
series AS (
  SELECT 'weekly_by_component' AS table_name, {sqltext.week_ms("date")} AS bucket_ms, component AS series, count(*) AS uploads
  FROM uploads WHERE {sqltext.KEPT} GROUP BY 2, 3
  UNION ALL
  SELECT 'weekly_by_affiliation', {sqltext.week_ms("date")}, affiliation, count(*) FROM labelled GROUP BY 2, 3),
counts AS (SELECT {sqltext.release()} AS series, changed_by_name AS name, count(*) AS uploads
           FROM uploads WHERE {sqltext.NAMED} GROUP BY 1, 2 HAVING count(*) >= 10)
SELECT table_name, row_number() OVER (PARTITION BY table_name ORDER BY bucket_ms NULLS LAST, series) AS line,
       bucket_ms, series, NULL AS name, uploads
FROM series
UNION ALL
SELECT 'uploader_counts', row_number() OVER (ORDER BY series NULLS LAST, uploads DESC, name), NULL, series, name, uploads
FROM counts
"""
