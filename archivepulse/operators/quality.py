"""Data checks over the upload log, reported as counts even when zero."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from archivepulse.functions.columns import is_valid_address
from archivepulse.policy import DEFAULT_POLICY, Policy

CHECKS = (
    "null_date",
    "null_email",
    "bot_email",
    "missing_name",
    "bad_component",
    "invalid_address",
    "null_distribution",
    "repeated_row",
)


def upload_quality_report(uploads: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Rows failing each of the eight checks; a row may fail several.

    Seven checks are counted as the log is read.  Repeated rows (NULLs compare equal)
    are looked for by a 64-bit hash; only rows whose hash repeats are read again and
    compared in full, so the count is exact and the log is never shuffled whole.
    """
    row_hash = F.xxhash64(*uploads.columns)
    repeated = uploads.groupBy(row_hash.alias("_h")).count().filter(F.col("count") > 1).select("_h")
    again = uploads.withColumn("_h", row_hash).join(repeated, "_h", "left_semi")
    copies = again.groupBy(*uploads.columns).agg((F.count(F.lit(1)) - F.lit(1)).alias("_more"))
    email, name, comp = F.col("changed_by_email"), F.col("changed_by_name"), F.col("component")
    bots = list(policy.bot_emails)
    is_bot = email.isin(bots) if bots else F.lit(False)
    conditions = {
        "null_date": F.col("date").isNull(),
        "null_email": email.isNull(),
        "bot_email": is_bot,
        "missing_name": name.isNull() | (name == F.lit("")),
        "bad_component": comp.isNull() | ~comp.isin(list(policy.components)),
        "invalid_address": email.isNotNull() & ~is_bot & ~is_valid_address(email),
        "null_distribution": F.col("distribution").isNull(),
    }
    sums = [
        F.count_if(F.coalesce(cond, F.lit(False))).alias(key)
        for key, cond in conditions.items()
    ]
    more = copies.select(F.sum("_more")).scalar()
    totals = uploads.agg(*sums).withColumn("repeated_row", more)
    entries = F.array(*[F.struct(F.lit(k).alias("check"), F.coalesce(F.col(k), F.lit(0)).cast("bigint").alias("rows")) for k in CHECKS])
    return totals.select(F.explode(entries).alias("e")).select("e.check", "e.rows")


UPLOAD_QUALITY_REPORT_SQL = """
WITH g AS (SELECT *, count(*) AS n FROM uploads GROUP BY ALL)
SELECT c.check, CAST(c.rows AS BIGINT) AS rows FROM (
  SELECT unnest([
    {'check': 'null_date', 'rows': coalesce(sum(n) FILTER (WHERE date IS NULL), 0)},
    {'check': 'null_email', 'rows': coalesce(sum(n) FILTER (WHERE changed_by_email IS NULL), 0)},
    {'check': 'bot_email', 'rows': coalesce(sum(n) FILTER (WHERE changed_by_email IN
        ('bot0@example.org', 'bot1@example.org', 'bot2@example.org')), 0)},
    {'check': 'missing_name', 'rows': coalesce(sum(n) FILTER (WHERE changed_by_name IS NULL OR changed_by_name = ''), 0)},
    {'check': 'bad_component', 'rows': coalesce(sum(n) FILTER (WHERE component IS NULL OR component NOT IN
        ('main', 'universe', 'multiverse', 'restricted', 'N/A')), 0)},
    {'check': 'invalid_address', 'rows': coalesce(sum(n) FILTER (WHERE changed_by_email IS NOT NULL
        AND changed_by_email NOT IN ('bot0@example.org', 'bot1@example.org', 'bot2@example.org')
        AND NOT regexp_full_match(changed_by_email, '[A-Za-z0-9_.+=-]+@([A-Za-z0-9-]+\\.)*[A-Za-z]{2,}\\n?')), 0)},
    {'check': 'null_distribution', 'rows': coalesce(sum(n) FILTER (WHERE distribution IS NULL), 0)},
    {'check': 'repeated_row', 'rows': coalesce(sum(n - 1), 0)}
  ]) AS c FROM g)
"""
