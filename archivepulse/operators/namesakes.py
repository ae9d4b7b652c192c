"""Names whose uploads lead to several directory accounts, so that they may stand for several people."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from archivepulse.functions import sqltext
from archivepulse.operators.filters import named_uploads
from archivepulse.policy import DEFAULT_POLICY, Policy


def namesakes(uploads: DataFrame, accounts: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """One row per name and account its uploads lead to, for names that lead to at least two.

    The log is brought down to one row per name and address before accounts are looked up.
    """
    found = named_uploads(uploads, policy).groupBy(F.col("changed_by_name").alias("name"), F.col("changed_by_email").alias("email"))
    identities = found.agg(F.count(F.lit(1)).alias("n"), F.min("date").alias("first_at"), F.max("date").alias("last_at"))
    per_account = identities.join(accounts.select("email", "account_id"), "email", "left").groupBy("name", "account_id").agg(
        F.sum("n").alias("uploads"), F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at")
    )
    name = Window.partitionBy("name")
    counted = per_account.select(
        "*", F.count("account_id").over(name).alias("accounts"), F.sum("uploads").over(name).alias("total_uploads")
    )
    return counted.filter("account_id IS NOT NULL AND accounts >= 2").select(
        "name", "account_id", "uploads", "first_at", "last_at", "accounts", "total_uploads"
    )


NAMESAKES_SQL = f"""
WITH led AS (
  SELECT u.changed_by_name AS name, a.account_id, u.date
  FROM (SELECT * FROM uploads WHERE {sqltext.NAMED}) u LEFT JOIN accounts a ON a.email = u.changed_by_email),
names AS (SELECT name, count(DISTINCT account_id) AS accounts, count(*) AS total_uploads FROM led GROUP BY 1)
SELECT l.name, l.account_id, count(*) AS uploads, min(l.date) AS first_at, max(l.date) AS last_at, n.accounts, n.total_uploads
FROM led l JOIN names n ON n.name = l.name
WHERE l.account_id IS NOT NULL AND n.accounts >= 2
GROUP BY l.name, l.account_id, n.accounts, n.total_uploads
"""
