"""How many of each release's first-time uploaders keep contributing to later releases."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from archivepulse.functions import sqltext
from archivepulse.operators.rankings import release_name_counts
from archivepulse.policy import DEFAULT_POLICY, Policy


def uploader_retention(uploads: DataFrame, release_series: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """One row per pair of a release and itself or a newer one: the first release's newcomers active in the second.

    A person belongs to the oldest listed release they uploaded to.  The pairs come from the
    fixed release list, so pairs without uploads are there as well.
    """
    listed = release_series.select(F.col("name").alias("release"), "position")
    places = release_name_counts(uploads, policy).join(listed, "release").groupBy("name").agg(
        F.max("position").alias("first_at"), F.collect_set("position").alias("places")
    )
    active = places.select("first_at", F.explode("places").alias("active_at")).groupBy("first_at", "active_at").agg(
        F.count(F.lit(1)).alias("found")
    )
    series = release_series.agg(F.collect_list(F.struct("position", "name")).alias("series"))
    pairs = series.select("series", F.explode("series").alias("cohort")).select(
        "cohort", F.explode(F.filter("series", lambda r: r["position"] <= F.col("cohort.position"))).alias("release")
    )
    joined = pairs.join(
        active,
        (F.col("cohort.position") == F.col("first_at")) & (F.col("release.position") == F.col("active_at")),
        "left",
    ).select(
        F.col("cohort.name").alias("cohort"),
        F.col("release.name").alias("release"),
        F.coalesce("found", F.lit(0)).cast("bigint").alias("active"),
    )
    # The newcomers themselves are those active in their first release.
    own = F.when(F.col("cohort") == F.col("release"), F.col("active"))
    sized = joined.withColumn("cohort_size", F.max(own).over(Window.partitionBy("cohort")))
    share = F.when(F.col("cohort_size") > 0, F.col("active") / F.col("cohort_size"))
    return sized.select("cohort", "release", "cohort_size", "active", share.alias("share"))


UPLOADER_RETENTION_SQL = f"""
WITH listed AS (
  SELECT DISTINCT u.changed_by_name AS name, s.position
  FROM (SELECT * FROM uploads WHERE {sqltext.NAMED}) u JOIN release_series s ON s.name = {sqltext.release("u.distribution")}),
firsts AS (SELECT name, max(position) AS first_at FROM listed GROUP BY 1),
sizes AS (SELECT first_at, count(*) AS people FROM firsts GROUP BY 1),
active AS (SELECT first_at, position, count(*) AS people FROM listed JOIN firsts USING (name) GROUP BY 1, 2)
SELECT c.name AS cohort, r.name AS release, coalesce(s.people, 0) AS cohort_size, coalesce(a.people, 0) AS active,
       coalesce(a.people, 0) / s.people AS share
FROM release_series c JOIN release_series r ON r.position <= c.position
LEFT JOIN sizes s ON s.first_at = c.position
LEFT JOIN active a ON a.first_at = c.position AND a.position = r.position
"""
