"""How many people the uploads of each source package rest on."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from archivepulse.functions import sqltext
from archivepulse.operators.filters import named_uploads
from archivepulse.policy import DEFAULT_POLICY, Policy


def package_dependence(uploads: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Per package: uploads, uploaders, the busiest one, and how few people made half of the uploads.

    People with equally many uploads to a package are counted together, so a package with
    very many uploaders still has few rows to put in order.
    """
    pairs = named_uploads(uploads, policy).groupBy("source", F.col("changed_by_name").alias("name")).agg(
        F.count(F.lit(1)).alias("each")
    )
    levels = pairs.groupBy("source", "each").agg(F.count(F.lit(1)).alias("people"), F.min("name").alias("first"))
    package = Window.partitionBy("source")
    busier = package.orderBy(F.col("each").desc()).rowsBetween(Window.unboundedPreceding, -1)
    made = F.col("each") * F.col("people")
    placed = levels.select(
        "*",
        F.sum(made).over(package).alias("total"),
        F.coalesce(F.sum(made).over(busier), F.lit(0)).alias("made_before"),
        F.coalesce(F.sum("people").over(busier), F.lit(0)).alias("people_before"),
    )
    # Twice the uploads still missing for half, over twice what each person here made, rounded up.
    half = F.expr("people_before + (total - 2 * made_before + 2 * each - 1) div (2 * each)")
    reaches_half = (2 * F.col("made_before") < F.col("total")) & (2 * (F.col("made_before") + made) >= F.col("total"))
    per_package = placed.groupBy("source").agg(
        F.sum(made).cast("bigint").alias("uploads"),
        F.sum("people").cast("bigint").alias("uploaders"),
        F.max_by("first", "each").alias("main_uploader"),
        F.max("each").alias("_most"),
        F.max(F.when(reaches_half, half)).cast("bigint").alias("half_uploaders"),
    )
    return per_package.select(
        "source", "uploads", "uploaders", "main_uploader", (F.col("_most") / F.col("uploads")).alias("main_share"), "half_uploaders"
    )


PACKAGE_DEPENDENCE_SQL = f"""
WITH pairs AS (SELECT source, changed_by_name AS name, count(*) AS n FROM uploads WHERE {sqltext.NAMED} GROUP BY 1, 2),
placed AS (
  SELECT *, row_number() OVER (PARTITION BY source ORDER BY n DESC, name) AS place,
         sum(n) OVER (PARTITION BY source ORDER BY n DESC, name ROWS UNBOUNDED PRECEDING) AS made,
         sum(n) OVER (PARTITION BY source) AS total
  FROM pairs)
SELECT source, CAST(max(total) AS BIGINT) AS uploads, count(*) AS uploaders, arg_min(name, place) AS main_uploader,
       max(n) / max(total) AS main_share, min(place) FILTER (WHERE 2 * made >= total) AS half_uploaders
FROM placed GROUP BY 1
"""
