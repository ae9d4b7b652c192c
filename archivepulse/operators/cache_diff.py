"""Comparing a stored people table with a fresh classification."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def people_diff(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """Names new, gone, or with a changed affiliation (NULL equals NULL); unchanged names are absent."""
    old = stored.select("name", F.col("affiliation").alias("old_affiliation"), F.lit(True).alias("_in_old"))
    new = fresh.select(
        "name", F.col("affiliation").alias("new_affiliation"), "uploads", F.lit(True).alias("_in_new")
    )
    both = old.join(new, "name", "full_outer")
    change = (
        F.when(F.col("_in_old").isNull(), F.lit("new"))
        .when(F.col("_in_new").isNull(), F.lit("gone"))
        .when(~F.col("old_affiliation").eqNullSafe(F.col("new_affiliation")), F.lit("changed"))
    )
    return both.select("name", change.alias("change"), "old_affiliation", "new_affiliation", "uploads").filter(
        F.col("change").isNotNull()
    )
