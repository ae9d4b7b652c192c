"""Names that differ only in case, white space or the way accents are encoded."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from archivepulse.functions import sqltext
from archivepulse.operators.filters import named_uploads
from archivepulse.policy import DEFAULT_POLICY, Policy

#: A run of what Unicode calls white space.
_SPACE = r"[\t-\r \x{85}\p{Z}]+"


@F.pandas_udf(T.StringType())
def _composed(names: pd.Series) -> pd.Series:
    return names.map(lambda name: unicodedata.normalize("NFC", name), na_action="ignore")


def spelling_key(name: Column) -> Column:
    """Equal for all spellings of a name: composed, in lower case, with single inner spaces."""
    return F.trim(F.regexp_replace(F.lower(_composed(name)), _SPACE, " "))


def name_spellings(uploads: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Every exact name that is also written in another way, with its most used spelling.

    Spark has no function for Unicode composition, so Python composes the names, each once:
    the uploads are counted per exact name before.
    """
    names = named_uploads(uploads, policy).groupBy(F.col("changed_by_name").alias("name")).agg(
        F.count(F.lit(1)).alias("uploads")
    )
    alike = Window.partitionBy("_key")
    main = F.min(F.struct((-F.col("uploads")).alias("order"), "name")).over(alike)
    return (
        names.withColumn("_key", spelling_key(F.col("name")))
        .select(
            "name",
            main["name"].alias("main_name"),
            F.count(F.lit(1)).over(alike).alias("spellings"),
            "uploads",
            F.sum("uploads").over(alike).cast("bigint").alias("total_uploads"),
        )
        .filter(F.col("spellings") > 1)
    )


NAME_SPELLINGS_SQL = f"""
WITH names AS (SELECT changed_by_name AS name, count(*) AS uploads FROM uploads WHERE {sqltext.NAMED} GROUP BY 1),
keyed AS (
  SELECT *, regexp_replace({sqltext.strip_space("lower(nfc_normalize(name))")}, '[\\s\\x{{0B}}\\x{{85}}\\p{{Z}}]+', ' ', 'g') AS key
  FROM names)
SELECT name, first_value(name) OVER (PARTITION BY key ORDER BY uploads DESC, name) AS main_name,
       count(*) OVER (PARTITION BY key) AS spellings, uploads,
       CAST(sum(uploads) OVER (PARTITION BY key) AS BIGINT) AS total_uploads
FROM keyed QUALIFY count(*) OVER (PARTITION BY key) > 1
"""
