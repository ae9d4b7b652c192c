"""Weekly activity series: by component, by affiliation, gap-filled and nested.

Series are kept in long form (bucket_ms, key, uploads); a NULL upload date forms
its own NULL bucket.  Gap filling uses only weeks that occur in the result, so
weeks without any upload stay absent.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from archivepulse.functions import sqltext
from archivepulse.functions.columns import week_start_ms
from archivepulse.operators.filters import kept_uploads, named_condition, require_components
from archivepulse.policy import DEFAULT_POLICY, Policy


def weekly_by_component(uploads: DataFrame, policy: Policy = DEFAULT_POLICY, check: bool = True) -> DataFrame:
    """Kept uploads per Monday-UTC week and component; fails on an unknown component."""
    counted = (
        kept_uploads(uploads, policy)
        .groupBy(week_start_ms("date").alias("bucket_ms"), "component")
        .agg(F.count(F.lit(1)).alias("uploads"))
    )
    return require_components(counted, policy.components) if check else counted


def component_totals(uploads: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Upload total of each of the declared components, zeros included; fails on others."""
    counted = kept_uploads(uploads, policy).groupBy("component").agg(F.count(F.lit(1)).alias("uploads"))
    counted = require_components(counted, policy.components)
    # Few rows, so one map holds them; a join would let Spark drop a NULL key before the check.
    totals = counted.agg(F.map_from_entries(F.collect_list(F.struct("component", "uploads"))).alias("_totals"))
    keys = totals.select("_totals", F.explode(F.array(*[F.lit(c) for c in policy.components])).alias("component"))
    return keys.select(
        "component", F.coalesce(F.element_at("_totals", F.col("component")), F.lit(0)).cast("bigint").alias("uploads")
    )


def week_spine(uploads: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Distinct weeks holding at least one kept upload (no calendar is generated)."""
    kept = kept_uploads(uploads, policy).filter(F.col("date").isNotNull())
    return kept.select(week_start_ms("date").alias("bucket_ms")).distinct()


def _dense(weekly: DataFrame, key: str, keys: Sequence[str] | DataFrame) -> DataFrame:
    """Gives every key a value for each non-NULL week of ``weekly``, zero if need be.

    Each week's counts are gathered into a small map (at most one entry per key),
    then one row per declared key is generated from it: no join and no cross
    product, only a group by week.
    """
    per_week = weekly.filter(F.col("bucket_ms").isNotNull()).groupBy("bucket_ms").agg(
        F.map_from_entries(F.collect_list(F.struct(key, "uploads"))).alias("_counts")
    )
    if isinstance(keys, DataFrame):
        raise TypeError("keys must be a sequence of values")
    exploded = per_week.select("bucket_ms", "_counts", F.explode(F.array(*[F.lit(k) for k in keys])).alias(key))
    return exploded.select(
        "bucket_ms",
        key,
        F.coalesce(F.element_at("_counts", F.col(key)), F.lit(0)).cast("bigint").alias("uploads"),
    )


def dense_weekly_by_component(weekly: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Five rows per week that holds any kept upload, one per component."""
    return _dense(weekly, "component", policy.components)


def dense_weekly_by_affiliation(weekly: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Both labels for every non-NULL week, restricted to labels seen anywhere in ``weekly``."""
    seen = weekly.select("affiliation").distinct()  # at most the two labels: safe to broadcast
    dense = _dense(weekly, "affiliation", (policy.sponsor_label, policy.community_label))
    return dense.join(F.broadcast(seen), "affiliation", "left_semi").select("bucket_ms", "affiliation", "uploads")


def nest_series(
    weekly: DataFrame,
    key: str,
    keys: Sequence[str] | None = None,
    with_total: bool = False,
) -> DataFrame:
    """Regroups long rows as one ordered list of (bucket_ms, uploads) per key.

    The list is sorted by week with the NULL bucket last.  With ``keys``, every
    declared key gets a row and keys without rows get an empty list.  A list
    holds one entry per week, so its length grows with the time span only.
    """
    ordered = F.array_sort(
        F.collect_list(F.struct(F.col("bucket_ms").isNull().alias("_null"), "bucket_ms", "uploads"))
    )
    pairs = F.transform(ordered, lambda e: F.struct(e["bucket_ms"].alias("bucket_ms"), e["uploads"].alias("uploads")))
    aggs = [pairs.alias("series")]
    if with_total:
        aggs.append(F.sum("uploads").cast("bigint").alias("total"))
    nested = weekly.groupBy(key).agg(*aggs)
    if keys is None:
        return nested
    # One entry per key.  A join would let Spark drop a NULL key before the caller's check.
    found = nested.agg(F.map_from_entries(F.collect_list(F.struct(key, "series"))).alias("_found"))
    declared = found.select("_found", F.explode(F.array(*[F.lit(k) for k in keys])).alias(key))
    empty = F.array().cast("array<struct<bucket_ms:bigint,uploads:bigint>>")
    return declared.select(key, F.coalesce(F.element_at("_found", F.col(key)), empty).alias("series"))


def unique_uploaders_weekly(uploads: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Distinct exact names and kept named uploads per week (NULL dates left out).

    Counted in two steps, (week, name) then week, so repeated rows and a hot
    uploader are absorbed by partial aggregation before either shuffle.
    """
    rows = kept_uploads(uploads, policy).filter(named_condition() & F.col("date").isNotNull())
    per_name = rows.groupBy(week_start_ms("date").alias("bucket_ms"), "changed_by_name").agg(
        F.count(F.lit(1)).alias("n")
    )
    return per_name.groupBy("bucket_ms").agg(
        F.count(F.lit(1)).alias("uploaders"), F.sum("n").cast("bigint").alias("uploads")
    )


def approx_unique_uploaders_weekly(
    uploads: DataFrame, policy: Policy = DEFAULT_POLICY, rsd: float = 0.01
) -> DataFrame:
    """HyperLogLog++ estimate of distinct names per week (relative standard deviation ``rsd``)."""
    rows = kept_uploads(uploads, policy).filter(named_condition() & F.col("date").isNotNull())
    return rows.groupBy(week_start_ms("date").alias("bucket_ms")).agg(
        F.approx_count_distinct("changed_by_name", rsd).cast("double").alias("uploaders_estimate")
    )


def approx_weekly_upload_quantiles(
    weekly: DataFrame, quantiles: Sequence[float] = (0.25, 0.5, 0.75, 0.9), accuracy: int = 10_000
) -> DataFrame:
    """Per component, approximate quantiles of weekly counts (rank error 1/accuracy)."""
    weeks = weekly.filter(F.col("bucket_ms").isNotNull())
    q = F.percentile_approx("uploads", list(quantiles), accuracy)
    agg = weeks.groupBy("component").agg(F.count(F.lit(1)).alias("weeks"), q.alias("_q"))
    names = [f"p{round(x * 100)}" for x in quantiles]
    return agg.select(
        "component", "weeks", *[F.col("_q")[i].cast("bigint").alias(n) for i, n in enumerate(names)]
    )


# Reference SQL (DuckDB) stating what the weekly jobs return.
_WEEK = sqltext.week_ms("date")
WEEKLY_BY_COMPONENT_SQL = f"""
SELECT {_WEEK} AS bucket_ms, component, count(*) AS uploads
FROM uploads WHERE {sqltext.KEPT} GROUP BY 1, 2
"""
COMPONENT_TOTALS_SQL = f"""
SELECT c.component, CAST(count(u.component) AS BIGINT) AS uploads
FROM (VALUES ('main'), ('universe'), ('multiverse'), ('restricted'), ('N/A')) AS c(component)
LEFT JOIN (SELECT component FROM uploads WHERE {sqltext.KEPT}) u ON u.component = c.component
GROUP BY 1
"""
WEEK_SPINE_SQL = f"SELECT DISTINCT {_WEEK} AS bucket_ms FROM uploads WHERE {sqltext.KEPT} AND date IS NOT NULL"
DENSE_WEEKLY_BY_COMPONENT_SQL = f"""
WITH w AS (SELECT {_WEEK} AS bucket_ms, component FROM uploads WHERE {sqltext.KEPT} AND date IS NOT NULL)
SELECT s.bucket_ms, c.component, CAST(count(w.component) AS BIGINT) AS uploads
FROM (SELECT DISTINCT bucket_ms FROM w) s
CROSS JOIN (VALUES ('main'), ('universe'), ('multiverse'), ('restricted'), ('N/A')) AS c(component)
LEFT JOIN w ON w.bucket_ms = s.bucket_ms AND w.component = c.component
GROUP BY 1, 2
"""
NESTED_COMPONENT_SERIES_SQL = f"""
WITH w AS (SELECT {_WEEK} AS bucket_ms, component, count(*) AS uploads
           FROM uploads WHERE {sqltext.KEPT} GROUP BY 1, 2)
SELECT c.component,
       coalesce(list({{'bucket_ms': w.bucket_ms, 'uploads': w.uploads}} ORDER BY w.bucket_ms ASC NULLS LAST)
                FILTER (WHERE w.component IS NOT NULL), []) AS series
FROM (VALUES ('main'), ('universe'), ('multiverse'), ('restricted'), ('N/A')) AS c(component)
LEFT JOIN w ON w.component = c.component
GROUP BY 1
"""
UNIQUE_UPLOADERS_WEEKLY_SQL = f"""
SELECT {_WEEK} AS bucket_ms, count(DISTINCT changed_by_name) AS uploaders, count(*) AS uploads
FROM uploads WHERE {sqltext.NAMED} AND date IS NOT NULL GROUP BY 1
"""
