"""Uploads labelled sponsor or community by the uploader's exact display name.

An upload is 'sponsor' when its name is the name of a person classified as
sponsor; everything else, including NULL and empty names and unknown people, is
'community'.  The people table is small beside the log, so counts label the
log's few needed columns as they are read and group by week and label at once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from archivepulse.functions import sqltext
from archivepulse.functions.columns import release_of, week_start_ms
from archivepulse.operators.filters import kept_uploads, named_uploads, require_components
from archivepulse.policy import DEFAULT_POLICY, Policy


def sponsor_names(people: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Each sponsor name once, so that a repeated person cannot double an upload."""
    sponsors = people.filter(F.col("affiliation") == F.lit(policy.sponsor_label))
    return sponsors.select(F.col("name").alias("_sponsor_name")).distinct()


def affiliation_label(policy: Policy) -> Column:
    return F.when(F.col("_sponsor_name").isNotNull(), F.lit(policy.sponsor_label)).otherwise(
        F.lit(policy.community_label)
    )


def uploads_with_affiliation(uploads: DataFrame, people: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Every kept upload with its label; the row count never changes.

    One left join without a hint: Spark ships the sponsor names to every task while
    they are few, and else splits a heavy uploader's partition.
    """
    kept = kept_uploads(uploads, policy)
    joined = kept.join(sponsor_names(people, policy), F.col("changed_by_name") == F.col("_sponsor_name"), "left")
    return joined.select(*kept.columns, affiliation_label(policy).alias("affiliation"))


# Group keys of the labelled series and their expressions over the upload log.
GROUP_KEYS = {
    "bucket_ms": lambda: week_start_ms("date"),
    "component": lambda: F.col("component"),
    "release": lambda: release_of("distribution"),
}


def labelled_counts(
    uploads: DataFrame, people: DataFrame, keys: Sequence[str], policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Kept uploads counted per ``keys`` (names of :data:`GROUP_KEYS`) and affiliation label."""
    labelled = uploads_with_affiliation(uploads, people, policy)
    return labelled.groupBy(*[GROUP_KEYS[k]().alias(k) for k in keys], "affiliation").agg(
        F.count(F.lit(1)).alias("uploads")
    )


def weekly_by_affiliation(uploads: DataFrame, people: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Kept uploads per Monday-UTC week and label; NULL dates form a NULL bucket."""
    return labelled_counts(uploads, people, ["bucket_ms"], policy)


def weekly_by_component_affiliation(
    uploads: DataFrame, people: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Kept uploads per week, component and label; fails on an unknown component."""
    counted = labelled_counts(uploads, people, ["bucket_ms", "component"], policy)
    return require_components(counted, policy.components)


def release_affiliation_counts(uploads: DataFrame, people: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Kept uploads per release (distribution before its first hyphen) and label."""
    return labelled_counts(uploads, people, ["release"], policy)


def weekly_sponsor_share(uploads: DataFrame, people: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Per week (NULL dates left out): kept uploads, the sponsor part and its fraction."""
    counted = labelled_counts(uploads.filter(F.col("date").isNotNull()), people, ["bucket_ms"], policy)
    per_week = counted.groupBy("bucket_ms").agg(
        F.sum("uploads").cast("bigint").alias("uploads"),
        F.sum(F.when(F.col("affiliation") == F.lit(policy.sponsor_label), F.col("uploads")).otherwise(0))
        .cast("bigint")
        .alias("sponsor_uploads"),
    )
    return per_week.withColumn("sponsor_share", F.col("sponsor_uploads") / F.col("uploads"))


def weekly_uploaders_by_affiliation(
    uploads: DataFrame, people: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Distinct named uploaders and their uploads per week and label (NULL dates left out).

    The people-count counterpart of the weekly affiliation series: how many
    sponsor and community people were active each week.
    """
    rows = named_uploads(uploads, policy).filter(F.col("date").isNotNull())
    per_name = rows.groupBy(week_start_ms("date").alias("bucket_ms"), F.col("changed_by_name").alias("_name")).agg(
        F.count(F.lit(1)).alias("_n")
    )
    joined = per_name.join(sponsor_names(people, policy), F.col("_name") == F.col("_sponsor_name"), "left")
    return joined.groupBy("bucket_ms", affiliation_label(policy).alias("affiliation")).agg(
        F.count(F.lit(1)).alias("uploaders"), F.sum("_n").cast("bigint").alias("uploads")
    )


def sponsor_work_before_joining(
    uploads: DataFrame, people: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """The weekly series with sponsor people's uploads from before they joined counted apart.

    Someone joined with their first dated upload from a sponsor address.  People without one,
    and uploads without a date, are never before joining.
    """
    kept = kept_uploads(uploads, policy)
    name = F.col("changed_by_name")
    joined = kept.filter(F.col("changed_by_email").endswith(policy.sponsor_suffix) & name.isNotNull())
    joined = joined.groupBy(name.alias("_name")).agg(F.min("date").alias("_joined"))
    sponsors = sponsor_names(people, policy).join(joined, F.col("_sponsor_name") == F.col("_name"), "left").drop("_name")
    labelled = kept.join(sponsors, name == F.col("_sponsor_name"), "left")
    is_sponsor = F.col("_sponsor_name").isNotNull()
    before = is_sponsor & F.coalesce(F.col("date") < F.col("_joined"), F.lit(False))
    return labelled.groupBy(week_start_ms("date").alias("bucket_ms")).agg(
        F.count_if(is_sponsor & ~before).alias("sponsor"),
        F.count_if(before).alias("before_joining"),
        F.count_if(~is_sponsor).alias("community"),
    )


# Reference SQL (DuckDB): uploads labelled through the people table of sqltext.PEOPLE_CTES.
_WEEK = sqltext.week_ms("date")
UPLOADS_WITH_AFFILIATION_SQL = f"""
WITH {sqltext.PEOPLE_CTES}
SELECT source, version, date, distribution, component, changed_by_name, changed_by_email, affiliation FROM labelled
"""
WEEKLY_BY_AFFILIATION_SQL = f"""
WITH {sqltext.PEOPLE_CTES}
SELECT {_WEEK} AS bucket_ms, affiliation, count(*) AS uploads FROM labelled GROUP BY 1, 2
"""
DENSE_WEEKLY_BY_AFFILIATION_SQL = f"""
WITH {sqltext.PEOPLE_CTES},
w AS (SELECT {_WEEK} AS bucket_ms, affiliation, count(*) AS uploads FROM labelled GROUP BY 1, 2),
weeks AS (SELECT DISTINCT bucket_ms FROM w WHERE bucket_ms IS NOT NULL),
labels AS (SELECT DISTINCT affiliation FROM w)
SELECT weeks.bucket_ms, labels.affiliation, CAST(coalesce(w.uploads, 0) AS BIGINT) AS uploads
FROM weeks CROSS JOIN labels
LEFT JOIN w ON w.bucket_ms = weeks.bucket_ms AND w.affiliation = labels.affiliation
"""
NESTED_AFFILIATION_SERIES_SQL = f"""
WITH {sqltext.PEOPLE_CTES},
w AS (SELECT {_WEEK} AS bucket_ms, affiliation, count(*) AS uploads FROM labelled GROUP BY 1, 2)
SELECT affiliation, list({{'bucket_ms': bucket_ms, 'uploads': uploads}} ORDER BY bucket_ms ASC NULLS LAST) AS series,
       CAST(sum(uploads) AS BIGINT) AS total
FROM w GROUP BY 1
"""
WEEKLY_BY_COMPONENT_AFFILIATION_SQL = f"""
WITH {sqltext.PEOPLE_CTES}
SELECT {_WEEK} AS bucket_ms, component, affiliation, count(*) AS uploads FROM labelled GROUP BY 1, 2, 3
"""
RELEASE_AFFILIATION_COUNTS_SQL = f"""
WITH {sqltext.PEOPLE_CTES}
SELECT {sqltext.release()} AS release, affiliation, count(*) AS uploads FROM labelled GROUP BY 1, 2
"""
WEEKLY_SPONSOR_SHARE_SQL = f"""
WITH {sqltext.PEOPLE_CTES}
SELECT {_WEEK} AS bucket_ms, count(*) AS uploads, count(*) FILTER (WHERE affiliation = 'sponsor') AS sponsor_uploads,
       (count(*) FILTER (WHERE affiliation = 'sponsor'))::DOUBLE / count(*) AS sponsor_share
FROM labelled WHERE date IS NOT NULL GROUP BY 1
"""
WEEKLY_UPLOADERS_BY_AFFILIATION_SQL = f"""
WITH {sqltext.PEOPLE_CTES}
SELECT {_WEEK} AS bucket_ms, affiliation, count(DISTINCT changed_by_name) AS uploaders, count(*) AS uploads
FROM labelled WHERE date IS NOT NULL AND changed_by_name IS NOT NULL AND changed_by_name <> '' GROUP BY 1, 2
"""
SPONSOR_WORK_BEFORE_JOINING_SQL = f"""
WITH {sqltext.PEOPLE_CTES},
joined AS (SELECT changed_by_name, min(date) AS at FROM labelled
           WHERE suffix(changed_by_email, '@corp.example') AND affiliation = 'sponsor' GROUP BY 1)
SELECT {sqltext.week_ms("l.date")} AS bucket_ms,
       count(*) FILTER (WHERE affiliation = 'sponsor' AND NOT coalesce(l.date < j.at, false)) AS sponsor,
       count(*) FILTER (WHERE affiliation = 'sponsor' AND l.date < j.at) AS before_joining,
       count(*) FILTER (WHERE affiliation = 'community') AS community
FROM labelled l LEFT JOIN joined j ON j.changed_by_name = l.changed_by_name GROUP BY 1
"""
