"""Per-release uploader counts, leaderboards and the measures built on them.

A release is the distribution name before its first hyphen, so 'name-proposed'
counts towards 'name'.  An upload belongs to a release by name only, never by
date.  Counting (release, name) pairs first keeps every later step at the size
of the pair table, which a heavy uploader adds at most one row per release to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from archivepulse.functions import sqltext
from archivepulse.functions.columns import address_domain, release_of
from archivepulse.operators.filters import kept_uploads, min_uploads, named_uploads
from archivepulse.policy import DEFAULT_POLICY, Policy
from archivepulse.session import shared_root


def release_name_counts(uploads: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Kept, named uploads per (release, exact name), without any threshold."""
    return (
        named_uploads(uploads, policy)
        .groupBy(release_of("distribution").alias("release"), F.col("changed_by_name").alias("name"))
        .agg(F.count(F.lit(1)).alias("uploads"))
    )


def uploader_counts(uploads: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """(release, name, uploads) pairs with at least ``policy.min_uploads`` uploads."""
    return min_uploads(release_name_counts(uploads, policy), policy.min_uploads)


def _listed(release_series: DataFrame) -> DataFrame:
    return release_series.select(F.col("name").alias("release"), "position")


def known_release_counts(counts: DataFrame, release_series: DataFrame) -> DataFrame:
    """Counts of releases found in the release list, with the list position."""
    return counts.join(_listed(release_series), "release").select("position", "release", "name", "uploads")


def top_uploaders(known: DataFrame, k: int = DEFAULT_POLICY.top_k) -> DataFrame:
    """The ``k`` largest counts of each release; ties broken by name, so ranks never repeat.

    ``row_number() <= k`` lets Spark keep only k rows per release in each task
    before the shuffle (a group limit), so the window sorts little data.
    """
    w = Window.partitionBy("release").orderBy(F.col("uploads").desc(), F.col("name").asc())
    ranked = known.withColumn("rank", F.row_number().over(w))
    return ranked.filter(F.col("rank") <= F.lit(k)).select("position", "release", "rank", "name", "uploads")


def rebuild_adjusted_ranking(
    uploads: DataFrame, release_series: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Each release's top uploaders with and without no-change rebuilds, whose versions end in 'build' and digits.

    The counts are stored, so both rankings come from one read of the log.
    """
    shared_root(uploads.sparkSession)
    rebuilt = F.col("version").rlike(r"build[0-9]+\z")
    counts = named_uploads(uploads, policy).groupBy(
        release_of("distribution").alias("release"), F.col("changed_by_name").alias("name")
    ).agg(F.count(F.lit(1)).alias("uploads"), F.count_if(rebuilt).alias("rebuilds"))
    known = min_uploads(counts, policy.min_uploads).join(_listed(release_series), "release").checkpoint()
    others = known.withColumn("uploads", F.col("uploads") - F.col("rebuilds"))
    no_rank = F.lit(None).cast("int")
    everything = top_uploaders(known, policy.top_k).select("release", "name", "rank", no_rank.alias("rank_without"))
    without = top_uploaders(min_uploads(others, policy.min_uploads), policy.top_k).select(
        "release", "name", no_rank.alias("rank"), F.col("rank").alias("rank_without")
    )
    places = everything.unionByName(without).groupBy("release", "name").agg(
        F.max("rank").alias("rank"), F.max("rank_without").alias("rank_without")
    )
    return known.join(places, ["release", "name"]).select(
        "position", "release", "name", "uploads", "rebuilds", "rank", "rank_without"
    )


def uploader_share(top: DataFrame) -> DataFrame:
    """Each top uploader's fraction of the release's top-k uploads."""
    total = F.sum("uploads").over(Window.partitionBy("release"))
    return top.withColumn("share", F.col("uploads") / total)


def nested_uploader_lists(counts: DataFrame) -> DataFrame:
    """One row per release value with its (name, uploads) pairs, sorted by name."""
    pairs = F.array_sort(F.collect_list(F.struct("name", "uploads")))
    return counts.groupBy("release").agg(pairs.alias("uploaders"), F.count(F.lit(1)).alias("uploader_total"))


def top_uploader_sponsor_share(top: DataFrame, people: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Per release, how much of its top uploaders' work came from sponsor people."""
    labels = people.select("name", "affiliation")
    joined = top.join(labels, "name", "left")
    aff = F.col("affiliation")
    agg = joined.groupBy("position", "release").agg(
        F.sum("uploads").cast("bigint").alias("top_uploads"),
        F.sum(F.when(aff == F.lit(policy.sponsor_label), F.col("uploads")).otherwise(0)).cast("bigint").alias("sponsor_uploads"),
        F.sum(F.when(aff.isNull(), F.col("uploads")).otherwise(0)).cast("bigint").alias("unknown_uploads"),
        F.count_if(aff == F.lit(policy.sponsor_label)).alias("sponsor_people"),
    )
    return agg.withColumn("sponsor_share", F.col("sponsor_uploads") / F.col("top_uploads"))


def unique_uploaders_per_release(
    uploads: DataFrame, release_series: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Distinct names and kept named uploads per release, with the list position or NULL."""
    pairs = release_name_counts(uploads, policy).filter(F.col("release").isNotNull())
    per_release = pairs.groupBy("release").agg(
        F.count(F.lit(1)).alias("uploaders"), F.sum("uploads").cast("bigint").alias("uploads")
    )
    return per_release.join(_listed(release_series), "release", "left").select(
        "release", "position", "uploaders", "uploads"
    )


def approx_unique_uploaders_per_release(
    uploads: DataFrame, policy: Policy = DEFAULT_POLICY, rsd: float = 0.01
) -> DataFrame:
    """HyperLogLog++ estimate of distinct names per release."""
    rows = named_uploads(uploads, policy).select(release_of("distribution").alias("release"), "changed_by_name")
    return rows.filter(F.col("release").isNotNull()).groupBy("release").agg(
        F.approx_count_distinct("changed_by_name", rsd).cast("double").alias("uploaders_estimate")
    )


def _listed_pairs(uploads: DataFrame, release_series: DataFrame, policy: Policy) -> DataFrame:
    """Distinct (release, name, position) of kept named uploads to listed releases."""
    pairs = release_name_counts(uploads, policy).select("release", "name")
    return pairs.join(_listed(release_series), "release")


def first_time_uploaders(uploads: DataFrame, release_series: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Per listed release: its uploaders, and those whose oldest listed release it is."""
    pairs = _listed_pairs(uploads, release_series, policy)
    uploaders = pairs.groupBy("release").agg(F.count(F.lit(1)).alias("uploaders"))
    firsts = (
        pairs.groupBy("name")
        .agg(F.max(F.struct("position", "release")).alias("first"))
        .groupBy(F.col("first.release").alias("release"))
        .agg(F.count(F.lit(1)).alias("first_timers"))
    )
    listed = release_series.select("position", F.col("name").alias("release"))
    return (
        listed.join(uploaders, "release", "left")
        .join(firsts, "release", "left")
        .select(
            "position",
            "release",
            F.coalesce("uploaders", F.lit(0)).cast("bigint").alias("uploaders"),
            F.coalesce("first_timers", F.lit(0)).cast("bigint").alias("first_timers"),
        )
    )


def returning_uploaders(uploads: DataFrame, release_series: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Per listed release: uploaders, the previous release, and names seen in both.

    The previous release is the one at list position + 1.  The
    self-join is on (name, position), over distinct pairs only.
    """
    pairs = _listed_pairs(uploads, release_series, policy).select("release", "name", "position")
    earlier = pairs.select(
        F.col("name"), (F.col("position") - F.lit(1)).alias("position"), F.lit(True).alias("_before")
    )
    returned = (
        pairs.join(earlier, ["name", "position"])
        .groupBy("release")
        .agg(F.count(F.lit(1)).alias("_returning"))
    )
    uploaders = pairs.groupBy("release").agg(F.count(F.lit(1)).alias("_uploaders"))
    before = release_series.select(
        (F.col("position") - F.lit(1)).alias("position"), F.col("name").alias("previous")
    )
    listed = release_series.select("position", F.col("name").alias("release")).join(before, "position", "left")
    return (
        listed.join(uploaders, "release", "left")
        .join(returned, "release", "left")
        .select(
            "position",
            "release",
            "previous",
            F.coalesce("_uploaders", F.lit(0)).cast("bigint").alias("uploaders"),
            F.when(F.col("previous").isNotNull(), F.coalesce("_returning", F.lit(0)).cast("bigint")).alias("returning"),
        )
    )


def pocket_counts(uploads: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Kept uploads per (release, pocket); the pocket follows the first hyphen."""
    from archivepulse.functions.columns import pocket_of

    return (
        kept_uploads(uploads, policy)
        .groupBy(release_of("distribution").alias("release"), pocket_of("distribution").alias("pocket"))
        .agg(F.count(F.lit(1)).alias("uploads"))
    )


def release_component_counts(uploads: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Kept uploads per (release, component); unknown components are kept as they are."""
    return (
        kept_uploads(uploads, policy)
        .groupBy(release_of("distribution").alias("release"), "component")
        .agg(F.count(F.lit(1)).alias("uploads"))
    )


def uploader_tenure(uploads: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """First and last upload time, uploads and distinct releases of each exact name."""
    per_release = (
        named_uploads(uploads, policy)
        .groupBy(F.col("changed_by_name").alias("name"), release_of("distribution").alias("release"))
        .agg(F.min("date").alias("first_at"), F.max("date").alias("last_at"), F.count(F.lit(1)).alias("n"))
    )
    return per_release.groupBy("name").agg(
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
        F.sum("n").cast("bigint").alias("uploads"),
        F.count("release").alias("releases"),
    )


def lapsed_uploaders(
    uploads: DataFrame, policy: Policy = DEFAULT_POLICY, min_count: int = 50, gap_days: int = 365
) -> DataFrame:
    """Names with at least ``min_count`` uploads whose last one is over ``gap_days`` before the latest named upload."""
    shared_root(uploads.sparkSession)
    per_name = named_uploads(uploads, policy).groupBy(F.col("changed_by_name").alias("name")).agg(
        F.count(F.lit(1)).alias("uploads"), F.max("date").alias("last_at")
    ).checkpoint()
    latest = per_name.select(F.max("last_at")).scalar()
    gap_us = F.unix_micros(latest) - F.unix_micros(F.col("last_at"))
    day_us = F.lit(86_400_000_000)
    days = F.floor(gap_us / day_us).cast("bigint")
    lapsed = per_name.filter(
        (F.col("uploads") >= F.lit(min_count)) & (gap_us > F.lit(gap_days) * day_us)
    )
    return lapsed.select("name", "uploads", "last_at", days.alias("days_since"))


def address_domain_counts(uploads: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Kept named uploads and distinct names per lower-cased address domain."""
    per_name = (
        named_uploads(uploads, policy)
        .groupBy(address_domain("changed_by_email").alias("domain"), "changed_by_name")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return per_name.groupBy("domain").agg(
        F.sum("n").cast("bigint").alias("uploads"), F.count(F.lit(1)).alias("uploaders")
    )


def heavy_uploaders(uploads: DataFrame, policy: Policy = DEFAULT_POLICY, fraction: float = 0.01) -> DataFrame:
    """Names holding at least ``fraction`` of all kept named uploads, with their counts.

    Counts come from one partially aggregated group-by, which is cheaper in
    Spark than a sketch and exact, so well inside any stated error.  They are
    stored, so the total comes from them and not from a second read of the log.
    """
    shared_root(uploads.sparkSession)
    names = named_uploads(uploads, policy).groupBy(F.col("changed_by_name").alias("name"))
    counts = names.agg(F.count(F.lit(1)).alias("n")).checkpoint()
    total = counts.select(F.sum("n")).scalar()
    return counts.filter(F.col("n") >= total * F.lit(fraction)).select(
        "name", F.col("n").cast("double").alias("uploads_estimate")
    )


# Reference SQL (DuckDB) for the per-release jobs.
_PAIRS = f"""
pairs AS (SELECT {sqltext.release()} AS release, changed_by_name AS name, count(*) AS uploads
          FROM uploads WHERE {sqltext.NAMED} GROUP BY 1, 2),
counts AS (SELECT * FROM pairs WHERE uploads >= 10),
known AS (SELECT s.position, c.release, c.name, c.uploads FROM counts c JOIN release_series s ON s.name = c.release),
top AS (SELECT * FROM (
          SELECT position, release, CAST(row_number() OVER (PARTITION BY release ORDER BY uploads DESC, name) AS INTEGER)
                 AS rank, name, uploads FROM known) WHERE rank <= 50),
listed AS (SELECT DISTINCT p.release, p.name, s.position FROM pairs p JOIN release_series s ON s.name = p.release)
"""
UPLOADER_COUNTS_SQL = f"WITH {_PAIRS} SELECT release, name, uploads FROM counts"
KNOWN_RELEASE_COUNTS_SQL = f"WITH {_PAIRS} SELECT position, release, name, uploads FROM known"
TOP_UPLOADERS_SQL = f"WITH {_PAIRS} SELECT position, release, rank, name, uploads FROM top"
UPLOADER_SHARE_SQL = f"""
WITH {_PAIRS}
SELECT position, release, rank, name, uploads, uploads / sum(uploads) OVER (PARTITION BY release) AS share FROM top
"""
REBUILD_ADJUSTED_RANKING_SQL = f"""
WITH pairs AS (
  SELECT s.position, s.name AS release, u.changed_by_name AS name, count(*) AS uploads,
         count(*) FILTER (WHERE regexp_matches(u.version, 'build[0-9]+$')) AS rebuilds
  FROM (SELECT * FROM uploads WHERE {sqltext.NAMED}) u JOIN release_series s ON s.name = {sqltext.release("u.distribution")}
  GROUP BY 1, 2, 3),
a AS (SELECT release, name, row_number() OVER (PARTITION BY release ORDER BY uploads DESC, name) AS place
      FROM pairs WHERE uploads >= 10),
b AS (SELECT release, name, row_number() OVER (PARTITION BY release ORDER BY uploads - rebuilds DESC, name) AS place
      FROM pairs WHERE uploads - rebuilds >= 10)
SELECT p.position, p.release, p.name, p.uploads, p.rebuilds, CAST(a.place AS INTEGER) AS rank, CAST(b.place AS INTEGER) AS rank_without
FROM pairs p
LEFT JOIN a ON a.release = p.release AND a.name = p.name AND a.place <= 50
LEFT JOIN b ON b.release = p.release AND b.name = p.name AND b.place <= 50
WHERE a.place IS NOT NULL OR b.place IS NOT NULL
"""
NESTED_UPLOADER_LISTS_SQL = f"""
WITH {_PAIRS}
SELECT release, list({{'name': name, 'uploads': uploads}} ORDER BY name) AS uploaders, count(*) AS uploader_total
FROM counts GROUP BY 1
"""
TOP_UPLOADER_SPONSOR_SHARE_SQL = f"""
WITH {sqltext.PEOPLE_CTES}, {_PAIRS}
SELECT t.position, t.release, CAST(sum(t.uploads) AS BIGINT) AS top_uploads,
       CAST(coalesce(sum(t.uploads) FILTER (WHERE p.affiliation = 'sponsor'), 0) AS BIGINT) AS sponsor_uploads,
       CAST(coalesce(sum(t.uploads) FILTER (WHERE p.affiliation IS NULL), 0) AS BIGINT) AS unknown_uploads,
       count(*) FILTER (WHERE p.affiliation = 'sponsor') AS sponsor_people,
       coalesce(sum(t.uploads) FILTER (WHERE p.affiliation = 'sponsor'), 0) / sum(t.uploads) AS sponsor_share
FROM top t LEFT JOIN people p ON p.name = t.name GROUP BY 1, 2
"""
UNIQUE_UPLOADERS_PER_RELEASE_SQL = f"""
WITH {_PAIRS}
SELECT p.release, s.position, count(*) AS uploaders, CAST(sum(p.uploads) AS BIGINT) AS uploads
FROM pairs p LEFT JOIN release_series s ON s.name = p.release
WHERE p.release IS NOT NULL GROUP BY 1, 2
"""
FIRST_TIME_UPLOADERS_SQL = f"""
WITH {_PAIRS},
firsts AS (SELECT name, arg_max(release, position) AS release FROM listed GROUP BY 1)
SELECT s.position, s.name AS release,
       (SELECT count(*) FROM listed l WHERE l.release = s.name) AS uploaders,
       (SELECT count(*) FROM firsts f WHERE f.release = s.name) AS first_timers
FROM release_series s
"""
RETURNING_UPLOADERS_SQL = f"""
WITH {_PAIRS},
prev AS (SELECT s.position, s.name, b.name AS previous
         FROM release_series s LEFT JOIN release_series b ON b.position = s.position + 1)
SELECT p.position, p.name AS release, p.previous,
       (SELECT count(*) FROM listed l WHERE l.release = p.name) AS uploaders,
       CASE WHEN p.previous IS NOT NULL THEN
         (SELECT count(*) FROM listed a JOIN listed b ON a.name = b.name
          WHERE a.release = p.name AND b.release = p.previous) END AS returning
FROM prev p
"""
POCKET_COUNTS_SQL = f"""
SELECT {sqltext.release()} AS release,
       CASE WHEN distribution IS NULL THEN NULL WHEN strpos(distribution, '-') > 0
            THEN substr(distribution, strpos(distribution, '-') + 1) ELSE '' END AS pocket,
       count(*) AS uploads
FROM uploads WHERE {sqltext.KEPT} GROUP BY 1, 2
"""
RELEASE_COMPONENT_COUNTS_SQL = f"""
SELECT {sqltext.release()} AS release, component, count(*) AS uploads FROM uploads WHERE {sqltext.KEPT} GROUP BY 1, 2
"""
UPLOADER_TENURE_SQL = f"""
SELECT changed_by_name AS name, min(date) AS first_at, max(date) AS last_at, count(*) AS uploads,
       count(DISTINCT {sqltext.release()}) AS releases
FROM uploads WHERE {sqltext.NAMED} GROUP BY 1
"""
LAPSED_UPLOADERS_SQL = f"""
WITH k AS (SELECT * FROM uploads WHERE {sqltext.NAMED}),
latest AS (SELECT max(date) AS latest FROM k),
per AS (SELECT changed_by_name AS name, count(*) AS uploads, max(date) AS last_at FROM k GROUP BY 1)
SELECT name, uploads, last_at, CAST(floor((epoch_us(latest) - epoch_us(last_at)) / 86400000000) AS BIGINT) AS days_since
FROM per, latest
WHERE uploads >= 50 AND epoch_us(latest) - epoch_us(last_at) > 365 * 86400000000
"""
ADDRESS_DOMAIN_COUNTS_SQL = f"""
SELECT CASE WHEN strpos(changed_by_email, '@') > 0
            THEN lower(regexp_replace(split_part(changed_by_email, '@', -1), '[\\n\\r]$', '')) END AS domain,
       count(*) AS uploads, count(DISTINCT changed_by_name) AS uploaders
FROM uploads WHERE {sqltext.NAMED} GROUP BY 1
"""
