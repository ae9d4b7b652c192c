"""Release calendar: when each release opened, froze and shipped.

The release list is ordered; position 0 is listed first and is the newest.  A
release opens when the release listed after it shipped, so the calendar follows
list order, never dates.  The list and the freeze dates are small, fixed-size
tables (one row per release), so single-partition windows over them are cheap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from archivepulse.functions import sqltext
from archivepulse.functions.columns import WEEK_MS, day_start_ms, epoch_ms, release_of, week_start_ms
from archivepulse.operators.filters import kept_uploads
from archivepulse.policy import DEFAULT_POLICY, Policy


def parse_freezes(freeze_dates: DataFrame) -> DataFrame:
    """Adds ``freeze_day`` (a DATE); fails on any text that is not a real YYYY-MM-DD date."""
    text = F.col("freeze_date")
    day = F.try_to_date(text, "yyyy-MM-dd")
    well_formed = text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z") & day.isNotNull()
    bad = F.raise_error(F.concat(F.lit("malformed freeze date: "), F.coalesce(text, F.lit("NULL"))))
    checked = freeze_dates.filter(F.when(well_formed, F.lit(True)).otherwise(bad))
    return checked.select("name", "freeze_date", day.alias("freeze_day"))


def release_list(release_series: DataFrame, freeze_dates: DataFrame) -> DataFrame:
    """The release list with the midnight-UTC freeze time of each release, or NULL.

    Every freeze date is validated, including those naming no release; those
    then vanish in the join.
    """
    freezes = parse_freezes(freeze_dates).select(
        "name", F.timestamp_seconds(F.unix_date("freeze_day").cast("bigint") * F.lit(86_400)).alias("freeze_at")
    )
    # Both sides are release-list sized; Spark broadcasts by measured size, no hint needed.
    return release_series.join(freezes, "name", "left").select(
        "position", "name", "version", "status", "datereleased", "freeze_at"
    )


def release_calendar(release_series: DataFrame, freeze_dates: DataFrame) -> DataFrame:
    """position, name, opened_ms, released_ms, freeze_ms (epoch ms, whole seconds)."""
    freezes = parse_freezes(freeze_dates).select("name", day_start_ms("freeze_day").alias("freeze_ms"))
    released = epoch_ms("datereleased")
    # The release listed next (larger position) ships, and this one opens.
    following = Window.orderBy(F.col("position").desc())
    cal = release_series.select(
        "position",
        "name",
        F.lag(released).over(following).alias("opened_ms"),
        released.alias("released_ms"),
    )
    return cal.join(freezes, "name", "left").select(
        "position", "name", "opened_ms", "released_ms", "freeze_ms"
    )


def release_markers(calendar: DataFrame) -> DataFrame:
    """One timeline marker per known opening and per known freeze."""
    stacked = calendar.select(
        F.col("name").alias("release"),
        F.explode(
            F.array(
                F.struct(F.lit("opened").alias("kind"), F.col("opened_ms").alias("at_ms")),
                F.struct(F.lit("freeze").alias("kind"), F.col("freeze_ms").alias("at_ms")),
            )
        ).alias("m"),
    )
    return stacked.select("release", "m.kind", "m.at_ms").filter(F.col("at_ms").isNotNull())


def release_cycle_lengths(calendar: DataFrame) -> DataFrame:
    """Days from opening to release and from feature freeze to release."""
    day = F.lit(86_400_000.0)
    return calendar.select(
        "name",
        ((F.col("released_ms") - F.col("opened_ms")) / day).alias("cycle_days"),
        ((F.col("released_ms") - F.col("freeze_ms")) / day).alias("freeze_days"),
    )


def uploads_around_freeze(
    uploads: DataFrame, release_series: DataFrame, freeze_dates: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Per frozen release: kept uploads dated before and at-or-after midnight of its freeze."""
    frozen = release_list(release_series, freeze_dates).filter(F.col("freeze_at").isNotNull()).select(
        F.col("name").alias("release"), "freeze_at"
    )
    # A freeze is a midnight, so whole days decide; the log shrinks to them before the join.
    days = kept_uploads(uploads, policy).groupBy(
        release_of("distribution").alias("release"), day_start_ms(F.to_date("date")).alias("_day")
    ).agg(F.count(F.lit(1)).alias("_n"))
    before = F.col("_day") < F.unix_millis("freeze_at")
    counted = days.join(frozen, "release").groupBy("release").agg(
        F.sum(F.when(before, F.col("_n"))).alias("before_freeze"),
        F.sum(F.when(~before, F.col("_n"))).alias("after_freeze"),
    )
    return frozen.join(counted, "release", "left").select(
        "release",
        F.coalesce("before_freeze", F.lit(0)).cast("bigint").alias("before_freeze"),
        F.coalesce("after_freeze", F.lit(0)).cast("bigint").alias("after_freeze"),
    )


def release_weekly_progress(
    uploads: DataFrame, calendar: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Kept uploads per listed release and week counted from the week it opened."""
    opened = calendar.filter(F.col("opened_ms").isNotNull()).select(
        F.col("name").alias("release"),
        (F.col("opened_ms") - F.pmod(F.col("opened_ms") + F.lit(3 * 86_400_000), F.lit(WEEK_MS))).alias("_open_week"),
    )
    kept = kept_uploads(uploads, policy).filter(F.col("date").isNotNull())
    weeks = kept.groupBy(release_of("distribution").alias("release"), week_start_ms("date").alias("_week"))
    joined = weeks.agg(F.count(F.lit(1)).alias("_n")).join(opened, "release")
    week = ((F.col("_week") - F.col("_open_week")) / F.lit(WEEK_MS)).cast("int")
    return joined.groupBy("release", week.alias("week")).agg(F.sum("_n").cast("bigint").alias("uploads"))


# Reference SQL (DuckDB) for the calendar jobs; see sqltext.CALENDAR_CTES.
RELEASE_CALENDAR_SQL = f"WITH {sqltext.CALENDAR_CTES} SELECT position, name, opened_ms, released_ms, freeze_ms FROM calendar"
RELEASE_MARKERS_SQL = f"""
WITH {sqltext.CALENDAR_CTES}
SELECT name AS release, 'opened' AS kind, opened_ms AS at_ms FROM calendar WHERE opened_ms IS NOT NULL
UNION ALL
SELECT name AS release, 'freeze' AS kind, freeze_ms AS at_ms FROM calendar WHERE freeze_ms IS NOT NULL
"""
RELEASE_CYCLE_LENGTHS_SQL = f"""
WITH {sqltext.CALENDAR_CTES}
SELECT name, (released_ms - opened_ms) / 86400000.0 AS cycle_days, (released_ms - freeze_ms) / 86400000.0 AS freeze_days
FROM calendar
"""
RELEASE_LIST_SQL = """
SELECT s.position, s.name, s.version, s.status, s.datereleased,
       CAST(strptime(f.freeze_date, '%Y-%m-%d') AT TIME ZONE 'UTC' AS TIMESTAMPTZ) AS freeze_at
FROM release_series s LEFT JOIN freeze_dates f ON f.name = s.name
"""
UPLOADS_AROUND_FREEZE_SQL = f"""
WITH {sqltext.CALENDAR_CTES},
k AS (SELECT {sqltext.release()} AS release, epoch_ms(date) AS at_ms FROM uploads WHERE {sqltext.KEPT})
SELECT c.name AS release,
       count(k.at_ms) FILTER (WHERE k.at_ms < c.freeze_ms) AS before_freeze,
       count(k.at_ms) FILTER (WHERE k.at_ms >= c.freeze_ms) AS after_freeze
FROM calendar c LEFT JOIN k ON k.release = c.name
WHERE c.freeze_ms IS NOT NULL GROUP BY 1
"""
RELEASE_WEEKLY_PROGRESS_SQL = f"""
WITH {sqltext.CALENDAR_CTES},
k AS (SELECT {sqltext.release()} AS release, {sqltext.week_ms("date")} AS week_ms
      FROM uploads WHERE {sqltext.KEPT} AND date IS NOT NULL)
SELECT k.release,
       CAST((k.week_ms - (c.opened_ms - (((c.opened_ms + 259200000) % 604800000) + 604800000) % 604800000)) // 604800000
            AS INTEGER) AS week,
       count(*) AS uploads
FROM k JOIN calendar c ON c.name = k.release WHERE c.opened_ms IS NOT NULL GROUP BY 1, 2
"""
