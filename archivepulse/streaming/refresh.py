"""Keeping results current as upload files arrive.

Every job reads a folder of upload files with Structured Streaming and a
checkpoint, so a restarted job resumes after the last committed batch.  No
watermark is used: the report has no cut-off, so a late row always counts in
its own week.

A batch writes what it adds to the counts, first uploads or latest changes, and nothing
else, as its own partition of a Parquet table.  Readers group the rows of all batches.
A batch that is run again replaces its partition.
"""

from __future__ import annotations

import threading
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQueryListener

from archivepulse.functions import sqltext
from archivepulse.functions.columns import DAY_MS, WEEK_MS, release_of, week_start_ms
from archivepulse.operators import people as ppl
from archivepulse.operators.affiliation import affiliation_label, sponsor_names
from archivepulse.operators.filters import kept_condition, min_uploads, named_condition
from archivepulse.operators.rankings import known_release_counts, release_name_counts, top_uploaders
from archivepulse.operators.weekly import weekly_by_component
from archivepulse.policy import DEFAULT_POLICY, Policy
from archivepulse.session import is_folder, path_exists, shared_root
from archivepulse.sources.store import PEOPLE_SCHEMA, load_or_classify, read_batches, write_anew, write_batch
from archivepulse.sources.tables import UPLOAD_CHANGES_SCHEMA, UPLOADS_SCHEMA, Directory, check_parquet_files


@dataclass(frozen=True)
class RunResult:
    """What one run did: whether it found new rows, how many, and the current table."""

    changed: bool
    input_rows: int
    batches: int
    table: DataFrame


def upload_stream(
    spark: SparkSession,
    source: str,
    max_files_per_trigger: int | None = None,
    schema: T.StructType = UPLOADS_SCHEMA,
) -> DataFrame:
    """The upload (or change) files of the table ``source`` as a stream; fails if one of them has another schema.

    The table is a folder that gains files, at any depth, or a single file.
    """
    check_parquet_files(spark, source, schema)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_folder(spark, source):
        return reader.option("recursiveFileLookup", True).parquet(source)
    # Streams read folders only, so a single file is picked out of its folder.
    folder, name = source.rsplit("/", 1)
    return reader.option("pathGlobFilter", name).parquet(folder)


class _RowCount(StreamingQueryListener):
    """Adds up one query's input rows and batches over all of its progress reports."""

    def __init__(self) -> None:
        self.ended: set[str] = set()
        self.reports: list[tuple[str, int]] = []
        self.changed = threading.Condition()

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        self.reports.append((str(event.progress.runId), event.progress.numInputRows))

    def onQueryTerminated(self, event) -> None:
        with self.changed:
            self.ended.add(str(event.runId))
            self.changed.notify_all()

    def totals(self, run: str) -> tuple[int, int]:
        """(rows, batches with rows) of a query that has ended, once its last report is in."""
        with self.changed:
            self.changed.wait_for(lambda: run in self.ended, timeout=60)
        found = [n for r, n in self.reports if r == run and n > 0]
        return sum(found), len(found)


def _run(
    stream: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str, mode: str = "append"
) -> tuple[int, int]:
    """Processes everything available now, then stops; returns (input rows, batches)."""
    spark, counter = stream.sparkSession, _RowCount()
    spark.streams.addListener(counter)
    query = (
        stream.writeStream.outputMode(mode)
        .foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
        return counter.totals(str(query.runId))
    finally:
        spark.streams.removeListener(counter)


def _gather(
    stream: DataFrame, location: str, schema: T.StructType, rows_of: Callable[[DataFrame], DataFrame]
) -> tuple[DataFrame, int, int]:
    """Stores ``rows_of`` each new batch; returns all stored rows and the run's input rows and batches."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(rows_of(batch), f"{location}/batches", batch_id)

    n, batches = _run(stream, handle, f"{location}/checkpoint")
    return read_batches(stream.sparkSession, f"{location}/batches", schema), n, batches


def _total(counts: DataFrame, *keys: str) -> DataFrame:
    """Adds up ``uploads`` of rows with equal keys."""
    return counts.groupBy(*keys).agg(F.sum("uploads").cast("bigint").alias("uploads"))


WEEKLY_COMPONENT_SCHEMA = T.StructType(
    [
        T.StructField("bucket_ms", T.LongType()),
        T.StructField("component", T.StringType()),
        T.StructField("uploads", T.LongType()),
    ]
)


def _weekly_components(rows: DataFrame, location: str, policy: Policy) -> RunResult:
    def counts(batch: DataFrame) -> DataFrame:
        return weekly_by_component(batch, policy)

    stored, n, batches = _gather(rows, location, WEEKLY_COMPONENT_SCHEMA, counts)
    return RunResult(n > 0, n, batches, _total(stored, "bucket_ms", "component"))


def refresh_weekly_components(
    uploads: DataFrame, location: str, policy: Policy = DEFAULT_POLICY
) -> RunResult:
    """Weekly kept uploads per component, kept current from the stream ``uploads``.

    Rows without a date are dropped; an unknown component fails the batch.
    """
    return _weekly_components(uploads.filter(kept_condition(policy) & F.col("date").isNotNull()), location, policy)


def upsert_weekly_counts(uploads: DataFrame, location: str, policy: Policy = DEFAULT_POLICY) -> RunResult:
    """As :func:`refresh_weekly_components`, with the uploads without a date as a NULL week."""
    return _weekly_components(uploads.filter(kept_condition(policy)), location, policy)


WEEKLY_NAME_SCHEMA = T.StructType(
    [
        T.StructField("bucket_ms", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("uploads", T.LongType()),
    ]
)


def _weekly_names(batch: DataFrame) -> DataFrame:
    keys = [week_start_ms("date").alias("bucket_ms"), F.col("changed_by_name").alias("name")]
    return batch.groupBy(*keys).agg(F.count(F.lit(1)).alias("uploads"))


def refresh_unique_uploaders_weekly(
    uploads: DataFrame, location: str, policy: Policy = DEFAULT_POLICY
) -> RunResult:
    """Distinct uploader names and named uploads per week, from the stream.

    Stored are counts per (week, name), so a name seen again in a later batch
    adds no uploader; the per-week totals are derived from them.
    """
    rows = uploads.filter(kept_condition(policy) & named_condition() & F.col("date").isNotNull())
    stored, n, batches = _gather(rows, location, WEEKLY_NAME_SCHEMA, _weekly_names)
    per_week = _total(stored, "bucket_ms", "name").groupBy("bucket_ms").agg(
        F.count(F.lit(1)).alias("uploaders"), F.sum("uploads").cast("bigint").alias("uploads")
    )
    return RunResult(n > 0, n, batches, per_week)


UPLOADER_COUNTS_SCHEMA = T.StructType(
    [
        T.StructField("release", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("uploads", T.LongType()),
    ]
)


def refresh_uploader_counts(uploads: DataFrame, location: str, policy: Policy = DEFAULT_POLICY) -> RunResult:
    """Per (release, name) running totals; pairs below the minimum are kept but not returned."""
    rows = uploads.filter(kept_condition(policy) & named_condition())
    stored, n, batches = _gather(rows, location, UPLOADER_COUNTS_SCHEMA, lambda batch: release_name_counts(batch, policy))
    return RunResult(n > 0, n, batches, min_uploads(_total(stored, "release", "name"), policy.min_uploads))


def refresh_weekly_affiliation(
    uploads: DataFrame, classify: Callable[[], DataFrame], location: str, policy: Policy = DEFAULT_POLICY
) -> RunResult:
    """Weekly sponsor and community uploads from the stream, labelled by the people table.

    ``classify`` gives the people of the whole log.  It is called once in each run that found
    uploads, since they can change anyone's label; the people are stored for runs without any.
    Stored are counts per (week, name), so newer people relabel all history.
    """
    rows = uploads.filter(kept_condition(policy) & F.col("date").isNotNull())
    stored, n, batches = _gather(rows, location, WEEKLY_NAME_SCHEMA, _weekly_names)
    people = load_or_classify(uploads.sparkSession, f"{location}/people", classify, refresh=n > 0)
    counts = _total(stored, "bucket_ms", "name")
    joined = counts.join(sponsor_names(people, policy), F.col("name") == F.col("_sponsor_name"), "left")
    labelled = joined.withColumn("affiliation", affiliation_label(policy))
    return RunResult(n > 0, n, batches, _total(labelled, "bucket_ms", "affiliation"))


FIRST_UPLOAD_SCHEMA = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("first_at", T.TimestampType()),
        T.StructField("first_release", T.StringType()),
    ]
)


def _first_uploads(rows: DataFrame, *others: Column) -> DataFrame:
    """Per name: earliest (date, release) with NULL releases last."""
    pick = F.min(F.struct("first_at", F.col("first_release").isNull().alias("_null"), "first_release"))
    found = rows.groupBy("name").agg(pick.alias("_p"), *others)
    return found.select(
        "name", F.col("_p.first_at").alias("first_at"), F.col("_p.first_release").alias("first_release"), *found.columns[2:]
    )


def refresh_newcomers(uploads: DataFrame, location: str, policy: Policy = DEFAULT_POLICY) -> RunResult:
    """Each uploader's first upload and the batch that first held them.

    An older row arriving late moves ``first_at`` back but not ``seen_in_batch``.
    """
    rows = uploads.filter(kept_condition(policy) & named_condition() & F.col("date").isNotNull()).select(
        F.col("changed_by_name").alias("name"),
        F.col("date").alias("first_at"),
        release_of("distribution").alias("first_release"),
    )
    stored, n, batches = _gather(rows, location, FIRST_UPLOAD_SCHEMA, _first_uploads)
    return RunResult(n > 0, n, batches, _first_uploads(stored, F.min("batch").alias("seen_in_batch")))


def upsert_people(
    uploads: DataFrame,
    directory: Directory,
    manual_names: DataFrame,
    location: str,
    policy: Policy = DEFAULT_POLICY,
) -> RunResult:
    """Keeps the people table equal to a full classification as uploads arrive.

    Spark's streaming state holds each name's addresses and uploads.  A batch brings up only
    the names it touches, with all of their addresses, since a new one can change which
    account rule 3 reads.  Those people are decided again and stored; the latest decision counts.
    """
    spark = uploads.sparkSession
    touched = uploads.filter(kept_condition(policy) & named_condition()).groupBy("changed_by_name").agg(
        F.collect_set("changed_by_email").alias("emails"), F.count(F.lit(1)).alias("uploads")
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        # A name's uploads are needed in total only, so its first address carries them all.
        identities = batch.select(F.col("changed_by_name").alias("name"), "uploads", F.posexplode("emails").alias("place", "email"))
        identities = identities.withColumn("uploads", F.when(F.col("place") == 0, F.col("uploads")).otherwise(0))
        write_batch(ppl.classify_identities(identities, directory, manual_names, policy), f"{location}/batches", batch_id)

    n, batches = _run(touched, handle, f"{location}/checkpoint", "update")
    decided = read_batches(spark, f"{location}/batches", PEOPLE_SCHEMA)
    latest = F.max_by(F.struct(*[c for c in PEOPLE_SCHEMA.fieldNames() if c != "name"]), "batch")
    return RunResult(n > 0, n, batches, decided.groupBy("name").agg(latest.alias("_latest")).select("name", "_latest.*"))


def _latest_change(rows: DataFrame) -> DataFrame:
    latest = F.max(F.struct(*[c for c in UPLOAD_CHANGES_SCHEMA.fieldNames() if c != "upload_id"]))
    columns = [F.col("upload_id") if c == "upload_id" else F.col(f"_latest.{c}") for c in UPLOAD_CHANGES_SCHEMA.fieldNames()]
    return rows.groupBy("upload_id").agg(latest.alias("_latest")).select(*columns)


def merge_upload_changes(changes: DataFrame, location: str) -> RunResult:
    """The uploads as their latest change left them, from a stream of change files.

    Of an upload's changes the one with the greatest change_id counts, in whatever order
    they arrive and however often.  Withdrawals stay stored, so an older change that comes
    late brings nothing back; they are left out of the result.
    """
    stored, n, batches = _gather(changes, location, UPLOAD_CHANGES_SCHEMA, _latest_change)
    current = _latest_change(stored).filter(~F.col("kind").eqNullSafe(F.lit("withdraw")))
    return RunResult(n > 0, n, batches, current.select("upload_id", "change_id", *UPLOADS_SCHEMA.fieldNames()))


def refresh_report_tables(
    changes: DataFrame, release_series: DataFrame, location: str, policy: Policy = DEFAULT_POLICY
) -> RunResult:
    """The weekly component series and the top uploaders of each release, kept right from a stream of changes.

    Corrections move uploads between groups and withdrawals take them away, so counts can fall.
    Both tables are counted anew from the latest changes, in one pass, and stored.  A component
    outside the known ones is a group of its own, as a later correction may still mend it.
    """
    merged = merge_upload_changes(changes, location)
    name = F.when(named_condition(), F.col("changed_by_name")).alias("name")
    rows = merged.table.filter(kept_condition(policy)).select(
        week_start_ms("date").alias("bucket_ms"), "component", release_of("distribution").alias("release"), name
    )
    sets = [[F.col("bucket_ms"), F.col("component")], [F.col("release"), F.col("name")]]
    shared_root(changes.sparkSession)
    counted = rows.groupingSets(sets, *rows.columns).agg(
        F.count(F.lit(1)).alias("uploads"), (F.grouping("component") == 0).alias("weekly")
    ).checkpoint()
    weekly = counted.filter("weekly").select(F.lit("weekly_by_component").alias("table_name"), "bucket_ms", "component", "uploads")
    uploaders = min_uploads(counted.filter("NOT weekly AND name IS NOT NULL"), policy.min_uploads)
    top = top_uploaders(known_release_counts(uploaders, release_series), policy.top_k)
    tables = weekly.unionByName(top.withColumn("table_name", F.lit("top_uploaders")), allowMissingColumns=True)
    stored = write_anew(
        tables.select("table_name", "bucket_ms", "component", "position", "release", "rank", "name", "uploads"),
        f"{location}/tables",
    )
    return RunResult(merged.changed, merged.input_rows, merged.batches, stored)


_BACKFILL_SCHEMA = T.StructType([*WEEKLY_COMPONENT_SCHEMA.fields, T.StructField("year", T.IntegerType())])


def _year(ms: Column) -> Column:
    """The UTC year of an epoch millisecond, whatever the session's time zone."""
    return F.year(F.date_from_unix_date((ms / F.lit(DAY_MS)).cast("int")))


def backfill_weekly_components(
    uploads: DataFrame, location: str, from_ms: int, to_ms: int, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Recounts weeks ``from_ms``..``to_ms`` (Mondays, inclusive) over the whole log.

    The stored table has a partition for each year.  Those the range touches are written
    again, with the rows outside the range as they were, and Spark leaves all others alone,
    the NULL week's too.  The date predicate reaches the Parquet scan, so only the range's
    row groups are read.  Returns the recounted range.
    """
    if from_ms > to_ms:
        raise ValueError("from_ms must not exceed to_ms")
    spark = uploads.sparkSession
    shared_root(spark)
    in_range = uploads.filter(
        (F.col("date") >= F.timestamp_millis(F.lit(from_ms))) & (F.col("date") < F.timestamp_millis(F.lit(to_ms + WEEK_MS)))
    )
    path, bucket = f"{location}/weeks", F.col("bucket_ms")
    recount = weekly_by_component(in_range, policy).checkpoint()
    written = recount.withColumn("year", _year(bucket))
    # A row without a component stands for each year, so that one left without uploads is replaced too.
    first, last = _year(F.lit(from_ms)), _year(F.lit(to_ms))
    years = spark.range(1).select(F.explode(F.sequence(first, last)).alias("year"))
    written = written.unionByName(years, allowMissingColumns=True)
    if path_exists(spark, path):
        stored = spark.read.schema(_BACKFILL_SCHEMA).parquet(path)
        kept = stored.filter(F.col("year").between(first, last) & ~bucket.between(from_ms, to_ms))
        written = written.unionByName(kept.checkpoint())
    writer = written.repartition("year").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("year").parquet(path)
    return recount


def read_backfilled_weeks(spark: SparkSession, location: str) -> DataFrame:
    """The whole table that :func:`backfill_weekly_components` keeps."""
    stored = spark.read.schema(_BACKFILL_SCHEMA).parquet(f"{location}/weeks")
    return stored.filter(F.col("component").isNotNull()).drop("year")


# Reference SQL (DuckDB) for the final tables, reached however rows are batched.
_WEEK = sqltext.week_ms("date")
WEEKLY_COMPONENT_REFRESH_SQL = f"""
SELECT {_WEEK} AS bucket_ms, component, count(*) AS uploads
FROM uploads WHERE {sqltext.KEPT} AND date IS NOT NULL GROUP BY 1, 2
"""
WEEKLY_COUNTS_UPSERT_SQL = f"""
SELECT {_WEEK} AS bucket_ms, component, count(*) AS uploads FROM uploads WHERE {sqltext.KEPT} GROUP BY 1, 2
"""
UNIQUE_UPLOADERS_WEEKLY_STREAM_SQL = f"""
SELECT {_WEEK} AS bucket_ms, count(DISTINCT changed_by_name) AS uploaders, count(*) AS uploads
FROM uploads WHERE {sqltext.NAMED} AND date IS NOT NULL GROUP BY 1
"""
UPLOADER_COUNTS_REFRESH_SQL = f"""
SELECT {sqltext.release()} AS release, changed_by_name AS name, count(*) AS uploads
FROM uploads WHERE {sqltext.NAMED} GROUP BY 1, 2 HAVING count(*) >= 10
"""
WEEKLY_AFFILIATION_REFRESH_SQL = f"""
WITH {sqltext.PEOPLE_CTES}
SELECT {_WEEK} AS bucket_ms, affiliation, count(*) AS uploads FROM labelled WHERE date IS NOT NULL GROUP BY 1, 2
"""
# With the whole table arriving as one batch, every name is first seen in batch 0.
NEW_UPLOADER_ONE_BATCH_SQL = f"""
SELECT changed_by_name AS name, min(date) AS first_at,
       arg_min({sqltext.release()}, ({sqltext.release()} IS NULL, {sqltext.release()}, date))
         FILTER (WHERE date = first_at_w) AS first_release,
       CAST(0 AS BIGINT) AS seen_in_batch
FROM (SELECT *, min(date) OVER (PARTITION BY changed_by_name) AS first_at_w
      FROM uploads WHERE {sqltext.NAMED} AND date IS NOT NULL)
GROUP BY 1
"""
PEOPLE_UPSERT_SQL = f"WITH {sqltext.PEOPLE_CTES} SELECT name, emails, uploads, affiliation, reason FROM people"
UPLOAD_CHANGES_MERGE_SQL = """
SELECT upload_id, change_id, source, version, date, distribution, component, changed_by_name, changed_by_email
FROM (SELECT *, row_number() OVER (PARTITION BY upload_id ORDER BY change_id DESC) AS place FROM upload_changes)
WHERE place = 1 AND kind IS DISTINCT FROM 'withdraw'
"""
_LATEST_UPLOADS = f"({UPLOAD_CHANGES_MERGE_SQL})"
REPORT_FROM_CHANGES_SQL = f"""
WITH latest AS {_LATEST_UPLOADS},
counts AS (SELECT {sqltext.release()} AS release, changed_by_name AS name, count(*) AS uploads
           FROM latest WHERE {sqltext.NAMED} GROUP BY 1, 2 HAVING count(*) >= 10),
ranked AS (SELECT s.position, c.release, row_number() OVER (PARTITION BY c.release ORDER BY c.uploads DESC, c.name) AS rank,
                  c.name, c.uploads
           FROM counts c JOIN release_series s ON s.name = c.release)
SELECT 'weekly_by_component' AS table_name, {_WEEK} AS bucket_ms, component, NULL AS position, NULL AS release, NULL AS rank,
       NULL AS name, count(*) AS uploads FROM latest WHERE {sqltext.KEPT} GROUP BY ALL
UNION ALL SELECT 'top_uploaders', NULL, NULL, position, release, rank, name, uploads FROM ranked WHERE rank <= 50
"""
