"""The activity report and the chart-ready dashboard tables built from it.

The report answers the six questions of the project: weekly uploads per
component, sponsor staff, weekly uploads by affiliation, each release's top
uploaders, the release calendar and data freshness.

The log is read twice: once to classify the people and once for all counts together.
Both results are stored, so every table and series derived from them reads those.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from archivepulse.functions import sqltext
from archivepulse.functions.columns import epoch_ms, gmt_text, release_of, week_start_ms
from archivepulse.operators import affiliation as aff
from archivepulse.operators import people as ppl
from archivepulse.operators import rankings, releases, weekly
from archivepulse.operators.filters import component_known, min_uploads, named_condition
from archivepulse.policy import DEFAULT_POLICY, Policy
from archivepulse.session import fresh_location, path_exists
from archivepulse.sources import store
from archivepulse.sources.tables import Inputs


def last_load(load_log: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """One row: the latest matching loader start (whole seconds, epoch ms) and the run count."""
    matching = load_log.filter(
        (F.col("source") == F.lit(policy.load_source)) & (F.col("command") == F.lit(policy.load_command))
    )
    return matching.agg(epoch_ms(F.max("start_time")).alias("last_load_ms"), F.count(F.lit(1)).alias("runs"))


def freshness(load_log: DataFrame, stored_people: DataFrame | None, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """When the upload history was last loaded and when the people table was last written.

    The people table's time is the newest modification time of its files, read
    from Spark's file metadata; both times are epoch ms and UTC text.
    """
    if stored_people is None:
        people_ms = F.lit(None).cast("bigint")
    else:
        people_ms = stored_people.select(F.unix_millis(F.max("_metadata.file_modification_time"))).scalar()
    loads = last_load(load_log, policy)
    return loads.select(
        F.col("last_load_ms").alias("upload_history_ms"),
        gmt_text("last_load_ms").alias("upload_history_text"),
        people_ms.alias("affiliations_ms"),
        gmt_text(people_ms).alias("affiliations_text"),
    )


@dataclass(frozen=True)
class Report:
    """The report's parts as long-form DataFrames."""

    people: DataFrame
    by_component: DataFrame
    by_affiliation: DataFrame
    uploader_counts: DataFrame
    calendar: DataFrame
    freshness: DataFrame


REPORT_COUNTS_SCHEMA = (
    "bucket_ms bigint, component string, affiliation string, release string, name string, uploads bigint, counted_by string"
)
COMPONENT, AFFILIATION, UPLOADER = "component", "affiliation", "uploader"


def report_counts(uploads: DataFrame, people: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """The report's three counts of kept uploads from one read of the log.

    Per week and component, per week and label, and per release and named uploader;
    ``counted_by`` tells which.  Fails on an unknown component.
    """
    name = F.when(named_condition(), F.col("changed_by_name")).alias("name")
    rows = aff.uploads_with_affiliation(uploads, people, policy).select(
        week_start_ms("date").alias("bucket_ms"), "component", "affiliation", release_of("distribution").alias("release"), name
    )
    keys = ("bucket_ms", "component", "affiliation", "release", "name")
    sets = [["bucket_ms", "component"], ["bucket_ms", "affiliation"], ["release", "name"]]
    counted = rows.groupingSets([[F.col(k) for k in one] for one in sets], *keys).agg(
        F.count(F.lit(1)).alias("uploads"),
        F.when(F.grouping("component") == 0, COMPONENT)
        .when(F.grouping("affiliation") == 0, AFFILIATION)
        .otherwise(UPLOADER)
        .alias("counted_by"),
    )
    known = (F.col("counted_by") != COMPONENT) | component_known(policy.components)
    return counted.filter(known & ((F.col("counted_by") != UPLOADER) | F.col("name").isNotNull()))


def _counted_by(counts: DataFrame, what: str, *keys: str) -> DataFrame:
    return counts.filter(F.col("counted_by") == what).select(*keys, "uploads")


def build_report(inputs: Inputs, people_path: str, policy: Policy = DEFAULT_POLICY, refresh_people: bool = False) -> Report:
    """Composes the report from the upload log and stored or freshly classified people."""
    spark = inputs.uploads.sparkSession
    people = store.load_or_classify(
        spark,
        people_path,
        lambda: ppl.classify_people(inputs.uploads, inputs.directory, inputs.manual_names, policy),
        refresh=refresh_people,
    )
    counted = fresh_location(spark, "report-counts")
    report_counts(inputs.uploads, people, policy).write.partitionBy("counted_by").parquet(counted)
    stored = spark.read.schema(REPORT_COUNTS_SCHEMA).parquet(counted)
    by_component = _counted_by(stored, COMPONENT, "bucket_ms", "component")
    by_affiliation = _counted_by(stored, AFFILIATION, "bucket_ms", "affiliation")
    counts = min_uploads(_counted_by(stored, UPLOADER, "release", "name"), policy.min_uploads)
    calendar = releases.release_calendar(inputs.release_series, inputs.freeze_dates)
    fresh = freshness(inputs.load_log, store.read_people(spark, people_path), policy)
    return Report(people, by_component, by_affiliation, counts, calendar, fresh)


def _pair_series(weekly_df: DataFrame, key: str, keys: Sequence[str] | None = None) -> DataFrame:
    """key -> [[ms, count], ...] sorted by week, NULL week last; declared ``keys`` all get a row."""
    nested = weekly.nest_series(weekly_df, key, keys)
    return nested.select(
        key, F.transform("series", lambda e: F.array(e["bucket_ms"], e["uploads"])).alias("pairs")
    )


def _json_text(column: Column) -> Column:
    """A string column as quoted JSON strings."""
    listed = F.to_json(F.array(column))
    return F.substr(listed, F.lit(2), F.length(listed) - 2)


def report_lines(report: Report, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """The whole report as the lines of one JSON document: (section, release, name, report).

    In the order of the first three columns the lines make up the document.  The first
    line holds the sections whose size is fixed by the calendar: weeks x keys and
    releases, each folded into one value by a scalar subquery.  Every uploader of a
    release then has a line, so no task holds them all.  Nulls are written explicitly
    and a NULL release is keyed "null".
    """
    spark = report.people.sparkSession
    comp = _pair_series(report.by_component, "component", policy.components)
    by_component = comp.select(F.map_from_entries(F.collect_list(F.struct("component", "pairs")))).scalar()
    affil = _pair_series(report.by_affiliation, "affiliation")
    by_affiliation = affil.select(
        F.coalesce(
            F.map_from_entries(F.collect_list(F.struct("affiliation", "pairs"))),
            F.create_map().cast("map<string,array<array<bigint>>>"),
        )
    ).scalar()
    # Oldest first, as the calendar is listed in reverse.
    dates = F.struct(
        "name", F.col("opened_ms").alias("opened"), F.col("released_ms").alias("released"), F.col("freeze_ms").alias("freeze")
    )
    listed = report.calendar.select(F.struct((-F.col("position")).alias("place"), dates.alias("dates")).alias("entry"))
    release_list = listed.select(F.transform(F.array_sort(F.collect_list("entry")), lambda e: e["dates"])).scalar()
    meta = report.freshness.select(
        F.struct(F.col("upload_history_ms").alias("uploads_updated"), F.col("affiliations_ms").alias("affiliations_updated"))
    ).scalar()
    head = F.to_json(
        F.struct(
            meta.alias("meta"),
            by_component.alias("by_component"),
            by_affiliation.alias("by_affiliation"),
            release_list.alias("releases"),
        ),
        {"ignoreNullFields": "false"},
    )
    none = F.lit(None).cast("string")
    opening = F.concat(F.substr(head, F.lit(1), F.length(head) - 1), F.lit(',"top_uploaders":{'))

    counts = report.uploader_counts.groupBy(F.coalesce("release", F.lit("null")).alias("release"), "name").agg(
        F.sum("uploads").alias("uploads")
    )
    ends = counts.groupBy("release").agg(F.min("name").alias("first"), F.max("name").alias("last"))
    lowest = counts.select(F.min("release")).scalar()
    before = F.when(
        F.col("name") == F.col("first"),
        F.concat(F.when(F.col("release") == lowest, "").otherwise(","), _json_text(F.col("release")), F.lit(":[")),
    ).otherwise(",")
    after = F.when(F.col("name") == F.col("last"), "]").otherwise("")
    pair = F.concat(F.lit("["), _json_text(F.col("name")), F.lit(","), F.col("uploads"), F.lit("]"))
    uploaders = counts.join(ends, "release").select(
        F.lit(1).alias("section"), "release", "name", F.concat(before, pair, after).alias("report")
    )
    frame = [
        spark.range(1).select(F.lit(k).alias("section"), none.alias("release"), none.alias("name"), line.alias("report"))
        for k, line in ((0, opening), (2, F.lit("}}")))
    ]
    return frame[0].union(uploaders).union(frame[1])


def in_document_order(lines: DataFrame) -> DataFrame:
    """The text of :func:`report_lines` in order, as one column ``report``."""
    return lines.orderBy("section", "release", "name").select("report")


def write_report(lines: DataFrame, path: str) -> None:
    """Writes the document as text; its part files, one after the other, are the JSON document."""
    in_document_order(lines).write.mode("overwrite").text(path)


def dashboard_tables(report: Report, target: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Writes the chart-ready tables below ``target`` and returns (table, rows).

    Tables: both weekly series gap-filled over the weeks that occur, the
    release markers, and each listed release's top uploaders newest release
    first with their share of the release's top uploads.
    """
    spark = report.people.sparkSession
    known = rankings.known_release_counts(report.uploader_counts, report.calendar.select(F.col("name"), "position"))
    ranked = rankings.uploader_share(rankings.top_uploaders(known, policy.top_k))
    tables = {
        "component_series": weekly.dense_weekly_by_component(report.by_component, policy),
        "affiliation_series": weekly.dense_weekly_by_affiliation(report.by_affiliation, policy),
        "release_markers": releases.release_markers(report.calendar),
        "top_uploaders": ranked.orderBy("position", "rank"),
    }
    counts = []
    for name, df in tables.items():
        path = f"{target.rstrip('/')}/{name}"
        df.write.mode("overwrite").parquet(path)
        counts.append((name, path, spark.read.parquet(path).count()))
    return spark.createDataFrame(counts, "table string, path string, rows bigint")


# Reference SQL (DuckDB) for the loader-freshness part of the report.
LAST_UPLOAD_LOAD_SQL = f"""
SELECT {sqltext.whole_second_ms("max(start_time)")} AS last_load_ms, count(*) AS runs
FROM load_log WHERE source = 'upload-history' AND command = 'run'
"""


def source_fingerprint(spark: SparkSession, paths: list[str]) -> tuple[int, int]:
    """(files, hash) over the listed files' paths, sizes and modification times.

    The binary-file source lists files without reading their contents, so
    this costs one listing, and the result is two numbers.
    """
    listing = None
    for p in paths:
        files = spark.read.format("binaryFile").load(p).select("path", "length", "modificationTime")
        listing = files if listing is None else listing.unionByName(files)
    row = listing.agg(
        F.count(F.lit(1)).alias("files"),
        F.coalesce(F.bit_xor(F.xxhash64("path", "length", "modificationTime")), F.lit(0)).alias("hash"),
    ).first()
    return int(row["files"]), int(row["hash"])


_BUILDS_SCHEMA = "version bigint, files bigint, fingerprint bigint"


def refresh_dashboard(
    spark: SparkSession, sources: list[str], location: str, build
) -> DataFrame:
    """Rebuilds the dashboard only when a source file changed since the last run.

    ``build(target)`` writes the tables below ``target`` and returns their
    summary.  A table of finished builds holds the fingerprint of each one's sources; an
    unchanged fingerprint reports no change and leaves the tables alone.
    Returns one row: changed, version, files, fingerprint.
    """
    builds = f"{location}/builds"
    files, fingerprint = source_fingerprint(spark, sources)
    last = None
    if path_exists(spark, builds):
        last = spark.read.schema(_BUILDS_SCHEMA).parquet(builds).orderBy(F.desc("version")).first()
    changed = last is None or (last.files, last.fingerprint) != (files, fingerprint)
    version = last.version if not changed else 0 if last is None else last.version + 1
    tables = f"{location}/tables/v={version}"
    if changed:
        build(tables)
        done = spark.createDataFrame([(version, files, fingerprint)], _BUILDS_SCHEMA)
        done.coalesce(1).write.mode("append").parquet(builds)
    return spark.createDataFrame(
        [(changed, version, files, fingerprint, tables)],
        "changed boolean, version bigint, files bigint, fingerprint bigint, tables string",
    )
