"""Incremental jobs equal their batch counterparts however rows are batched and restarted."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from archivepulse import jobs
from archivepulse.operators import affiliation as aff
from archivepulse.operators import people as ppl
from archivepulse.operators import rankings, weekly
from archivepulse.functions import sqltext
from archivepulse.functions.columns import WEEK_MS
from archivepulse.sources import store
from archivepulse.sources.tables import UPLOAD_CHANGES_SCHEMA, UPLOADS_SCHEMA, load_inputs, read_table
from archivepulse.streaming import refresh
from tests.compare import diff, duck, rows_of_duck, rows_of_spark


@pytest.fixture(scope="module")
def inputs(spark, data_dir):
    return load_inputs(spark, f"{data_dir}/odd")


def _batches(uploads):
    """Recent rows first, then older rows arriving late, then undated and the rest."""
    recent = uploads.filter(F.col("date") >= F.lit("2016-01-01").cast("timestamp"))
    late = uploads.filter(F.col("date") < F.lit("2016-01-01").cast("timestamp"))
    undated = uploads.filter(F.col("date").isNull())
    return [recent, late, undated]


def _run_in_batches(spark, uploads, tmp_path, step):
    """Lands each batch as files, runs ``step(stream, location)`` after each, and once more idle."""
    source, location = str(tmp_path / "landing"), str(tmp_path / "state")
    results = []
    for i, batch in enumerate(_batches(uploads)):
        batch.repartition(2).write.mode("append").parquet(source)
        stream = refresh.upload_stream(spark, source, max_files_per_trigger=1)
        results.append(step(stream, location))
    stream = refresh.upload_stream(spark, source, max_files_per_trigger=1)
    idle = step(stream, location)
    return results, idle


def test_weekly_components_refresh_equals_batch(spark, inputs, tmp_path):
    results, idle = _run_in_batches(spark, inputs.uploads, tmp_path, refresh.refresh_weekly_components)
    want = weekly.weekly_by_component(inputs.uploads).filter(F.col("bucket_ms").isNotNull())
    assert all(r.changed for r in results[:2])
    assert not idle.changed and idle.input_rows == 0
    assert diff(rows_of_spark(idle.table), rows_of_spark(want)) == ""


def test_unique_uploaders_stream_equals_batch(spark, inputs, tmp_path):
    _, idle = _run_in_batches(spark, inputs.uploads, tmp_path, refresh.refresh_unique_uploaders_weekly)
    assert diff(rows_of_spark(idle.table), rows_of_spark(weekly.unique_uploaders_weekly(inputs.uploads))) == ""


def test_uploader_counts_refresh_equals_batch(spark, inputs, tmp_path):
    _, idle = _run_in_batches(spark, inputs.uploads, tmp_path, refresh.refresh_uploader_counts)
    assert diff(rows_of_spark(idle.table), rows_of_spark(rankings.uploader_counts(inputs.uploads))) == ""


def test_weekly_affiliation_refresh_equals_batch(spark, inputs, tmp_path):
    people = ppl.classify_people(inputs.uploads, inputs.directory, inputs.manual_names)
    _, idle = _run_in_batches(
        spark, inputs.uploads, tmp_path, lambda s, loc: refresh.refresh_weekly_affiliation(s, lambda: people, loc)
    )
    want = aff.weekly_by_affiliation(inputs.uploads, people).filter(F.col("bucket_ms").isNotNull())
    assert diff(rows_of_spark(idle.table), rows_of_spark(want)) == ""


def test_weekly_counts_upsert_equals_batch(spark, inputs, tmp_path):
    _, idle = _run_in_batches(spark, inputs.uploads, tmp_path, refresh.upsert_weekly_counts)
    assert diff(rows_of_spark(idle.table), rows_of_spark(weekly.weekly_by_component(inputs.uploads))) == ""


def test_people_upsert_equals_full_classification(spark, inputs, tmp_path):
    _, idle = _run_in_batches(
        spark,
        inputs.uploads,
        tmp_path,
        lambda s, loc: refresh.upsert_people(s, inputs.directory, inputs.manual_names, loc),
    )
    want = ppl.classify_people(inputs.uploads, inputs.directory, inputs.manual_names)
    assert diff(rows_of_spark(idle.table), rows_of_spark(want)) == ""


def test_newcomers_take_late_first_uploads(spark, inputs, tmp_path):
    _, idle = _run_in_batches(spark, inputs.uploads, tmp_path, refresh.refresh_newcomers)
    got = {r.name: r for r in idle.table.collect()}
    named = inputs.uploads.filter(
        F.col("changed_by_email").isNotNull()
        & ~F.col("changed_by_email").isin("bot0@example.org", "bot1@example.org", "bot2@example.org")
        & F.col("changed_by_name").isNotNull()
        & (F.col("changed_by_name") != "")
        & F.col("date").isNotNull()
    )
    firsts = {r[0]: r[1] for r in named.groupBy("changed_by_name").agg(F.min("date")).collect()}
    assert {n: r.first_at for n, r in got.items()} == firsts
    assert all(r.seen_in_batch >= 0 for r in got.values())


def test_backfill_replaces_only_the_range(spark, inputs, tmp_path):
    location = str(tmp_path / "store")
    full = weekly.weekly_by_component(inputs.uploads)
    lo, hi = 1262563200000, 1293408000000  # Mondays 2010-01-04 and 2010-12-27
    first = refresh.backfill_weekly_components(inputs.uploads, location, lo, hi)
    again = refresh.backfill_weekly_components(inputs.uploads, location, lo, hi)
    want = full.filter(F.col("bucket_ms").between(lo, hi))
    assert diff(rows_of_spark(first), rows_of_spark(want)) == ""
    assert diff(rows_of_spark(again), rows_of_spark(want)) == ""


def test_backfill_keeps_rows_outside_the_range(spark, inputs, tmp_path):
    location = str(tmp_path / "store")
    lo, hi = 1262563200000, 1293408000000  # Mondays 2010-01-04 and 2010-12-27
    dated = inputs.uploads.filter(F.col("date").isNotNull())
    refresh.backfill_weekly_components(dated, location, lo - 60 * WEEK_MS, hi + 60 * WEEK_MS)
    before = {tuple(r) for r in refresh.read_backfilled_weeks(spark, location).collect()}
    # The log has since lost its uploads between two weeks of the range.
    gone = F.timestamp_millis(F.lit(lo + 9 * WEEK_MS)), F.timestamp_millis(F.lit(lo + 30 * WEEK_MS))
    corrected = dated.filter((F.col("date") < gone[0]) | (F.col("date") >= gone[1]))
    refresh.backfill_weekly_components(corrected, location, lo, hi)
    after = {tuple(r) for r in refresh.read_backfilled_weeks(spark, location).collect()}
    assert after == {r for r in before if not lo + 9 * WEEK_MS <= r[0] < lo + 30 * WEEK_MS} != before


def test_backfill_empties_a_year(spark, inputs, tmp_path):
    location, year = str(tmp_path / "store"), (1262563200000, 1293408000000)
    assert refresh.backfill_weekly_components(inputs.uploads, location, *year).count() > 0
    assert refresh.backfill_weekly_components(inputs.uploads.limit(0), location, *year).count() == 0


def test_a_run_counts_all_its_batches(spark, tmp_path):
    one = spark.createDataFrame([], UPLOADS_SCHEMA)
    row = spark.createDataFrame([("p", "1", None, "r", "main", "A", "a@x.org")], UPLOADS_SCHEMA)
    one.union(row.crossJoin(spark.range(120)).drop("id")).repartition(120).write.option("maxRecordsPerFile", 1).parquet(f"{tmp_path}/log")
    stream = refresh.upload_stream(spark, f"{tmp_path}/log", max_files_per_trigger=1)
    result = refresh.upsert_weekly_counts(stream, f"{tmp_path}/state")
    assert (result.input_rows, result.batches) == (120, 120)
    assert result.table.first().uploads == 120


def test_upload_changes_in_any_order(spark, tmp_path):
    # Made-up changes: 1 is withdrawn and an older change comes late, 2 is only corrected, 3 comes back.
    changes = [(5, 1, "withdraw"), (2, 2, "correct"), (7, 3, "withdraw"), (1, 1, "add"), (8, 3, "correct"), (2, 2, "correct"), (4, 1, "correct")]
    for change_id, upload_id, kind in changes:
        columns = (None,) * 7 if kind == "withdraw" else (f"p{change_id}", None, None, None, "main", "A", "a@x.org")
        row = spark.createDataFrame([(change_id, upload_id, kind, *columns)], UPLOAD_CHANGES_SCHEMA)
        row.write.mode("append").parquet(f"{tmp_path}/feed")
        stream = refresh.upload_stream(spark, f"{tmp_path}/feed", schema=UPLOAD_CHANGES_SCHEMA)
        result = refresh.merge_upload_changes(stream, f"{tmp_path}/state")
    assert sorted((r.upload_id, r.change_id, r.source) for r in result.table.collect()) == [(2, 2, "p2"), (3, 8, "p8")]


GROWING = {
    "weekly_component_refresh": (jobs.weekly_component_refresh, refresh.WEEKLY_COMPONENT_REFRESH_SQL),
    "unique_uploaders_weekly_stream": (jobs.unique_uploaders_weekly_stream, refresh.UNIQUE_UPLOADERS_WEEKLY_STREAM_SQL),
    "uploader_counts_refresh": (jobs.uploader_counts_refresh, refresh.UPLOADER_COUNTS_REFRESH_SQL),
    "weekly_affiliation_refresh": (jobs.weekly_affiliation_refresh, refresh.WEEKLY_AFFILIATION_REFRESH_SQL),
    "new_uploader_stream": (jobs.new_uploader_stream, None),
    "people_upsert": (jobs.people_upsert, refresh.PEOPLE_UPSERT_SQL),
    "weekly_counts_upsert": (jobs.weekly_counts_upsert, refresh.WEEKLY_COUNTS_UPSERT_SQL),
    "report_from_changes": (jobs.report_from_changes, refresh.REPORT_FROM_CHANGES_SQL),
    "upload_changes_merge": (jobs.upload_changes_merge, refresh.UPLOAD_CHANGES_MERGE_SQL),
}


@pytest.mark.parametrize("name", sorted(GROWING))
def test_job_follows_a_log_that_gains_files(spark, data_dir, tmp_path, name):
    """Three runs of a job over a folder of upload files, some in sub-folders, equal the SQL over all of them."""
    job, sql = GROWING[name]
    seen = {}
    table = "upload_changes" if "changes" in name else "uploads"
    root, source = tmp_path / "log", f"{data_dir}/odd"
    root.mkdir()
    for f in Path(source).glob("*.parquet"):
        if f.stem != table:
            (root / f.name).symlink_to(f)
    rows = spark.read.parquet(f"{source}/{table}.parquet")
    for k, part in enumerate(rows.randomSplit([1.0, 1.0, 1.0], seed=7)):
        part.coalesce(2).write.parquet(f"{root}/{table}.parquet" + (f"/later/{k}" if k else "/first"))
        found = rows_of_spark(job(spark, str(root), str(tmp_path / "state")))
        if sql:
            con = duck(str(root), {table: f"{root}/{table}.parquet/**/*.parquet"})
            assert diff(found, rows_of_duck(con, sql)) == ""
        else:
            named = read_table(spark, str(root), table).filter(sqltext.NAMED + " AND date IS NOT NULL")
            firsts = rows_of_spark(named.groupBy("changed_by_name").agg(F.min("date")))
            assert {(r[0], r[1]) for r in found} == set(firsts)
            for name in {r[0] for r in firsts} - set(seen):
                seen[name] = ("num", float(k))
            assert {r[0]: r[3] for r in found} == seen


def test_a_batch_run_again_replaces_its_rows(spark, tmp_path):
    path, schema = str(tmp_path / "t"), T.StructType([T.StructField("n", T.LongType())])
    assert store.read_batches(spark, path, schema).count() == 0
    for batch, n in ((0, 1), (1, 2), (1, 3), (2, 4)):
        store.write_batch(spark.createDataFrame([(n,)], schema), path, batch)
    assert sorted(map(tuple, store.read_batches(spark, path, schema).collect())) == [(1, 0), (3, 1), (4, 2)]
