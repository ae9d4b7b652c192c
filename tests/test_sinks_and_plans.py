"""Round trips of the stores and sinks, brute-force checks, and the shape of key plans."""

import json
import os
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from archivepulse import jobs
from archivepulse.operators import affiliation as aff
from archivepulse.operators import clusters, people as ppl, weekly
from archivepulse.operators.ordering import global_rank
from archivepulse.plans import report as report_plan
from archivepulse.sources import ingest, store, tables
from archivepulse.sources.tables import SchemaMismatch, UPLOADS_SCHEMA, load_inputs, read_declared
from archivepulse.streaming import refresh
from tests.compare import diff, rows_of_spark
from tests.helpers import uploads

# Names with quotes, backslashes, tabs, newlines and accents, made up for the test.
ODD_NAMES = ['Ann "Quote"', "Back\\slash", "Tab\tName", "New\nLine", "Dév Ñ", "Trailing ", "Carriage\rReturn"]


@pytest.fixture(scope="module")
def odd_people(spark):
    rows = [(n, [f"p{i}@x.org"], i + 1, ["sponsor", "community", None][i % 3], None) for i, n in enumerate(ODD_NAMES)]
    return spark.createDataFrame(rows, store.PEOPLE_SCHEMA)


def test_name_keyed_json_round_trip(spark, odd_people, tmp_path):
    path = str(tmp_path / "people.json")
    store.write_name_keyed_json(odd_people, path)
    text = "".join(open(os.path.join(path, f), encoding="utf-8").read() for f in sorted(os.listdir(path)) if f.startswith("part-"))
    doc = json.loads(text)
    assert set(doc) == set(ODD_NAMES)
    assert doc[ODD_NAMES[2]]["affiliation"] is None and "affiliation" in doc[ODD_NAMES[2]]
    back = store.read_name_keyed_json(spark, path)
    assert diff(rows_of_spark(back), rows_of_spark(odd_people.select("name", "emails", "uploads", "affiliation"))) == ""


def test_tab_separated_round_trip_escapes(spark, odd_people, tmp_path):
    path = str(tmp_path / "aff.tsv")
    dim = odd_people.select("name", F.coalesce("affiliation", F.lit("community")).alias("affiliation"))
    store.write_tab_separated(dim, ["name", "affiliation"], path)
    raw = [r.value for r in spark.read.text(path).collect()]
    assert "Back\\\\slash\tcommunity" in raw and "Tab\\tName\tcommunity" in raw
    assert all(line.count("\t") == 1 for line in raw)
    back = store.read_tab_separated(spark, path, ["name", "affiliation"])
    assert diff(rows_of_spark(back), rows_of_spark(dim)) == ""


def test_global_rank_is_dense_and_ordered(spark, data_dir):
    inputs = load_inputs(spark, f"{data_dir}/odd")
    people = ppl.classify_people(inputs.uploads, inputs.directory, inputs.manual_names).repartition(7)
    ranked = global_rank(people, [F.col("uploads").desc(), F.col("name").asc()]).collect()
    expect = sorted(people.collect(), key=lambda r: (-r.uploads, r.name.encode("utf-8")))
    assert [r.rank for r in sorted(ranked, key=lambda r: r.rank)] == list(range(1, len(expect) + 1))
    assert [r.name for r in sorted(ranked, key=lambda r: r.rank)] == [r.name for r in expect]


def test_leaderboard_text_is_written_in_rank_order(spark, odd_people, tmp_path):
    ranked = global_rank(odd_people, [F.col("uploads").desc(), F.col("name").asc()])
    lines = ranked.select("rank", ppl.leaderboard_line().alias("line"))
    path = str(tmp_path / "board")
    store.write_ordered_lines(lines, [F.col("rank")], "line", path)
    text = "".join(open(os.path.join(path, f), encoding="utf-8").read() for f in sorted(os.listdir(path)) if f.startswith("part-"))
    assert text.startswith("    7   C  Carriage") and text.index("Trailing") < text.index("Ann")


def test_people_cache_is_reused_until_refreshed(spark, tmp_path):
    path = str(tmp_path / "people")
    calls = []

    def classify(rows):
        def build():
            calls.append(rows)
            return spark.createDataFrame([("a", ["a@x.org"], rows, None, None)], store.PEOPLE_SCHEMA)

        return build

    first = store.load_or_classify(spark, path, classify(1)).collect()
    second = store.load_or_classify(spark, path, classify(2)).collect()
    third = store.load_or_classify(spark, path, classify(3), refresh=True).collect()
    assert first == second and first[0].uploads == 1 and third[0].uploads == 3 and calls == [1, 3]


def test_people_stay_readable_when_a_refresh_fails(spark, tmp_path):
    path = str(tmp_path / "people")
    store.write_people(spark.createDataFrame([("a", ["a@x.org"], 1, None, None)], store.PEOPLE_SCHEMA), path)
    broken = spark.range(1).select(F.raise_error(F.lit("directory is down")).cast("string").alias("name"))
    columns = [F.lit(None).cast(f.dataType).alias(f.name) for f in store.PEOPLE_SCHEMA.fields[1:]]
    with pytest.raises(Exception, match="directory is down"):
        store.load_or_classify(spark, path, lambda: broken.select("name", *columns), refresh=True)
    assert [r.name for r in store.read_people(spark, path).collect()] == ["a"]


def test_partitioned_store_keeps_null_and_empty_release_apart(spark, tmp_path):
    df = uploads(
        spark,
        [
            ("2021-01-04 10:00:00", "-x", "main", "A", "a@x.org"),
            ("2021-01-04 10:00:00", None, "main", "A", "a@x.org"),
            (None, "r1-proposed", "main", "A", "a@x.org"),
            ("2021-02-04 10:00:00", "r1", "main", "A", "a@x.org"),
        ],
    )
    path = str(tmp_path / "store")
    ingest.store_partitioned_uploads(df, path)
    ingest.store_partitioned_uploads(df, path)
    back = ingest.read_partitioned_uploads(spark, path)
    assert sorted((r.release is None, r.release, r.month is None, r.month) for r in back.collect()) == [
        (False, "", False, "2021-01"),
        (False, "r1", False, "2021-02"),
        (False, "r1", True, None),
        (True, None, False, "2021-01"),
    ]
    assert ingest.read_partitioned_uploads(spark, path, releases=[""]).count() == 1


def test_declared_schema_rejects_missing_columns(spark, tmp_path):
    path = str(tmp_path / "bad")
    spark.createDataFrame([("pkg", "1.0")], "source string, version string").write.parquet(path)
    with pytest.raises(SchemaMismatch):
        read_declared(spark, path, UPLOADS_SCHEMA)


def test_directory_rejects_repeated_lookup_address(spark):
    from tests.helpers import directory

    d = directory(spark, accounts=[("a@x.org", 1), ("a@x.org", 2)])
    with pytest.raises(Exception, match="address twice"):
        ingest.directory_accounts(d).collect()


def _brute_clusters(pairs):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for name, email in pairs:
        a, b = find(("n", name)), find(("e", email))
        if a != b:
            parent[a] = b
    groups = {}
    for name, _ in pairs:
        groups.setdefault(find(("n", name)), set()).add(name)
    return {n: (min(g, key=lambda s: s.encode("utf-8")), len(g)) for g in groups.values() for n in g}


def test_identity_clusters_match_union_find(spark, data_dir):
    inputs = load_inputs(spark, f"{data_dir}/odd")
    got = {r.name: (r.cluster, r.cluster_size) for r in clusters.identity_clusters(inputs.uploads).collect()}
    pairs = [(r.name, r.email) for r in clusters.identity_edges(inputs.uploads).collect()]
    assert got == _brute_clusters(pairs)


def test_identity_clusters_follow_long_chains(spark):
    # A chain of names linked pairwise by made-up shared addresses.
    rows = [("2021-01-04 10:00:00", "r1", "main", f"N{i}", f"s{i}@x.org") for i in range(1500)]
    rows += [("2021-01-04 10:00:00", "r1", "main", f"N{i + 1}", f"s{i}@x.org") for i in range(1499)]
    got = clusters.identity_clusters(uploads(spark, rows)).collect()
    assert {r.cluster for r in got} == {"N0"} and {r.cluster_size for r in got} == {1500}


def test_report_document_shape(spark, data_dir, tmp_path):
    inputs = load_inputs(spark, f"{data_dir}/odd")
    rep = report_plan.build_report(inputs, str(tmp_path / "people"))
    report_plan.write_report(report_plan.report_lines(rep), str(tmp_path / "data.json"))
    doc = json.loads("".join(p.read_text() for p in sorted((tmp_path / "data.json").glob("part-*"))))
    assert set(doc) == {"meta", "by_component", "by_affiliation", "releases", "top_uploaders"}
    assert list(doc["by_component"]) == ["main", "universe", "multiverse", "restricted", "N/A"] or set(doc["by_component"]) == {
        "main", "universe", "multiverse", "restricted", "N/A"}
    assert any(r["released"] is None for r in doc["releases"])
    assert doc["releases"][0]["opened"] is None
    counts = [(r.release or "null", r.name, r.uploads) for r in rep.uploader_counts.collect()]
    assert sorted((r, *pair) for r, pairs in doc["top_uploaders"].items() for pair in pairs) == sorted(counts)
    total = sum(c for s in doc["by_component"].values() for _, c in s)
    assert total == sum(c for s in doc["by_affiliation"].values() for _, c in s)


def test_report_without_uploads_is_a_document(spark, data_dir, tmp_path):
    inputs = load_inputs(spark, f"{data_dir}/odd")
    rep = report_plan.build_report(replace(inputs, uploads=inputs.uploads.limit(0)), str(tmp_path / "people"))
    lines = report_plan.in_document_order(report_plan.report_lines(rep)).collect()
    doc = json.loads("\n".join(r.report for r in lines))
    assert doc["top_uploaders"] == {} and doc["by_affiliation"] == {} and doc["releases"]


def test_dashboard_refresh_reports_no_change(spark, data_dir, tmp_path):
    root = f"{data_dir}/odd"
    inputs = load_inputs(spark, root)
    calls = []

    def build(target):
        calls.append(target)
        return report_plan.dashboard_tables(report_plan.build_report(inputs, f"{target}/people"), f"{target}/tables")

    sources = [f"{root}/uploads.parquet", f"{root}/load_log.parquet"]
    first = report_plan.refresh_dashboard(spark, sources, str(tmp_path / "dash"), build).first()
    second = report_plan.refresh_dashboard(spark, sources, str(tmp_path / "dash"), build).first()
    assert first.changed and not second.changed and len(calls) == 1 and first.version == second.version


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans_push_the_bot_filter_and_use_no_python(spark, data_dir):
    inputs = load_inputs(spark, f"{data_dir}/sf0.001")
    plan = _plan(weekly.weekly_by_component(inputs.uploads))
    assert "PushedFilters: [IsNotNull(changed_by_email)" in plan
    assert "ReadSchema: struct<date:timestamp,component:string,changed_by_email:string>" in plan
    people = ppl.classify_people(inputs.uploads, inputs.directory, inputs.manual_names)
    for df in (weekly.weekly_by_component(inputs.uploads), people, aff.weekly_by_affiliation(inputs.uploads, people)):
        text = _plan(df)
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_counts_do_not_depend_on_partitioning(spark, data_dir):
    inputs = load_inputs(spark, f"{data_dir}/odd")
    a = weekly.weekly_by_component(inputs.uploads)
    b = weekly.weekly_by_component(inputs.uploads.repartition(13, "changed_by_name"))
    assert diff(rows_of_spark(a), rows_of_spark(b)) == ""


@pytest.mark.parametrize("table_set", ["odd", "sf0.001"])
def test_report_people_equal_a_classification_of_the_log(spark, data_dir, tmp_path, table_set):
    inputs = load_inputs(spark, f"{data_dir}/{table_set}")
    rep = report_plan.build_report(inputs, str(tmp_path / "people"))
    direct = ppl.classify_people(inputs.uploads, inputs.directory, inputs.manual_names)
    cols = ["name", "emails", "uploads", "affiliation", "reason"]
    problem = diff(rows_of_spark(rep.people.select(cols)), rows_of_spark(direct.select(cols)))
    assert not problem, problem


def test_classification_scans_the_log_once(spark, data_dir):
    inputs = load_inputs(spark, f"{data_dir}/sf0.001")
    people = ppl.classify_people(inputs.uploads, inputs.directory, inputs.manual_names)
    plan = people._jdf.queryExecution().optimizedPlan().toString()
    scans = [line for line in plan.splitlines() if "Relation" in line and "changed_by_email" in line]
    assert len(scans) == 1, scans


def test_one_bad_file_among_many_is_named(spark, tmp_path):
    good = spark.createDataFrame([], UPLOADS_SCHEMA)
    for k in range(3):
        good.coalesce(1).write.parquet(f"{tmp_path}/log/part={k}")
    good.drop("changed_by_email").write.parquet(f"{tmp_path}/log/part=9")
    with pytest.raises(SchemaMismatch, match="part=9.*missing column changed_by_email"):
        read_declared(spark, f"{tmp_path}/log", UPLOADS_SCHEMA)
    with pytest.raises(SchemaMismatch, match="part=9"):
        refresh.upload_stream(spark, f"{tmp_path}/log")


def test_files_are_checked_once_and_nested_ones_too(spark, tmp_path, monkeypatch):
    opened = []
    read_footer = tables.footer_layout
    monkeypatch.setattr(tables, "footer_layout", lambda s, name: opened.append(name) or read_footer(s, name))
    good, log = spark.createDataFrame([("p",) + (None,) * 6], UPLOADS_SCHEMA).coalesce(1), f"{tmp_path}/log"
    good.write.parquet(f"{log}/2024/january")
    assert read_declared(spark, log, UPLOADS_SCHEMA).count() == 1 and len(opened) == 1
    good.write.mode("append").parquet(f"{log}/2024/january")
    monkeypatch.setattr(tables, "_SEEN", {})  # as in a later session
    assert read_declared(spark, log, UPLOADS_SCHEMA).count() == 2 and len(opened) == 2
    good.withColumnRenamed("changed_by_email", "email").write.mode("append").parquet(f"{log}/2024/january")
    for _ in range(2):
        with pytest.raises(SchemaMismatch, match="january.*missing column changed_by_email"):
            read_declared(spark, log, UPLOADS_SCHEMA)
    assert len(set(opened)) == 3


def test_fingerprint_of_many_files_sees_one_change(spark, tmp_path):
    folder = tmp_path / "files"
    folder.mkdir()
    for k in range(300):
        (folder / f"f{k}").write_text("x")
    first = report_plan.source_fingerprint(spark, [str(folder)])
    assert first == report_plan.source_fingerprint(spark, [str(folder)])
    (folder / "f7").write_text("longer")
    assert report_plan.source_fingerprint(spark, [str(folder)]) != first


def test_people_are_stored_once_and_their_age_is_reported(spark, data_dir, tmp_path):
    root, place = f"{data_dir}/sf0.001", str(tmp_path / "people")
    assert jobs.data_freshness(spark, root, place).first().affiliations_ms is None
    first = jobs.people_cache_reuse(spark, root, place)
    files = sorted(first.inputFiles())
    written = jobs.data_freshness(spark, root, place).first().affiliations_ms
    assert written is not None and sorted(jobs.people_cache_reuse(spark, root, place).inputFiles()) == files
    assert sorted(jobs.people_cache_reuse(spark, root, place, refresh=True).inputFiles()) != files


def test_dashboard_tables_hold_the_report(spark, data_dir, tmp_path):
    report = report_plan.build_report(load_inputs(spark, f"{data_dir}/odd"), str(tmp_path / "people"))
    paths = {r.table: r.path for r in report_plan.dashboard_tables(report, str(tmp_path / "tables")).collect()}
    dated = report.by_component.where("bucket_ms is not null")
    series = spark.read.parquet(paths["component_series"])
    assert series.count() == 5 * dated.select("bucket_ms").distinct().count()
    assert rows_of_spark(series.where("uploads > 0")) == rows_of_spark(dated)
    top = spark.read.parquet(paths["top_uploaders"])
    shares = [r[0] for r in top.groupBy("release").agg(F.sum("share")).select("sum(share)").collect()]
    assert shares and all(abs(x - 1) < 1e-9 for x in shares)
