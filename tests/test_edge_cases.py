"""Hand-worked cases for the exact semantics of filters, weeks, releases and people."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from archivepulse.functions.columns import (
    address_domain,
    epoch_ms,
    is_valid_address,
    pocket_of,
    release_of,
    strip_outer_space,
    week_start_ms,
)
from archivepulse.operators import affiliation as aff
from archivepulse.operators import people as ppl
from archivepulse.operators import rankings, releases, weekly
from archivepulse.operators.filters import kept_uploads, named_uploads
from archivepulse.policy import DEFAULT_POLICY
from archivepulse.sources.tables import FREEZE_DATES_SCHEMA, RELEASE_SERIES_SCHEMA, load_inputs
from tests.helpers import directory, names, ts, uploads


def test_bot_and_null_addresses_are_dropped_exactly(spark):
    df = uploads(
        spark,
        [
            ("2021-01-04 10:00:00", "r1", "main", "A", "bot0@example.org"),
            ("2021-01-04 10:00:00", "r1", "main", "A", None),
            ("2021-01-04 10:00:00", "r1", "main", "A", ""),
            ("2021-01-04 10:00:00", "r1", "main", "A", "BOT0@EXAMPLE.ORG"),
            ("2021-01-04 10:00:00", "r1", "main", "A", "bot0@example.org\n"),
        ],
    )
    kept = [r.changed_by_email for r in kept_uploads(df).collect()]
    assert sorted(kept) == ["", "BOT0@EXAMPLE.ORG", "bot0@example.org\n"]


def test_empty_bot_list_still_drops_null_addresses(spark):
    from archivepulse.policy import Policy

    df = uploads(spark, [("2021-01-04 10:00:00", "r1", "main", "A", None), ("2021-01-04 10:00:00", "r1", "main", "A", "x@y.org")])
    assert kept_uploads(df, Policy(bot_emails=())).count() == 1


def test_names_empty_and_null_leave_per_person_counts(spark):
    df = uploads(
        spark,
        [
            ("2021-01-04 10:00:00", "r1", "main", "", "a@x.org"),
            ("2021-01-04 10:00:00", "r1", "main", None, "a@x.org"),
            ("2021-01-04 10:00:00", "r1", "main", " ", "a@x.org"),
        ],
    )
    assert [r.changed_by_name for r in named_uploads(df).collect()] == [" "]


def test_weeks_start_on_monday_utc(spark):
    df = spark.createDataFrame(
        [(ts("2021-01-03 23:59:59"),), (ts("2021-01-04 00:00:00"),), (None,), (ts("1969-12-28 23:59:59.5"),)],
        "d timestamp",
    )
    got = [r[0] for r in df.select(week_start_ms("d")).collect()]
    assert got == [1609113600000, 1609718400000, None, -864000000]


def test_epoch_ms_drops_fractions(spark):
    df = spark.createDataFrame([(ts("2021-01-04 00:00:00.999"),), (None,)], "d timestamp")
    assert [r[0] for r in df.select(epoch_ms("d")).collect()] == [1609718400000, None]


def test_release_and_pocket_names(spark):
    df = spark.createDataFrame([("r1",), ("r1-updates-extra",), ("-x",), ("a-b\nc",), ("a\nb-c",), (None,)], "d string")
    got = [(r[0], r[1]) for r in df.select(release_of("d"), pocket_of("d")).collect()]
    assert got == [("r1", ""), ("r1", "updates-extra"), ("", "x"), ("a", "b\nc"), ("a\nb", "c"), (None, None)]


@pytest.mark.parametrize(
    "email,valid",
    [
        ("a+b=c_d.e-f@x.org", True),
        ("root@localhost", True),
        ("a@x.org\n", True),
        ("A@X.ORG", True),
        ("a@x.org\r", False),
        ("a,b@x.org", False),
        ("a%b@x.org", False),
        ("é@x.org", False),
        ("a@x.c", False),
        ("a@x.c0m", False),
        ("", False),
        ("a b@corp.example", False),
        ("x at y.org", False),
        ("a@x.org\n\n", False),
    ],
)
def test_address_validity(spark, email, valid):
    assert spark.createDataFrame([(email,)], "e string").select(is_valid_address("e")).first()[0] is valid


def test_domain_folds_case_and_one_line_end(spark):
    df = spark.createDataFrame([("a@CORP.EXAMPLE\n",), ("a@b@x.org\r",), ("nobody",), (None,)], "e string")
    assert [r[0] for r in df.select(address_domain("e")).collect()] == ["corp.example", "x.org", None, None]


def test_outer_space_is_stripped_including_unicode(spark):
    df = spark.createDataFrame([("  Ann Lee\t",), (" Bo ",), ("   ",)], "n string")
    assert [r[0] for r in df.select(strip_outer_space("n")).collect()] == ["Ann Lee", "Bo", ""]


def _classify(spark, rows, accounts=(), emails=(), teams=(), staff=()):
    people = ppl.classify_people(uploads(spark, rows), directory(spark, accounts, emails, teams), names(spark, staff))
    return {r.name: (r.affiliation, r.reason) for r in people.collect()}


D = "2021-01-04 10:00:00"


def test_affiliation_rules_in_order(spark):
    # Every address and name below is made up for the test.
    rows = [
        (D, "r1", "main", "C0", "a0@corp.example"),  # rule 1 beats the opt-out team
        (D, "r1", "main", "C1", "a1@example.org"),  # rule 2 via confirmed sponsor address
        (D, "r1", "main", "C2", "a2@example.org"),  # unrelated team, then sponsor team
        (D, "r1", "main", "C3", "a3@example.org"),  # only the excluded team
        (D, "r1", "main", "C4", "a4@example.org"),  # opt-out listed first
        (D, "r1", "main", "C5", "a5@example.org"),  # sponsor team listed first
        (D, "r1", "main", "C6", "a6@example.org"),  # a6 in sponsor team, but b6 (later, valid) misses
        (D, "r1", "main", "C6", "b6@example.org"),
        (D, "r1", "main", "C7", "a7@example.org"),  # b7 is invalid and skipped
        (D, "r1", "main", "C7", "b7 at example.org"),
        (D, "r1", "main", "C8", "a8@example.org"),  # staff list only
        (D, "r1", "main", "C9", "a9@example.org"),  # staff list, but opt-out team
        (D, "r1", "main", "C10", "a10@CORP.EXAMPLE"),  # upper-case suffix does not count
        (D, "r1", "main", "C11", "a11@example.org"),
    ]
    accounts = [
        ("a0@corp.example", 0), ("a1@example.org", 1), ("a2@example.org", 2), ("a3@example.org", 3),
        ("a4@example.org", 4), ("a5@example.org", 5), ("a6@example.org", 6), ("a7@example.org", 7),
        ("a9@example.org", 9),
    ]
    emails = [(1, "staff1@corp.example")]
    teams = [
        (0, 0, "not-corp"), (2, 0, "packagers"), (2, 1, "corp-kernel"), (3, 0, "corp-guests"),
        (4, 0, "not-corp"), (4, 1, "corp-kernel"), (5, 0, "corp-kernel"), (5, 1, "not-corp"),
        (6, 0, "corp-kernel"), (7, 0, "corp-kernel"), (9, 0, "not-corp"),
    ]
    got = _classify(spark, rows, accounts, emails, teams, ["  C8 ", "C9", "c11"])
    assert got == {
        "C0": ("sponsor", "upload_email"),
        "C1": ("sponsor", "directory_email"),
        "C2": ("sponsor", "team"),
        "C3": (None, None),
        "C4": ("community", "team"),
        "C5": ("sponsor", "team"),
        "C6": (None, None),
        "C7": ("sponsor", "team"),
        "C8": ("sponsor", "manual"),
        "C9": ("community", "team"),
        "C10": (None, None),
        "C11": (None, None),
    }


def test_rule_operators_agree_with_the_combined_classification(spark, data_dir):
    from archivepulse.sources.tables import load_inputs

    inputs = load_inputs(spark, f"{data_dir}/odd")
    ids = ppl.identity_counts(inputs.uploads)
    people = ppl.classify_identities(ids, inputs.directory, inputs.manual_names)
    r1 = {r.name for r in ppl.upload_email_rule(ids).collect()}
    r2 = {r.name for r in ppl.directory_email_rule(ids, inputs.directory).collect()}
    r3 = {r.name: r.verdict for r in ppl.team_rule(ids, inputs.directory).collect()}
    r4 = {r.name for r in ppl.manual_rule(ppl.merge_identities(ids), inputs.manual_names).collect()}
    for p in people.collect():
        if p.name in r1:
            expect = ("sponsor", "upload_email")
        elif p.name in r2:
            expect = ("sponsor", "directory_email")
        elif p.name in r3:
            expect = (r3[p.name], "team")
        elif p.name in r4:
            expect = ("sponsor", "manual")
        else:
            expect = (None, None)
        assert (p.affiliation, p.reason) == expect, p.name


def test_one_address_two_spellings_are_two_people(spark):
    got = _classify(spark, [(D, "r1", "main", "Ann", "ann@x.org"), (D, "r1", "main", "ann", "ann@x.org")])
    assert set(got) == {"Ann", "ann"}


def test_leaderboard_lines(spark):
    df = spark.createDataFrame(
        [("Ann", 42, "sponsor"), ("Bo", 12345, "community"), ("Cy", 7, None)], "name string, uploads bigint, affiliation string"
    )
    lines = [r[0] for r in df.select(ppl.leaderboard_line()).collect()]
    assert lines == ["   42   C  Ann", "12345  !C  Bo", "    7      Cy"]


def test_unknown_component_fails(spark):
    df = uploads(spark, [(D, "r1", "partner", "A", "a@x.org")])
    with pytest.raises(Exception, match="unknown archive component"):
        weekly.weekly_by_component(df).collect()


def test_bot_rows_with_bad_components_are_not_checked(spark):
    df = uploads(spark, [(D, "r1", None, "A", "bot1@example.org"), (D, "r1", "main", "A", "a@x.org")])
    assert weekly.weekly_by_component(df).count() == 1


def test_gap_filling_keeps_missing_weeks_missing(spark):
    df = uploads(spark, [("2021-01-04 10:00:00", "r1", "main", "A", "a@x.org"), ("2021-01-18 10:00:00", "r1", "universe", "A", "a@x.org")])
    dense = weekly.dense_weekly_by_component(weekly.weekly_by_component(df)).collect()
    assert len(dense) == 10
    assert sum(r.uploads for r in dense) == 2
    assert {r.bucket_ms for r in dense} == {1609718400000, 1610928000000}


def test_nested_series_sorts_null_week_last_and_lists_empty_components(spark):
    df = uploads(spark, [(None, "r1", "main", "A", "a@x.org"), ("2021-01-04 10:00:00", "r1", "main", "A", "a@x.org")])
    nested = {r.component: r.series for r in weekly.nest_series(weekly.weekly_by_component(df), "component", ("main", "N/A")).collect()}
    assert [(e.bucket_ms, e.uploads) for e in nested["main"]] == [(1609718400000, 1), (None, 1)]
    assert nested["N/A"] == []


def test_threshold_and_top_k_cut_ties_by_name(spark):
    rows = [(D, "r1", "main", f"P{i:02d}", f"p{i}@x.org") for i in range(51) for _ in range(10)]
    rows += [(D, "r2", "main", "Few", "few@x.org")] * 6 + [(D, "r2-security", "main", "Few", "few@x.org")] * 4
    rows += [(D, "r3", "main", "Nine", "n@x.org")] * 9
    counts = rankings.uploader_counts(uploads(spark, rows))
    got = {(r.release, r.name): r.uploads for r in counts.collect()}
    assert got[("r2", "Few")] == 10 and ("r3", "Nine") not in got
    series = spark.createDataFrame([(0, "r1", "1", "s", None), (1, "r2", "1", "s", None)], RELEASE_SERIES_SCHEMA)
    top = rankings.uploader_share(rankings.top_uploaders(rankings.known_release_counts(counts, series), 50))
    r1 = sorted((r.rank, r.name, r.share) for r in top.collect() if r.release == "r1")
    assert len(r1) == 50 and r1[-1][1] == "P49" and all(abs(s - 0.02) < 1e-12 for _, _, s in r1)


def test_calendar_follows_list_order(spark):
    series = spark.createDataFrame(
        [
            (0, "r2003", "1", "s", None),
            (1, "r2002", "1", "s", None),
            (2, "r2001", "1", "s", ts("2001-12-31 12:00:00.75")),
            (3, "r2000", "1", "s", ts("2000-12-31 12:00:00")),
        ],
        RELEASE_SERIES_SCHEMA,
    )
    freezes = spark.createDataFrame([("r2000", "2000-10-15"), ("r1990", "1990-10-15")], FREEZE_DATES_SCHEMA)
    cal = {r.name: r for r in releases.release_calendar(series, freezes).collect()}
    assert cal["r2000"].opened_ms is None and cal["r2003"].opened_ms is None
    assert cal["r2002"].opened_ms == 1009800000000
    assert cal["r2000"].freeze_ms == 971568000000
    markers = releases.release_markers(releases.release_calendar(series, freezes)).collect()
    assert sorted((m.release, m.kind) for m in markers) == [("r2000", "freeze"), ("r2001", "opened"), ("r2002", "opened")]


@pytest.mark.parametrize("bad", ["2021-02-30", "2021-2-03", "21-02-03", "2021/02/03", ""])
def test_malformed_freeze_date_fails(spark, bad):
    series = spark.createDataFrame([(0, "r1", "1", "s", None)], RELEASE_SERIES_SCHEMA)
    freezes = spark.createDataFrame([("elsewhere", bad)], FREEZE_DATES_SCHEMA)
    with pytest.raises((PySparkException, Exception), match="malformed freeze date"):
        releases.release_list(series, freezes).collect()


def test_first_time_and_returning_uploaders(spark):
    rows = [
        (D, "r1", "main", "A", "a@x.org"),
        (D, "r2", "main", "A", "a@x.org"),
        (D, "r2-proposed", "main", "B", "b@x.org"),
        (D, "r0", "main", "C", "c@x.org"),
    ]
    series = spark.createDataFrame([(0, "r2", "1", "s", None), (1, "r1", "1", "s", None), (2, "r9", "1", "s", None)], RELEASE_SERIES_SCHEMA)
    first = {r.release: (r.uploaders, r.first_timers) for r in rankings.first_time_uploaders(uploads(spark, rows), series).collect()}
    assert first == {"r2": (2, 1), "r1": (1, 1), "r9": (0, 0)}
    back = {r.release: (r.previous, r.returning) for r in rankings.returning_uploaders(uploads(spark, rows), series).collect()}
    assert back == {"r2": ("r1", 1), "r1": ("r9", 0), "r9": (None, None)}


def test_affiliation_groups_keep_both_labels(spark):
    people = spark.createDataFrame([("b", "community"), ("a", None)], "name string, affiliation string")
    got = {r.affiliation: r.names for r in ppl.affiliation_groups(people).collect()}
    assert got == {"sponsor": [], "community": ["a", "b"]}


def test_repeated_dimension_name_fails(spark):
    people = spark.createDataFrame([("a", "sponsor"), ("a", None)], "name string, affiliation string")
    with pytest.raises(Exception, match="holds a name twice"):
        ppl.affiliation_table(people).collect()


def test_lapsed_uploaders_measures_whole_days(spark):
    rows = [("2020-01-01 00:00:00", "r1", "main", "Old", "o@x.org")] * 50 + [("2021-01-02 00:00:01", "r1", "main", "New", "n@x.org")]
    got = [(r.name, r.days_since) for r in rankings.lapsed_uploaders(uploads(spark, rows)).collect()]
    assert got == [("Old", 367)]


def test_all_sums_agree(spark, data_dir):
    inputs = load_inputs(spark, f"{data_dir}/odd")
    people = ppl.classify_people(inputs.uploads, inputs.directory, inputs.manual_names)
    total = kept_uploads(inputs.uploads).count()
    a1 = weekly.weekly_by_component(inputs.uploads).agg(F.sum("uploads")).first()[0]
    a2 = aff.weekly_by_affiliation(inputs.uploads, people).agg(F.sum("uploads")).first()[0]
    rows = aff.uploads_with_affiliation(inputs.uploads, people).count()
    assert total == a1 == a2 == rows


def test_repeated_sponsor_name_doubles_no_upload(spark):
    people = spark.createDataFrame([("Ann", "sponsor"), ("Ann", "sponsor"), ("Bob", None)], "name string, affiliation string")
    rows = [("2021-01-04 10:00:00", "r1", "main", n, "a@x.org") for n in ("Ann", "Bob", None, "")]
    got = {(r.affiliation, r.uploads) for r in aff.weekly_by_affiliation(uploads(spark, rows), people).collect()}
    assert got == {("sponsor", 1), ("community", 3)}


def test_null_component_fails_every_component_result(spark):
    log = uploads(spark, [("2021-01-04 10:00:00", "r1", c, "A", "a@x.org") for c in ("main", None)])
    with pytest.raises(Exception, match="unknown archive component"):
        weekly.component_totals(log).collect()
    with pytest.raises(Exception, match="unknown archive component"):
        weekly.nest_series(weekly.weekly_by_component(log), "component", DEFAULT_POLICY.components).collect()


def test_nameless_latest_upload_lapses_nobody(spark):
    rows = [("2020-01-01 00:00:00", "r1", "main", "Old", "o@x.org")] * 50 + [("2022-01-01 00:00:00", "r1", "main", None, "n@x.org")]
    assert rankings.lapsed_uploaders(uploads(spark, rows)).count() == 0


def test_approximate_results_stay_within_their_bounds(spark, data_dir):
    log = load_inputs(spark, f"{data_dir}/sf0.001").uploads
    exact = {r.bucket_ms: r.uploaders for r in weekly.unique_uploaders_weekly(log).collect()}
    near = {r[0]: r[1] for r in weekly.approx_unique_uploaders_weekly(log).collect()}
    assert set(near) == set(exact) and all(abs(near[k] - n) <= max(1, 0.1 * n) for k, n in exact.items())
    counts = {}
    for r in kept_uploads(log).where("changed_by_name <> ''").select("changed_by_name").collect():
        counts[r[0]] = counts.get(r[0], 0) + 1
    heavy = {r.name: r.uploads_estimate for r in rankings.heavy_uploaders(log).collect()}
    assert heavy == {n: c for n, c in counts.items() if c >= 0.01 * sum(counts.values())}
