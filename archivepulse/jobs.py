"""Ready-to-run jobs: each takes a session and the folder holding the input tables.

Every function reads the Parquet tables below ``root`` (``uploads.parquet``,
``release_series.parquet`` ...), runs one question of the activity report and
returns the result as a DataFrame.  Jobs that store tables write them below a
fresh folder inside the session's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from archivepulse.operators import affiliation as aff
from archivepulse.operators import filters, people, rankings, releases, weekly
from archivepulse.operators import clusters, model, packages, quality, retention, spellings, upgrades
from archivepulse.operators import namesakes as same_names
from archivepulse.operators.cache_diff import people_diff
from archivepulse.operators.ordering import global_rank
from archivepulse.plans import ordered_tables
from archivepulse.plans import report as report_plan
from archivepulse.policy import DEFAULT_POLICY, Policy
from archivepulse.session import fresh_location, prepare
from archivepulse.functions.columns import week_start_ms
from archivepulse.sources import ingest, store
from archivepulse.streaming import refresh
from archivepulse.sources.tables import UPLOAD_CHANGES_SCHEMA, Directory, load_inputs, read_table, table_path

POLICY = DEFAULT_POLICY


def _uploads(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, root, "uploads")


def _directory(spark: SparkSession, root: str) -> Directory:
    return Directory(
        read_table(spark, root, "accounts"),
        read_table(spark, root, "account_emails"),
        read_table(spark, root, "memberships"),
    )


def _people(spark: SparkSession, root: str, policy: Policy = POLICY) -> DataFrame:
    prepare(spark)
    return people.classify_people(
        read_table(spark, root, "uploads"), _directory(spark, root), read_table(spark, root, "manual_names"), policy
    )


def _stored_people(spark: SparkSession, root: str) -> DataFrame:
    """The people, classified once and stored; small beside the log, whatever its size."""
    return store.load_or_classify(spark, fresh_location(spark, "people"), lambda: _people(spark, root))


# --- filters -------------------------------------------------------------------------


def kept_uploads(spark: SparkSession, root: str) -> DataFrame:
    """Uploads without automation or missing addresses, all columns unchanged."""
    return filters.kept_uploads(_uploads(spark, root), POLICY)


def named_uploads(spark: SparkSession, root: str) -> DataFrame:
    """Kept uploads that carry an uploader name."""
    return filters.named_uploads(_uploads(spark, root), POLICY)


# --- weekly series -----------------------------------------------------------------


def weekly_by_component(spark: SparkSession, root: str) -> DataFrame:
    """Kept uploads per Monday-UTC week and component; fails on unknown components."""
    return weekly.weekly_by_component(_uploads(spark, root), POLICY)


def component_check(spark: SparkSession, root: str) -> DataFrame:
    """The five component totals, zeros included; fails on any other component."""
    return weekly.component_totals(_uploads(spark, root), POLICY)


def week_spine(spark: SparkSession, root: str) -> DataFrame:
    """Weeks holding at least one kept upload."""
    return weekly.week_spine(_uploads(spark, root), POLICY)


def dense_weekly_by_component(spark: SparkSession, root: str) -> DataFrame:
    """The component series gap-filled with zeros over the weeks that occur."""
    return weekly.dense_weekly_by_component(weekly.weekly_by_component(_uploads(spark, root), POLICY), POLICY)


def nested_component_series(spark: SparkSession, root: str) -> DataFrame:
    """One ordered (week, uploads) list per declared component."""
    return weekly.nest_series(weekly.weekly_by_component(_uploads(spark, root), POLICY), "component", POLICY.components)


def unique_uploaders_weekly(spark: SparkSession, root: str) -> DataFrame:
    """Distinct uploader names and named uploads per week."""
    return weekly.unique_uploaders_weekly(_uploads(spark, root), POLICY)


def approx_unique_uploaders_weekly(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct uploader names per week (HyperLogLog++)."""
    return weekly.approx_unique_uploaders_weekly(_uploads(spark, root), POLICY)


def approx_weekly_upload_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate quartiles and 90th percentile of each component's weekly counts."""
    return weekly.approx_weekly_upload_quantiles(weekly.weekly_by_component(_uploads(spark, root), POLICY))


# --- people --------------------------------------------------------------------------


def identity_counts(spark: SparkSession, root: str) -> DataFrame:
    """Kept named uploads per exact (name, email)."""
    return people.identity_counts(_uploads(spark, root), POLICY)


def merged_people(spark: SparkSession, root: str) -> DataFrame:
    """One row per exact name with its sorted addresses and upload total."""
    return people.merge_identities(people.identity_counts(_uploads(spark, root), POLICY))


def address_validation(spark: SparkSession, root: str) -> DataFrame:
    """Each identity's address flagged fit or unfit for directory lookup."""
    return people.address_validation(people.identity_counts(_uploads(spark, root), POLICY))


def account_resolution(spark: SparkSession, root: str) -> DataFrame:
    """Valid identity addresses looked up in the directory, misses kept."""
    ids = people.identity_counts(_uploads(spark, root), POLICY)
    return people.resolve_accounts(ids, read_table(spark, root, "accounts"))


def last_account(spark: SparkSession, root: str) -> DataFrame:
    """Per person, the lookup result of the greatest valid address."""
    ids = people.identity_counts(_uploads(spark, root), POLICY)
    return people.last_account(people.resolve_accounts(ids, read_table(spark, root, "accounts")))


def upload_email_rule(spark: SparkSession, root: str) -> DataFrame:
    """People with an upload address at the sponsor's domain (rule 1)."""
    return people.upload_email_rule(people.identity_counts(_uploads(spark, root), POLICY), POLICY)


def directory_email_rule(spark: SparkSession, root: str) -> DataFrame:
    """People whose looked-up account has a confirmed sponsor address (rule 2)."""
    ids = people.identity_counts(_uploads(spark, root), POLICY)
    return people.directory_email_rule(ids, _directory(spark, root), POLICY)


def team_rule(spark: SparkSession, root: str) -> DataFrame:
    """First deciding team of each person's last looked-up account (rule 3)."""
    ids = people.identity_counts(_uploads(spark, root), POLICY)
    return people.team_rule(ids, _directory(spark, root), POLICY)


def manual_name_list(spark: SparkSession, root: str) -> DataFrame:
    """The hand-kept staff list cleaned into distinct names."""
    prepare(spark)
    return people.manual_name_list(read_table(spark, root, "manual_names"))


def manual_rule(spark: SparkSession, root: str) -> DataFrame:
    """Uploaders named on the hand-kept staff list (rule 4)."""
    merged = people.merge_identities(people.identity_counts(_uploads(spark, root), POLICY))
    return people.manual_rule(merged, read_table(spark, root, "manual_names"))


def people_classification(spark: SparkSession, root: str) -> DataFrame:
    """Classifies every person, stores the people table and returns it as stored."""
    location = fresh_location(spark, "people")
    store.write_people(_people(spark, root), location)
    return store.read_people(spark, location)


def affiliation_summary(spark: SparkSession, root: str) -> DataFrame:
    """Numbers of sponsor, known community and unknown people."""
    return people.affiliation_summary(_people(spark, root), POLICY)


def affiliation_rule_impact(spark: SparkSession, root: str, policy: Policy = POLICY) -> DataFrame:
    """How the affiliation figures change when one of the four rules is left out."""
    identities = people.identity_counts(_uploads(spark, root), policy)
    verdicts = people.rule_verdicts(identities, _directory(spark, root), read_table(spark, root, "manual_names"), policy)
    return people.affiliation_rule_impact(verdicts, policy)


def name_spellings(spark: SparkSession, root: str) -> DataFrame:
    """Names counted as several people because they are written in different ways."""
    return spellings.name_spellings(_uploads(spark, root), POLICY)


def affiliation_groups(spark: SparkSession, root: str) -> DataFrame:
    """Sponsor and community name lists (unknown counts as community)."""
    return people.affiliation_groups(_people(spark, root), POLICY)


def people_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Every person ranked by all-time uploads, then name."""
    ranked = global_rank(_people(spark, root), [F.col("uploads").desc(), F.col("name").asc()])
    return ranked.select("rank", "name", "uploads", "affiliation")


def leaderboard_export(spark: SparkSession, root: str) -> DataFrame:
    """Writes the fixed-width leaderboard in rank order and returns its lines."""
    ranked = global_rank(_people(spark, root), [F.col("uploads").desc(), F.col("name").asc()])
    lines = ranked.select("rank", "name", people.leaderboard_line(POLICY).alias("line"))
    location = fresh_location(spark, "leaderboard")
    store.write_ordered_lines(lines, [F.col("rank")], "line", location)
    return lines


def affiliation_export(spark: SparkSession, root: str) -> DataFrame:
    """Writes the two-label dimension as tab-separated text and returns it."""
    dim = people.affiliation_table(_people(spark, root), POLICY)
    location = fresh_location(spark, "affiliations")
    store.write_tab_separated(dim, ["name", "affiliation"], location)
    return store.read_tab_separated(spark, location, ["name", "affiliation"])


def people_json_export(spark: SparkSession, root: str) -> DataFrame:
    """Writes the people as one name-keyed JSON document and reads it back."""
    location = fresh_location(spark, "people-json")
    store.write_name_keyed_json(_stored_people(spark, root), location)
    return store.read_name_keyed_json(spark, location)


def people_cache_reuse(
    spark: SparkSession, root: str, location: str | None = None, refresh: bool = False, policy: Policy = POLICY
) -> DataFrame:
    """The people table stored at ``location``, classified and stored there if missing or to be refreshed.

    Without a location a new one is begun, as on a first run.
    """
    location = location or fresh_location(spark, "people-cache")
    return store.load_or_classify(spark, location, lambda: _people(spark, root, policy), refresh)


def people_cache_diff(spark: SparkSession, root: str, stored: DataFrame) -> DataFrame:
    """People who are new, gone or relabelled since the people table ``stored`` was written."""
    return people_diff(stored, _people(spark, root))


# --- affiliation series ---------------------------------------------------------------


def uploads_with_affiliation(spark: SparkSession, root: str) -> DataFrame:
    """Every kept upload with its uploader's sponsor or community label."""
    return aff.uploads_with_affiliation(_uploads(spark, root), _stored_people(spark, root), POLICY)


def weekly_by_affiliation(spark: SparkSession, root: str) -> DataFrame:
    """Kept uploads per week split into sponsor and community."""
    return aff.weekly_by_affiliation(_uploads(spark, root), _stored_people(spark, root), POLICY)


def dense_weekly_by_affiliation(spark: SparkSession, root: str) -> DataFrame:
    """The affiliation series gap-filled over the weeks that occur."""
    series = aff.weekly_by_affiliation(_uploads(spark, root), _stored_people(spark, root), POLICY)
    return weekly.dense_weekly_by_affiliation(series, POLICY)


def nested_affiliation_series(spark: SparkSession, root: str) -> DataFrame:
    """One ordered (week, uploads) list and total per label seen."""
    series = aff.weekly_by_affiliation(_uploads(spark, root), _stored_people(spark, root), POLICY)
    return weekly.nest_series(series, "affiliation", with_total=True)


def weekly_by_component_affiliation(spark: SparkSession, root: str) -> DataFrame:
    """Kept uploads per week, component and label."""
    return aff.weekly_by_component_affiliation(_uploads(spark, root), _stored_people(spark, root), POLICY)


def release_affiliation_counts(spark: SparkSession, root: str) -> DataFrame:
    """Kept uploads per release and label."""
    return aff.release_affiliation_counts(_uploads(spark, root), _stored_people(spark, root), POLICY)


def weekly_uploaders_by_affiliation(spark: SparkSession, root: str) -> DataFrame:
    """Distinct sponsor and community uploaders active each week."""
    return aff.weekly_uploaders_by_affiliation(_uploads(spark, root), _stored_people(spark, root), POLICY)


def weekly_sponsor_share(spark: SparkSession, root: str) -> DataFrame:
    """Each week's fraction of kept uploads from sponsor people."""
    return aff.weekly_sponsor_share(_uploads(spark, root), _stored_people(spark, root), POLICY)


def sponsor_work_before_joining(spark: SparkSession, root: str) -> DataFrame:
    """The weekly affiliation series, less what sponsor people did before the sponsor employed them."""
    return aff.sponsor_work_before_joining(_uploads(spark, root), _stored_people(spark, root), POLICY)


def namesakes(spark: SparkSession, root: str) -> DataFrame:
    """Names whose uploads lead to several directory accounts."""
    return same_names.namesakes(_uploads(spark, root), read_table(spark, root, "accounts"), POLICY)


# --- releases and rankings ---------------------------------------------------------------


def _calendar(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    return releases.release_calendar(read_table(spark, root, "release_series"), read_table(spark, root, "freeze_dates"))


def release_list_ingest(spark: SparkSession, root: str) -> DataFrame:
    """The release list joined with validated freeze dates, stored as a typed table."""
    prepare(spark)
    table = releases.release_list(read_table(spark, root, "release_series"), read_table(spark, root, "freeze_dates"))
    location = fresh_location(spark, "releases")
    table.write.mode("overwrite").parquet(location)
    return spark.read.parquet(location)


def release_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Open, freeze and release times of each release."""
    return _calendar(spark, root)


def release_markers(spark: SparkSession, root: str) -> DataFrame:
    """Timeline markers for known openings and freezes."""
    return releases.release_markers(_calendar(spark, root))


def release_cycle_lengths(spark: SparkSession, root: str) -> DataFrame:
    """Days from opening and from freeze to release."""
    return releases.release_cycle_lengths(_calendar(spark, root))


def uploads_around_freeze(spark: SparkSession, root: str) -> DataFrame:
    """Each frozen release's uploads before and after its freeze."""
    return releases.uploads_around_freeze(
        _uploads(spark, root), read_table(spark, root, "release_series"), read_table(spark, root, "freeze_dates"), POLICY
    )


def release_weekly_progress(spark: SparkSession, root: str) -> DataFrame:
    """Each listed release's uploads per week since it opened."""
    return releases.release_weekly_progress(_uploads(spark, root), _calendar(spark, root), POLICY)


def uploader_counts(spark: SparkSession, root: str) -> DataFrame:
    """Uploads per release and name, pairs with at least the minimum count."""
    return rankings.uploader_counts(_uploads(spark, root), POLICY)


def known_release_counts(spark: SparkSession, root: str) -> DataFrame:
    """Uploader counts of listed releases, with list positions."""
    counts = rankings.uploader_counts(_uploads(spark, root), POLICY)
    return rankings.known_release_counts(counts, read_table(spark, root, "release_series"))


def _top(spark: SparkSession, root: str) -> DataFrame:
    counts = rankings.uploader_counts(_uploads(spark, root), POLICY)
    known = rankings.known_release_counts(counts, read_table(spark, root, "release_series"))
    return rankings.top_uploaders(known, POLICY.top_k)


def top_uploaders(spark: SparkSession, root: str) -> DataFrame:
    """Top uploaders of each listed release, ties broken by name."""
    return _top(spark, root)


def uploader_share(spark: SparkSession, root: str) -> DataFrame:
    """Top uploaders with their share of the release's top uploads."""
    return rankings.uploader_share(_top(spark, root))


def nested_uploader_lists(spark: SparkSession, root: str) -> DataFrame:
    """Per release value, the list of (name, uploads) pairs."""
    return rankings.nested_uploader_lists(rankings.uploader_counts(_uploads(spark, root), POLICY))


def top_uploader_sponsor_share(spark: SparkSession, root: str) -> DataFrame:
    """Sponsor part of each listed release's top uploaders' work."""
    return rankings.top_uploader_sponsor_share(_top(spark, root), _people(spark, root), POLICY)


def unique_uploaders_per_release(spark: SparkSession, root: str) -> DataFrame:
    """Distinct uploaders and uploads per release."""
    return rankings.unique_uploaders_per_release(_uploads(spark, root), read_table(spark, root, "release_series"), POLICY)


def approx_unique_uploaders_per_release(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct uploaders per release."""
    return rankings.approx_unique_uploaders_per_release(_uploads(spark, root), POLICY)


def first_time_uploaders(spark: SparkSession, root: str) -> DataFrame:
    """Per listed release, uploaders whose first listed release it is."""
    return rankings.first_time_uploaders(_uploads(spark, root), read_table(spark, root, "release_series"), POLICY)


def returning_uploaders(spark: SparkSession, root: str) -> DataFrame:
    """Per listed release, uploaders also seen in the release listed before it."""
    return rankings.returning_uploaders(_uploads(spark, root), read_table(spark, root, "release_series"), POLICY)


def uploader_retention(spark: SparkSession, root: str) -> DataFrame:
    """How many of each release's first-time uploaders are active in each later release."""
    return retention.uploader_retention(_uploads(spark, root), read_table(spark, root, "release_series"), POLICY)


def rebuild_adjusted_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Each release's top uploaders with and without no-change rebuilds."""
    return rankings.rebuild_adjusted_ranking(_uploads(spark, root), read_table(spark, root, "release_series"), POLICY)


def release_upgrade_check(spark: SparkSession, root: str) -> DataFrame:
    """Packages whose version would go backwards on an upgrade to the next release."""
    return upgrades.release_upgrade_check(_uploads(spark, root), read_table(spark, root, "release_series"))


def package_dependence(spark: SparkSession, root: str) -> DataFrame:
    """How many people each source package's uploads rest on."""
    return packages.package_dependence(_uploads(spark, root), POLICY)


def pocket_counts(spark: SparkSession, root: str) -> DataFrame:
    """Kept uploads per release and pocket."""
    return rankings.pocket_counts(_uploads(spark, root), POLICY)


def release_component_counts(spark: SparkSession, root: str) -> DataFrame:
    """Kept uploads per release and component."""
    return rankings.release_component_counts(_uploads(spark, root), POLICY)


def uploader_tenure(spark: SparkSession, root: str) -> DataFrame:
    """First and last upload, uploads and releases of each uploader."""
    return rankings.uploader_tenure(_uploads(spark, root), POLICY)


def lapsed_uploaders(spark: SparkSession, root: str) -> DataFrame:
    """Regular uploaders whose last upload lies over a year before the log's latest."""
    return rankings.lapsed_uploaders(_uploads(spark, root), POLICY)


def address_domain_counts(spark: SparkSession, root: str) -> DataFrame:
    """Kept named uploads and distinct uploaders per address domain."""
    return rankings.address_domain_counts(_uploads(spark, root), POLICY)


def approx_heavy_uploaders(spark: SparkSession, root: str) -> DataFrame:
    """Uploaders holding at least one percent of all kept named uploads."""
    return rankings.heavy_uploaders(_uploads(spark, root), POLICY)


# --- freshness ----------------------------------------------------------------------------


def last_upload_load(spark: SparkSession, root: str) -> DataFrame:
    """When the upload history was last loaded, and how many such runs there were."""
    prepare(spark)
    return report_plan.last_load(read_table(spark, root, "load_log"), POLICY)


def data_freshness(spark: SparkSession, root: str, people_location: str | None = None) -> DataFrame:
    """Last upload-history load and last write of the people table, as epoch ms and UTC text.

    Reads only the load log and the files at ``people_location``; the second time is
    NULL if no people table is stored there.
    """
    prepare(spark)
    found = people_location and store.people_exist(spark, people_location)
    stored = store.read_people(spark, people_location) if found else None
    return report_plan.freshness(read_table(spark, root, "load_log"), stored, POLICY)


# --- ingest and stores ------------------------------------------------------------------


def upload_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Raw upload files read with the declared schema into the typed uploads table."""
    prepare(spark)
    return ingest.ingest_uploads(spark, table_path(root, "uploads"), fresh_location(spark, "uploads"))


def load_log_ingest(spark: SparkSession, root: str) -> DataFrame:
    """The loader's run log read with its declared schema into a typed table."""
    prepare(spark)
    return ingest.ingest_load_log(spark, table_path(root, "load_log"), fresh_location(spark, "load-log"))


def directory_accounts(spark: SparkSession, root: str) -> DataFrame:
    """The people directory consolidated into one row per account, stored and returned."""
    prepare(spark)
    table = ingest.directory_accounts(_directory(spark, root))
    location = fresh_location(spark, "accounts")
    table.write.mode("overwrite").parquet(location)
    return spark.read.parquet(location)


def upload_partitioned_store(spark: SparkSession, root: str) -> DataFrame:
    """The upload log stored partitioned by release and month, read back whole."""
    location = fresh_location(spark, "uploads-by-release")
    ingest.store_partitioned_uploads(_uploads(spark, root), location)
    return ingest.read_partitioned_uploads(spark, location).select(
        "source", "version", "date", "distribution", "component", "changed_by_name", "changed_by_email", "release", "month"
    )


def upload_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the upload log failing each data check."""
    return quality.upload_quality_report(_uploads(spark, root), POLICY)


# --- report and dashboard ---------------------------------------------------------------


def _report(spark: SparkSession, root: str, location: str) -> report_plan.Report:
    prepare(spark)
    return report_plan.build_report(load_inputs(spark, root), f"{location}/people", POLICY)


def activity_report(spark: SparkSession, root: str) -> DataFrame:
    """Builds the whole report, writes it as one JSON document and returns the document's lines in order."""
    location = fresh_location(spark, "report")
    report_plan.report_lines(_report(spark, root, location), POLICY).write.parquet(f"{location}/lines")
    lines = spark.read.parquet(f"{location}/lines")
    report_plan.write_report(lines, f"{location}/data.json")
    return report_plan.in_document_order(lines)


def ordered_report_tables(spark: SparkSession, root: str) -> DataFrame:
    """Writes the weekly series and the uploader counts as tables in reading order."""
    location = fresh_location(spark, "ordered-tables")
    return ordered_tables.ordered_report_tables(_uploads(spark, root), _stored_people(spark, root), location, POLICY)


def dashboard_tables(spark: SparkSession, root: str) -> DataFrame:
    """Writes the chart-ready tables and returns one row per table with its size."""
    location = fresh_location(spark, "dashboard")
    return report_plan.dashboard_tables(_report(spark, root, location), f"{location}/tables", POLICY)


# --- incremental jobs -------------------------------------------------------------------
# The upload table below ``root`` is the stream's source: a folder that gains files.  With a
# ``location`` of its own a job resumes where its last run ended; without one it starts from nothing.


def _stream(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    return refresh.upload_stream(spark, table_path(root, "uploads"))


def weekly_component_refresh(
    spark: SparkSession, root: str, location: str | None = None, policy: Policy = POLICY
) -> DataFrame:
    """Weekly component counts kept current from the upload stream."""
    return refresh.refresh_weekly_components(
        _stream(spark, root), location or fresh_location(spark, "weekly-refresh"), policy
    ).table


def unique_uploaders_weekly_stream(
    spark: SparkSession, root: str, location: str | None = None, policy: Policy = POLICY
) -> DataFrame:
    """Distinct uploaders per week kept current from the upload stream."""
    location = location or fresh_location(spark, "unique-weekly")
    return refresh.refresh_unique_uploaders_weekly(_stream(spark, root), location, policy).table


def uploader_counts_refresh(
    spark: SparkSession, root: str, location: str | None = None, policy: Policy = POLICY
) -> DataFrame:
    """Per-release uploader counts kept current from the upload stream."""
    location = location or fresh_location(spark, "uploader-counts")
    return refresh.refresh_uploader_counts(_stream(spark, root), location, policy).table


def weekly_affiliation_refresh(
    spark: SparkSession, root: str, location: str | None = None, policy: Policy = POLICY
) -> DataFrame:
    """Weekly sponsor/community counts from the stream, labelled by the people of the whole log."""
    location = location or fresh_location(spark, "affiliation-refresh")
    return refresh.refresh_weekly_affiliation(
        _stream(spark, root), lambda: _people(spark, root, policy), location, policy
    ).table


def new_uploader_stream(
    spark: SparkSession, root: str, location: str | None = None, policy: Policy = POLICY
) -> DataFrame:
    """Each uploader's first upload and the batch that first held them."""
    location = location or fresh_location(spark, "newcomers")
    return refresh.refresh_newcomers(_stream(spark, root), location, policy).table


def people_upsert(
    spark: SparkSession, root: str, location: str | None = None, policy: Policy = POLICY
) -> DataFrame:
    """The people table kept equal to a full classification as uploads arrive."""
    location = location or fresh_location(spark, "people-upsert")
    return refresh.upsert_people(
        _stream(spark, root), _directory(spark, root), read_table(spark, root, "manual_names"), location, policy
    ).table


def weekly_counts_upsert(
    spark: SparkSession, root: str, location: str | None = None, policy: Policy = POLICY
) -> DataFrame:
    """Weekly component counts with each batch of upload files added once."""
    location = location or fresh_location(spark, "weekly-upsert")
    return refresh.upsert_weekly_counts(_stream(spark, root), location, policy).table


def upload_changes_merge(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """The uploads as the source's change feed left them, corrections and withdrawals applied."""
    prepare(spark)
    changes = refresh.upload_stream(spark, table_path(root, "upload_changes"), schema=UPLOAD_CHANGES_SCHEMA)
    return refresh.merge_upload_changes(changes, location or fresh_location(spark, "upload-changes")).table


def report_from_changes(
    spark: SparkSession, root: str, location: str | None = None, policy: Policy = POLICY
) -> DataFrame:
    """The report's weekly component series and top uploaders, kept right from the source's change feed."""
    prepare(spark)
    changes = refresh.upload_stream(spark, table_path(root, "upload_changes"), schema=UPLOAD_CHANGES_SCHEMA)
    location = location or fresh_location(spark, "report-from-changes")
    return refresh.refresh_report_tables(changes, read_table(spark, root, "release_series"), location, policy).table


def weekly_component_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Recounts the stored weekly component table over the log's whole span of weeks."""
    uploads = _uploads(spark, root)
    kept = filters.kept_uploads(uploads, POLICY).filter(F.col("date").isNotNull())
    span = kept.agg(F.min(week_start_ms("date")).alias("lo"), F.max(week_start_ms("date")).alias("hi")).first()
    location = fresh_location(spark, "weekly-backfill")
    if span is None or span["lo"] is None:
        return spark.createDataFrame([], refresh.WEEKLY_COMPONENT_SCHEMA)
    return refresh.backfill_weekly_components(uploads, location, int(span["lo"]), int(span["hi"]), POLICY)


def identity_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Uploader names linked through shared addresses, any number of hops apart."""
    return clusters.identity_clusters(_uploads(spark, root), POLICY)


def dashboard_refresh(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """Rebuilds the dashboard tables at ``location`` if the upload log or load log changed since the last run."""
    prepare(spark)
    location = location or fresh_location(spark, "dashboard-refresh")

    def build(target: str) -> DataFrame:
        return report_plan.dashboard_tables(_report(spark, root, target), f"{target}/tables", POLICY)

    sources = [table_path(root, "uploads"), table_path(root, "load_log")]
    return report_plan.refresh_dashboard(spark, sources, location, build)


def affiliation_model(spark: SparkSession, root: str) -> DataFrame:
    """Guesses the affiliation of people the rules leave unknown, learnt from the others."""
    classified = _stored_people(spark, root)
    activity = spark.read.parquet(table_path(root, "account_activity"))
    feats = model.person_features(_uploads(spark, root), _directory(spark, root), activity, POLICY).checkpoint()
    fitted = model.fit_affiliation_model(feats, classified, POLICY)
    return model.predict_unknown(fitted, feats, classified, POLICY)
