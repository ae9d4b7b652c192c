"""Every job with a plain-SQL statement of its result agrees with it on DuckDB."""

import pytest

from archivepulse import jobs
from archivepulse.operators import affiliation, filters, namesakes, packages, people, quality, rankings, releases, retention, spellings, weekly
from archivepulse.plans import ordered_tables, report
from archivepulse.sources import ingest
from archivepulse.streaming import refresh
from tests.compare import diff, duck, rows_of_duck, rows_of_spark

CASES = {
    "kept_uploads": (jobs.kept_uploads, filters.KEPT_UPLOADS_SQL),
    "named_uploads": (jobs.named_uploads, filters.NAMED_UPLOADS_SQL),
    "weekly_by_component": (jobs.weekly_by_component, weekly.WEEKLY_BY_COMPONENT_SQL),
    "component_check": (jobs.component_check, weekly.COMPONENT_TOTALS_SQL),
    "week_spine": (jobs.week_spine, weekly.WEEK_SPINE_SQL),
    "dense_weekly_by_component": (jobs.dense_weekly_by_component, weekly.DENSE_WEEKLY_BY_COMPONENT_SQL),
    "nested_component_series": (jobs.nested_component_series, weekly.NESTED_COMPONENT_SERIES_SQL),
    "unique_uploaders_weekly": (jobs.unique_uploaders_weekly, weekly.UNIQUE_UPLOADERS_WEEKLY_SQL),
    "identity_counts": (jobs.identity_counts, people.IDENTITY_COUNTS_SQL),
    "merged_people": (jobs.merged_people, people.MERGED_PEOPLE_SQL),
    "address_validation": (jobs.address_validation, people.ADDRESS_VALIDATION_SQL),
    "account_resolution": (jobs.account_resolution, people.ACCOUNT_RESOLUTION_SQL),
    "last_account": (jobs.last_account, people.LAST_ACCOUNT_SQL),
    "upload_email_rule": (jobs.upload_email_rule, people.UPLOAD_EMAIL_RULE_SQL),
    "directory_email_rule": (jobs.directory_email_rule, people.DIRECTORY_EMAIL_RULE_SQL),
    "team_rule": (jobs.team_rule, people.TEAM_RULE_SQL),
    "manual_name_list": (jobs.manual_name_list, people.MANUAL_NAME_LIST_SQL),
    "manual_rule": (jobs.manual_rule, people.MANUAL_RULE_SQL),
    "people_classification": (jobs.people_classification, people.PEOPLE_CLASSIFICATION_SQL),
    "affiliation_summary": (jobs.affiliation_summary, people.AFFILIATION_SUMMARY_SQL),
    "affiliation_groups": (jobs.affiliation_groups, people.AFFILIATION_GROUPS_SQL),
    "people_ranking": (jobs.people_ranking, people.PEOPLE_RANKING_SQL),
    "leaderboard_export": (jobs.leaderboard_export, people.LEADERBOARD_SQL),
    "affiliation_export": (jobs.affiliation_export, people.AFFILIATION_TABLE_SQL),
    "people_json_export": (jobs.people_json_export, people.PEOPLE_JSON_SQL),
    "people_cache_reuse": (jobs.people_cache_reuse, people.PEOPLE_CLASSIFICATION_SQL),
    "uploads_with_affiliation": (jobs.uploads_with_affiliation, affiliation.UPLOADS_WITH_AFFILIATION_SQL),
    "weekly_by_affiliation": (jobs.weekly_by_affiliation, affiliation.WEEKLY_BY_AFFILIATION_SQL),
    "dense_weekly_by_affiliation": (jobs.dense_weekly_by_affiliation, affiliation.DENSE_WEEKLY_BY_AFFILIATION_SQL),
    "nested_affiliation_series": (jobs.nested_affiliation_series, affiliation.NESTED_AFFILIATION_SERIES_SQL),
    "weekly_by_component_affiliation": (
        jobs.weekly_by_component_affiliation,
        affiliation.WEEKLY_BY_COMPONENT_AFFILIATION_SQL,
    ),
    "release_affiliation_counts": (jobs.release_affiliation_counts, affiliation.RELEASE_AFFILIATION_COUNTS_SQL),
    "weekly_sponsor_share": (jobs.weekly_sponsor_share, affiliation.WEEKLY_SPONSOR_SHARE_SQL),
    "weekly_uploaders_by_affiliation": (
        jobs.weekly_uploaders_by_affiliation,
        affiliation.WEEKLY_UPLOADERS_BY_AFFILIATION_SQL,
    ),
    "release_list_ingest": (jobs.release_list_ingest, releases.RELEASE_LIST_SQL),
    "release_calendar": (jobs.release_calendar, releases.RELEASE_CALENDAR_SQL),
    "release_markers": (jobs.release_markers, releases.RELEASE_MARKERS_SQL),
    "release_cycle_lengths": (jobs.release_cycle_lengths, releases.RELEASE_CYCLE_LENGTHS_SQL),
    "uploads_around_freeze": (jobs.uploads_around_freeze, releases.UPLOADS_AROUND_FREEZE_SQL),
    "release_weekly_progress": (jobs.release_weekly_progress, releases.RELEASE_WEEKLY_PROGRESS_SQL),
    "uploader_counts": (jobs.uploader_counts, rankings.UPLOADER_COUNTS_SQL),
    "known_release_counts": (jobs.known_release_counts, rankings.KNOWN_RELEASE_COUNTS_SQL),
    "top_uploaders": (jobs.top_uploaders, rankings.TOP_UPLOADERS_SQL),
    "uploader_share": (jobs.uploader_share, rankings.UPLOADER_SHARE_SQL),
    "nested_uploader_lists": (jobs.nested_uploader_lists, rankings.NESTED_UPLOADER_LISTS_SQL),
    "top_uploader_sponsor_share": (jobs.top_uploader_sponsor_share, rankings.TOP_UPLOADER_SPONSOR_SHARE_SQL),
    "unique_uploaders_per_release": (jobs.unique_uploaders_per_release, rankings.UNIQUE_UPLOADERS_PER_RELEASE_SQL),
    "first_time_uploaders": (jobs.first_time_uploaders, rankings.FIRST_TIME_UPLOADERS_SQL),
    "returning_uploaders": (jobs.returning_uploaders, rankings.RETURNING_UPLOADERS_SQL),
    "pocket_counts": (jobs.pocket_counts, rankings.POCKET_COUNTS_SQL),
    "release_component_counts": (jobs.release_component_counts, rankings.RELEASE_COMPONENT_COUNTS_SQL),
    "uploader_tenure": (jobs.uploader_tenure, rankings.UPLOADER_TENURE_SQL),
    "lapsed_uploaders": (jobs.lapsed_uploaders, rankings.LAPSED_UPLOADERS_SQL),
    "address_domain_counts": (jobs.address_domain_counts, rankings.ADDRESS_DOMAIN_COUNTS_SQL),
    "last_upload_load": (jobs.last_upload_load, report.LAST_UPLOAD_LOAD_SQL),
    "upload_ingest": (jobs.upload_ingest, ingest.UPLOAD_INGEST_SQL),
    "load_log_ingest": (jobs.load_log_ingest, ingest.LOAD_LOG_INGEST_SQL),
    "directory_accounts": (jobs.directory_accounts, ingest.DIRECTORY_ACCOUNTS_SQL),
    "upload_partitioned_store": (jobs.upload_partitioned_store, ingest.UPLOAD_PARTITIONED_STORE_SQL),
    "upload_quality_report": (jobs.upload_quality_report, quality.UPLOAD_QUALITY_REPORT_SQL),
    "weekly_component_refresh": (jobs.weekly_component_refresh, refresh.WEEKLY_COMPONENT_REFRESH_SQL),
    "unique_uploaders_weekly_stream": (
        jobs.unique_uploaders_weekly_stream,
        refresh.UNIQUE_UPLOADERS_WEEKLY_STREAM_SQL,
    ),
    "uploader_counts_refresh": (jobs.uploader_counts_refresh, refresh.UPLOADER_COUNTS_REFRESH_SQL),
    "weekly_affiliation_refresh": (jobs.weekly_affiliation_refresh, refresh.WEEKLY_AFFILIATION_REFRESH_SQL),
    "new_uploader_stream": (jobs.new_uploader_stream, refresh.NEW_UPLOADER_ONE_BATCH_SQL),
    "people_upsert": (jobs.people_upsert, refresh.PEOPLE_UPSERT_SQL),
    "weekly_counts_upsert": (jobs.weekly_counts_upsert, refresh.WEEKLY_COUNTS_UPSERT_SQL),
    "affiliation_rule_impact": (jobs.affiliation_rule_impact, people.AFFILIATION_RULE_IMPACT_SQL),
    "name_spellings": (jobs.name_spellings, spellings.NAME_SPELLINGS_SQL),
    "uploader_retention": (jobs.uploader_retention, retention.UPLOADER_RETENTION_SQL),
    "rebuild_adjusted_ranking": (jobs.rebuild_adjusted_ranking, rankings.REBUILD_ADJUSTED_RANKING_SQL),
    "package_dependence": (jobs.package_dependence, packages.PACKAGE_DEPENDENCE_SQL),
    "ordered_report_tables": (jobs.ordered_report_tables, ordered_tables.ORDERED_REPORT_TABLES_SQL),
    "report_from_changes": (jobs.report_from_changes, refresh.REPORT_FROM_CHANGES_SQL),
    "sponsor_work_before_joining": (jobs.sponsor_work_before_joining, affiliation.SPONSOR_WORK_BEFORE_JOINING_SQL),
    "namesakes": (jobs.namesakes, namesakes.NAMESAKES_SQL),
    "upload_changes_merge": (jobs.upload_changes_merge, refresh.UPLOAD_CHANGES_MERGE_SQL),
    "weekly_component_backfill": (jobs.weekly_component_backfill, refresh.WEEKLY_COMPONENT_REFRESH_SQL),
}

ROOTS = ["odd", "sf0.001"]


@pytest.fixture(scope="module")
def connections(data_dir):
    return {r: duck(f"{data_dir}/{r}") for r in ROOTS}


@pytest.mark.parametrize("root", ROOTS)
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, data_dir, connections, root, name):
    job, sql = CASES[name]
    got = rows_of_spark(job(spark, f"{data_dir}/{root}"))
    want = rows_of_duck(connections[root], sql)
    assert diff(got, want) == ""
