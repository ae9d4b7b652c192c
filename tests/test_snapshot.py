"""The service's nested documents become the flat tables."""

import json

import pytest

from archivepulse.sources import store
from archivepulse.sources.snapshot import load_snapshot
from archivepulse.sources.tables import read_table

# Made-up answers of the directory service.
ACCOUNTS = [
    {"account_id": 1, "lookup_emails": ["a@x.org", "b@x.org"], "confirmed_emails": [], "teams": ["t2", "t1", "t2"]},
    {"account_id": 2, "lookup_emails": [], "confirmed_emails": ["ü \"q\"@x.org"], "teams": []},
]
RELEASES = {"releases": [
    {"name": "new", "version": "9.04", "status": "Future", "datereleased": None},
    {"name": "old", "version": "8.10", "status": "Supported", "datereleased": "2008-10-30T01:02:03.000004+00:00"},
]}


@pytest.mark.parametrize("indent", [None, 3])
def test_documents_of_any_layout_give_the_flat_tables(spark, tmp_path, indent):
    people = spark.createDataFrame([(json.dumps(a, indent=indent),) for a in ACCOUNTS], "document string")
    releases = spark.createDataFrame([(json.dumps(RELEASES, indent=indent),)], "document string")
    rows = load_snapshot(spark, people, releases, str(tmp_path)).collect()
    assert len(rows) == 2 + 1 + 3 + 2
    assert sorted((r.account_id, r.position, r.team) for r in rows if r.table_name == "memberships") == [
        (1, 0, "t2"), (1, 1, "t1"), (1, 2, "t2"),
    ]
    stored = read_table(spark, str(tmp_path), "release_series").orderBy("position").collect()
    assert [(r.position, r.name) for r in stored] == [(0, "new"), (1, "old")]
    assert stored[0].datereleased is None and stored[1].datereleased.microsecond == 4
    assert read_table(spark, str(tmp_path), "account_emails").first().email == 'ü "q"@x.org'


def test_malformed_document_fails(spark, tmp_path):
    broken = spark.createDataFrame([('{"account_id": 1, "teams": [',)], "document string")
    with pytest.raises(Exception, match="(?i)malformed"):
        load_snapshot(spark, broken, broken.limit(0), str(tmp_path))


@pytest.mark.parametrize("indent", [None, 2])
def test_people_documents_of_any_layout(spark, tmp_path, indent):
    # Made-up people; names can look like JSON.
    people = {
        n: {"name": n, "email": ["b@x.org", "a@x.org"], "count": 3, "affiliation": a}
        for n, a in (("Ann }}", None), ('B "{,', "sponsor"), ("C", "community"))
    }
    (tmp_path / "people.json").write_text(json.dumps(people, indent=indent), encoding="utf-8")
    found = store.read_name_keyed_json(spark, str(tmp_path / "people.json")).collect()
    assert sorted(map(tuple, found), key=repr) == sorted(
        [(n, ["a@x.org", "b@x.org"], 3, p["affiliation"]) for n, p in people.items()], key=repr
    )
