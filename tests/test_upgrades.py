"""Version order and the upgrade check, against a comparison that walks along both versions."""

import random
import re
from functools import cmp_to_key
from itertools import zip_longest

from archivepulse.operators.upgrades import release_upgrade_check, version_key
from archivepulse.sources.tables import RELEASE_SERIES_SCHEMA, UPLOADS_SCHEMA


def _rank(c):
    if c == "~":
        return (0, 0)
    if c == "":
        return (1, 0)
    return (2 if c.isascii() and c.isalpha() else 3, ord(c))


def _compare_text(a, b):
    runs = [re.findall("([^0-9]*)([0-9]*)", x) for x in (a, b)]
    for (s, m), (t, n) in zip_longest(*runs, fillvalue=("", "")):
        for c, d in zip_longest(s, t, fillvalue=""):
            if _rank(c) != _rank(d):
                return -1 if _rank(c) < _rank(d) else 1
        if int(m or 0) != int(n or 0):
            return -1 if int(m or 0) < int(n or 0) else 1
    return 0


def compare(a, b):
    parts = []
    for v in (a, b):
        epoch, rest = re.fullmatch("(?s)(?:([0-9]+):)?(.*)", v).groups()
        upstream, _, revision = rest.rpartition("-") if "-" in rest else (rest, "", "")
        parts.append((int(epoch or 0), upstream, revision))
    (e, u, r), (f, v, s) = parts
    return (e > f) - (e < f) or _compare_text(u, v) or _compare_text(r, s)


def _made_versions():
    draw = random.Random(5)
    fixed = ["", "0", "00", "~", "0~", "0a", "a", "1", "1~", "1.0", "1.00", "1:0", "1-", "1-0", "1-1", "01:1", "x:1", "1\n2", "9" * 30]
    return fixed + ["".join(draw.choices("0019~a.+-:Zé", k=draw.randint(1, 7))) for _ in range(200)]


def test_keys_sort_as_versions_compare(spark):
    versions = _made_versions()
    rows = spark.createDataFrame([(v,) for v in versions], "version string").select("version", version_key("version")).collect()
    for a, x in rows:
        for b, y in rows:
            x_, y_ = x.encode(), y.encode()
            assert (x_ > y_) - (x_ < y_) == compare(a, b), (a, b)


def test_versions_that_go_back(spark):
    releases = [(k, name, "", "", None) for k, name in enumerate(["new", "mid", "old"])]
    uploads = [
        ("p", "1.0", "old"), ("p", "1.00", "old-proposed"), ("p", "2.0~rc1", "new"), ("p", "2.0", "unlisted"),
        ("q", "1:1", "old"), ("q", "9", "mid"), ("q", "9-1", "new-updates"), ("r", "3", "mid"),
    ]
    rows = [(source, version, None, release, "main", None, "bot0@example.org") for source, version, release in uploads]
    found = release_upgrade_check(spark.createDataFrame(rows, UPLOADS_SCHEMA), spark.createDataFrame(releases, RELEASE_SERIES_SCHEMA))
    assert {tuple(r) for r in found.collect()} == {
        ("p", "old", "1.00", "new", "2.0~rc1", False), ("p", "new", "2.0~rc1", None, None, None),
        ("q", "old", "1:1", "mid", "9", True), ("q", "mid", "9", "new", "9-1", False), ("q", "new", "9-1", None, None, None),
        ("r", "mid", "3", None, None, None),
    }


def test_log_against_pairwise_comparison(spark, data_dir):
    from archivepulse import jobs

    root = f"{data_dir}/odd"
    newest = {}
    listed = {r.name: r.position for r in spark.read.parquet(f"{root}/release_series.parquet").collect()}
    for r in spark.read.parquet(f"{root}/uploads.parquet").select("source", "distribution", "version").distinct().collect():
        release = (r.distribution or "").split("-")[0]
        if r.distribution is not None and release in listed:
            newest.setdefault((r.source, release), []).append(r.version)
    newest = {k: max(v, key=lambda x: (cmp_to_key(compare)(x), x)) for k, v in newest.items()}
    releases = {}
    for source, release in newest:
        releases.setdefault(source, []).append(release)
    found = jobs.release_upgrade_check(spark, root).collect()
    assert {(r.source, r.release): r.version for r in found} == newest
    for r in found:
        later = [n for n in releases[r.source] if listed[n] < listed[r.release]]
        expected = max(later, key=listed.get, default=None)
        assert r.next_release == expected
        assert r.goes_back == (None if expected is None else compare(r.version, newest[r.source, expected]) > 0)
