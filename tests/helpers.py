"""Small hand-built tables for the edge-case tests."""

from __future__ import annotations

import datetime as dt

from archivepulse.sources.tables import (
    ACCOUNT_EMAILS_SCHEMA,
    ACCOUNTS_SCHEMA,
    MANUAL_NAMES_SCHEMA,
    MEMBERSHIPS_SCHEMA,
    UPLOADS_SCHEMA,
    Directory,
)

UTC = dt.timezone.utc


def ts(text: str | None):
    if text is None:
        return None
    return dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


def uploads(spark, rows):
    """rows: (date, distribution, component, name, email); source and version are filled in."""
    full = [("pkg", "1.0-1", ts(d), dist, comp, name, email) for d, dist, comp, name, email in rows]
    return spark.createDataFrame(full, UPLOADS_SCHEMA)


def directory(spark, accounts=(), emails=(), teams=()):
    return Directory(
        spark.createDataFrame(list(accounts), ACCOUNTS_SCHEMA),
        spark.createDataFrame(list(emails), ACCOUNT_EMAILS_SCHEMA),
        spark.createDataFrame(list(teams), MEMBERSHIPS_SCHEMA),
    )


def names(spark, lines):
    return spark.createDataFrame([(x,) for x in lines], MANUAL_NAMES_SCHEMA)
