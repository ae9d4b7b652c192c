"""Row filters every count starts from, and the closed-set component check."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from archivepulse.functions import sqltext
from archivepulse.policy import DEFAULT_POLICY, Policy


def kept_condition(policy: Policy = DEFAULT_POLICY) -> Column:
    """An address is present and is not one of the automation addresses (exact match)."""
    email = F.col("changed_by_email")
    cond = email.isNotNull()
    if policy.bot_emails:
        cond = cond & ~email.isin(list(policy.bot_emails))
    return cond


def named_condition() -> Column:
    name = F.col("changed_by_name")
    return name.isNotNull() & (name != F.lit(""))


def kept_uploads(uploads: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Drops uploads by automation addresses and uploads without an address.

    Matching is exact, so an empty address or an upper-case bot address stays.
    The filter is a plain predicate, so it reaches the Parquet scan.
    """
    return uploads.filter(kept_condition(policy))


def named_uploads(uploads: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Kept uploads that also carry an uploader name (not NULL, not '')."""
    return uploads.filter(kept_condition(policy) & named_condition())


def component_known(components: Iterable[str], column: str = "component") -> Column:
    """True for one of ``components``; fails the job on a NULL component or any other."""
    c = F.col(column)
    bad = F.raise_error(F.concat(F.lit("unknown archive component: "), F.coalesce(c, F.lit("NULL"))))
    return F.when(c.isin(list(components)), F.lit(True)).otherwise(bad)


def require_components(df: DataFrame, components: Iterable[str], column: str = "component") -> DataFrame:
    """Fails the job on a NULL component or one outside ``components``.

    Written as a filter so the optimizer can never prune the check away.
    """
    return df.filter(component_known(components, column))


def min_uploads(counts: DataFrame, n: int, column: str = "uploads") -> DataFrame:
    """Keeps counted pairs with at least ``n`` uploads (a HAVING clause)."""
    return counts.filter(F.col(column) >= F.lit(n))


# Reference SQL (DuckDB, views named after the tables) for the two row filters.
KEPT_UPLOADS_SQL = f"SELECT * FROM uploads WHERE {sqltext.KEPT}"
NAMED_UPLOADS_SQL = f"SELECT * FROM uploads WHERE {sqltext.NAMED}"
