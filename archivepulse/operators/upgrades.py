"""Package versions in their order, and packages whose version falls from one release to the next."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from archivepulse.functions.columns import release_of

# Ranks of what can stand in a run of non-digits: '~' comes before the run's end, letters
# after it, and any other character after letters.
_TILDE, _END, _LETTER, _OTHER = "0123"
_DIGITS = 10


def _number_key(digits: Column) -> Column:
    """Sorts digit runs of any length as numbers; none is 0."""
    significant = F.regexp_replace(digits, "^0+", "")
    return F.concat(F.lpad(F.length(significant).cast("string"), _DIGITS, "0"), significant)


def _text_key(text: Column) -> Column:
    """Sorts texts by their runs of non-digits and digits in turn."""

    def run_key(run: Column) -> Column:
        marks = F.regexp_extract(run, "^[^0-9]*", 0)
        marks = F.regexp_replace(marks, "([^A-Za-z~0-9])", f"{_OTHER}$1")
        marks = F.regexp_replace(marks, "([A-Za-z])", f"{_LETTER}$1")
        marks = F.regexp_replace(marks, "~", _TILDE)
        return F.concat(marks, F.lit(_END), _number_key(F.regexp_extract(run, "[0-9]*$", 0)))

    # Zeros alone equal the empty text, which goes on as an empty run, 0 and the end of another run.
    runs = F.regexp_extract_all(F.regexp_replace(text, r"^0+\z", ""), F.lit("([^0-9]+[0-9]*|[0-9]+)"), F.lit(0))
    return F.concat(F.array_join(F.transform(runs, run_key), ""), F.lit(_END + "0" * _DIGITS + _END))


def version_key(version: Column | str) -> Column:
    """A text that sorts, by code point, as package versions do.

    Versions compare by epoch (the digits before a first colon), then by the part up to the last
    hyphen, then by the revision behind it.
    """
    v = F.col(version) if isinstance(version, str) else version
    rest = F.regexp_replace(v, "^[0-9]+:", "")
    revision = F.regexp_extract(rest, r"(?s)-([^-]*)\z", 1)
    upstream = F.regexp_replace(rest, r"-[^-]*\z", "")
    return F.concat(_number_key(F.regexp_extract(v, "^([0-9]+):", 1)), _text_key(upstream), _text_key(revision))


def release_upgrade_check(uploads: DataFrame, release_series: DataFrame) -> DataFrame:
    """Per package and listed release its newest version, and that of the next release that has the package.

    ``goes_back`` is true where the next release's version is older, so an upgrade would
    lower it.  All uploads count, automated ones too.
    """
    listed = release_series.select(F.col("name").alias("release"), "position")
    versions = uploads.select("source", release_of("distribution").alias("release"), "version").distinct()
    # Equal versions can be written in two ways; the greater text is shown.
    newest = versions.join(listed, "release").groupBy("source", "release", "position").agg(
        F.max(F.struct(version_key("version").alias("key"), "version")).alias("newest")
    )
    # A package has at most one row per release, so this window stays small.
    newer = Window.partitionBy("source").orderBy("position")
    following = newest.select(
        "source", "release", "newest", F.lag("release").over(newer).alias("next_release"), F.lag("newest").over(newer).alias("next")
    )
    return following.select(
        "source",
        "release",
        F.col("newest.version").alias("version"),
        "next_release",
        F.col("next.version").alias("next_version"),
        (F.col("newest.key") > F.col("next.key")).alias("goes_back"),
    )
