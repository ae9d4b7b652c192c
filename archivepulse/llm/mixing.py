"""Mixes sources to target weights by Pareto order sampling.

Each source gets a target number of words.  What the target holds of a source in full is
allotted as whole copies; the rest is drawn by ranking the source's documents by their
random odds over their inclusion odds and taking the first until the words are there.
Inclusion odds rise with the logarithm of a document's length, so that stubs give way to
longer texts without one text crowding out the others.
Sizes are fixed in words, so the last document drawn gives only the words still missing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from archivepulse.llm.common import ready, table
from archivepulse.operators.ordering import global_rank

#: Weights dealt to the sources in code-point order, again and again.
WEIGHTS = (3.0, 1.0, 2.0)
#: Words of the mix as a share of all words.
SHARE = 1.5
#: A source is repeated at most this often.
MOST_COPIES = 2.0
#: Rank ranges per source: no task ever orders a whole source.
RANGES = 4096
SEED = 42


def words_in(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def preference(size: Column) -> Column:
    """What a document's inclusion odds are proportional to within its source."""
    return F.log2(size + F.lit(2.0))


def source_targets(sizes: DataFrame, share: float = SHARE, most: float = MOST_COPIES) -> DataFrame:
    """Adds ``target`` to (source, source_size, weight).

    Targets follow the weights and stop at ``most`` times the source's size; what they
    leave is dealt out again by weight until no target is above.  Sources without words
    get 0.
    """
    sizes = sizes.withColumn("top", F.col("source_size") * F.lit(most)).checkpoint()
    total = sizes.agg(F.sum("source_size")).first()[0] or 0
    level, wanted = 0.0, share * total
    while True:
        # Targets are level x weight below the top; the level only rises from turn to turn.
        full = F.col("top") <= F.col("weight") * F.lit(level)
        held, weight = sizes.agg(
            F.sum(F.when(full, F.col("top")).otherwise(0.0)), F.sum(F.when(~full, F.col("weight")).otherwise(0.0))
        ).first()
        if not weight:
            break
        higher = (wanted - held) / weight
        if higher <= level * (1 + 1e-12):
            break
        level = higher
    return sizes.withColumn("target", F.least("top", F.col("weight") * F.lit(level))).drop("top")


def mix_sources(
    docs: DataFrame,
    weights: tuple[float, ...] = WEIGHTS,
    share: float = SHARE,
    most: float = MOST_COPIES,
    seed: int = SEED,
) -> DataFrame:
    """doc_id, size, source, source_size, target and taken (words) of every row of ``docs``.

    A null text has size 0, a null source is a source of its own and comes last.  Rows that
    repeat a doc_id draw the same random number and are ranked next to each other, in no
    set order.  Reruns give the same mix.  Other columns are ignored.
    """
    ready(docs.sparkSession)
    rows = docs.select(F.col("doc_id").cast("long"), F.col("source").cast("string"), words_in(F.col("text")).alias("size"))
    rows = rows.checkpoint()
    # The usual preference is weighed by words, since the mix is measured in them.
    by_words = F.try_divide(F.sum(F.col("size") * preference(F.col("size"))), F.sum("size"))
    per_source = rows.groupBy("source").agg(F.sum("size").alias("source_size"), by_words.alias("usual"))
    order = global_rank(per_source, [F.col("source").asc_nulls_last()], "place")
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    weighted = order.select("source", "source_size", "usual", F.get(cycle, (F.col("place") - 1) % len(weights)).alias("weight"))
    targets = source_targets(weighted, share, most).checkpoint().withColumnRenamed("source", "of")
    joined = rows.join(targets, F.expr("source <=> of")).drop("of", "weight")

    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    copies = F.floor(ratio + F.lit(1e-12))
    rest = F.round(F.col("target")).cast("long") - copies * F.col("source_size")
    chance = F.least(F.greatest(ratio - copies, F.lit(1e-12)), F.lit(1 - 1e-12))
    # A uniform number in (0, 1) from the doc_id, then Pareto's ranking variable.
    u = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
    favour = preference(F.col("size")) / F.coalesce("usual", F.lit(1.0))
    rank = (u / (1 - u)) / (chance / (1 - chance) * favour)
    # Without the source's chance, which all its documents share, the rank maps to (0, 1) nearly evenly:
    # no range holds more than some twenty times its share of the source, whatever the lengths.
    even = u / (u + (1 - u) * favour)
    ranked = joined.select(
        "*", copies.alias("copies"), rest.alias("rest"), rank.alias("rank"), F.floor(even * RANGES).alias("range")
    )

    per_range = ranked.groupBy("source", "range").agg(F.sum("size").alias("words"))
    running = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    before = per_range.select(
        F.col("source").alias("of"), F.col("range").alias("at"), F.coalesce(F.sum("words").over(running), F.lit(0)).alias("before")
    )
    inside = Window.partitionBy("source", "range").orderBy("rank", "doc_id", "size")
    inside = inside.rowsBetween(Window.unboundedPreceding, -1)
    drawn = F.col("rest") - F.col("before") - F.coalesce(F.sum("size").over(inside), F.lit(0))
    return (
        ranked.join(before, F.expr("source <=> of and range = at"))
        .withColumn("drawn", F.greatest(F.lit(0), F.least("size", drawn)))
        .select(
            "doc_id", "size", "source", "source_size", "target",
            (F.col("copies") * F.col("size") + F.col("drawn")).cast("long").alias("taken"),
        )
    )


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """The documents table mixed to the default weights."""
    mix = mix_sources(table(spark, root, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", "taken", "source")
