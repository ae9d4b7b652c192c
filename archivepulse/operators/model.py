"""Guessing the affiliation of people the four rules leave unknown.

People the rules classify are the training set (sponsor = 1, known community
= 0).  Each person is described by features computed with Spark aggregations:
how much and when they upload (weekday and office-hour shares, component
mix, releases touched) and when their directory accounts are active.  What the
rules themselves read, addresses and teams, is left out.  A logistic regression
from Spark MLlib, trained and applied on the cluster, scores the unknown
people.  The guesses are estimates and are kept apart from the rule-based
affiliation.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from archivepulse.functions.columns import address_domain, is_valid_address, release_of
from archivepulse.operators.filters import named_uploads
from archivepulse.policy import DEFAULT_POLICY, Policy
from archivepulse.sources.tables import Directory

ACCOUNT_HOURS = ("account_office", "account_evening", "account_weekend", "account_known")


def numeric_columns(policy: Policy = DEFAULT_POLICY) -> list[str]:
    """The numeric features, with one share per declared component."""
    shares = [f"share_{i}" for i in range(len(policy.components))]
    return ["log_uploads", "weekday_share", "office_share", "releases", "addresses", *ACCOUNT_HOURS, *shares]


def person_features(
    uploads: DataFrame, directory: Directory, activity: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """One row per exact name: numeric features of what they do and when.

    ``activity`` says how many actions each directory account has in and out of office hours.
    """
    rows = named_uploads(uploads, policy)
    name = F.col("changed_by_name")
    dow = F.dayofweek("date")  # 1 = Sunday ... 7 = Saturday, in the session zone (UTC)
    hour = F.hour("date")
    comps = list(policy.components)
    counted = rows.groupBy(name.alias("name")).agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(dow.between(2, 6)).alias("_weekday"),
        F.count_if(hour.between(8, 17)).alias("_office"),
        F.count_if(F.col("date").isNotNull()).alias("_dated"),
        F.countDistinct(release_of("distribution")).alias("releases"),
        *[F.count_if(F.col("component") == F.lit(c)).alias(f"_c{i}") for i, c in enumerate(comps)],
    )
    dated = F.greatest(F.col("_dated"), F.lit(1))
    numeric = counted.select(
        "name",
        F.log1p("_n").alias("log_uploads"),
        (F.col("_weekday") / dated).alias("weekday_share"),
        (F.col("_office") / dated).alias("office_share"),
        F.col("releases").cast("double").alias("releases"),
        *[(F.col(f"_c{i}") / F.col("_n")).alias(f"share_{i}") for i in range(len(comps))],
    )

    ids = rows.select(name.alias("name"), F.col("changed_by_email").alias("email")).distinct()
    addresses = ids.groupBy("name").agg(F.count(F.lit(1)).alias("_a"))
    resolved = ids.filter(is_valid_address("email")).join(directory.accounts, "email").select("name", "account_id")
    actions = [F.sum(f"{when}_actions").alias(f"_{when}") for when in ("office", "evening", "weekend")]
    hours = resolved.distinct().join(activity, "account_id").groupBy("name").agg(*actions)
    total = F.greatest(F.col("_office") + F.col("_evening") + F.col("_weekend"), F.lit(1))
    joined = numeric.join(addresses, "name", "left").join(hours, "name", "left")
    return joined.select(
        *numeric.columns,
        F.coalesce("_a", F.lit(0)).cast("double").alias("addresses"),
        *[F.coalesce(F.col(f"_{w}") / total, F.lit(0.0)).alias(f"account_{w}") for w in ("office", "evening", "weekend")],
        F.col("_office").isNotNull().cast("double").alias("account_known"),
    )


def _pipeline(policy: Policy) -> Pipeline:
    assembled = VectorAssembler(inputCols=numeric_columns(policy), outputCol="features")
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.01, elasticNetParam=1.0)
    return Pipeline(stages=[assembled, model])


def labelled_features(features: DataFrame, people: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    known = people.filter(F.col("affiliation").isNotNull()).select(
        "name", F.when(F.col("affiliation") == F.lit(policy.sponsor_label), 1.0).otherwise(0.0).alias("label")
    )
    return features.join(known, "name")


def fit_affiliation_model(features: DataFrame, people: DataFrame, policy: Policy = DEFAULT_POLICY) -> PipelineModel:
    """Trains on the people the rules classify."""
    return _pipeline(policy).fit(labelled_features(features, people, policy))


@dataclass(frozen=True)
class Evaluation:
    accuracy: float
    majority_rate: float
    test_rows: int


def evaluate_affiliation_model(
    features: DataFrame, people: DataFrame, policy: Policy = DEFAULT_POLICY, seed: int = 7
) -> Evaluation:
    """Held-out accuracy on a 25% split of the rule-classified people."""
    data = labelled_features(features, people, policy)
    train, test = data.randomSplit([0.75, 0.25], seed=seed)
    scored = _pipeline(policy).fit(train).transform(test)
    row = scored.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("acc"),
        F.avg("label").alias("pos"),
    ).first()
    pos = row["pos"] or 0.0
    return Evaluation(float(row["acc"] or 0.0), max(pos, 1 - pos), int(row["n"]))


def predict_unknown(
    model: PipelineModel, features: DataFrame, people: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """name, uploads, guessed affiliation and sponsor probability for every unknown person."""
    unknown = people.filter(F.col("affiliation").isNull()).select("name", "uploads")
    scored = model.transform(features.join(unknown, "name"))
    p = vector_to_array("probability")[1]
    return scored.select(
        "name",
        "uploads",
        F.when(p >= 0.5, F.lit(policy.sponsor_label)).otherwise(F.lit(policy.community_label)).alias("predicted_affiliation"),
        p.alias("sponsor_probability"),
    )
