"""The affiliation guesser is measured on people whose affiliation the rules give."""

import pytest

from archivepulse.operators import model, people
from archivepulse.sources.tables import load_inputs, table_path


@pytest.fixture(scope="module")
def known(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    inputs = load_inputs(spark, root)
    classified = people.classify_people(inputs.uploads, inputs.directory, inputs.manual_names).checkpoint()
    activity = spark.read.parquet(table_path(root, "account_activity"))
    return classified, model.person_features(inputs.uploads, inputs.directory, activity).checkpoint()


def test_held_out_accuracy_beats_the_commoner_label(known):
    classified, features = known
    results = [model.evaluate_affiliation_model(features, classified, seed=seed) for seed in range(5)]
    people_tested = sum(r.test_rows for r in results)
    right = sum(r.accuracy * r.test_rows for r in results) / people_tested
    common = sum(r.majority_rate * r.test_rows for r in results) / people_tested
    assert right > common


def test_predictions_cover_exactly_the_unknown_people(known):
    classified, features = known
    fitted = model.fit_affiliation_model(features, classified)
    guessed = model.predict_unknown(fitted, features, classified).collect()
    unknown = {r.name for r in classified.filter("affiliation IS NULL").collect()}
    assert {r.name for r in guessed} == unknown
    assert all(0.0 <= r.sponsor_probability <= 1.0 for r in guessed)
