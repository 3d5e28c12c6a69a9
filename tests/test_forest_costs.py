"""Cost of forest training and prediction: passes over the training data and data collected to the driver."""

import pickle

import pytest
from pyspark.sql.functions import udf

from tallygrove.jobs.classification import classify_deliveries
from tallygrove.models import growing
from tallygrove.models.classifier import Classifier
from tallygrove.models.features import TrainingSet
from tallygrove.models.forest import ForestPlan, Forests, ForestSettings
from tallygrove.sources.tables import table_path
from tests.test_forests import TEXT_ONLY_ROLES, make_stub_training_set
from tests.test_storage import write_input_files

FOREST_SETTINGS = ForestSettings(trees=3)
FOREST_PLAN = ForestPlan((0, 1, 2), 2)


def noise(spark, num_rows: int):
    return make_stub_training_set(
        spark, num_rows, "hash(id) > 0", [f"id % {prime}" for prime in (17, 19, 23)]
    )


@pytest.fixture(scope="module")
def documents(spark):
    rows = [
        (doc_id, *sample)
        for doc_id, sample in enumerate([("home", "escrow"), ("study", "college")] * 30)
    ]
    return spark.createDataFrame(rows, "id long, label string, text string")


@pytest.fixture(scope="module")
def in_folds(documents) -> TrainingSet:
    return TrainingSet(documents, [], TEXT_ONLY_ROLES, folds=2)


@pytest.fixture
def fetched(spark, monkeypatch) -> list:
    """Record the column names and pickled size in bytes of every result collected to the driver."""
    results, df_class = [], type(spark.range(0))
    for method_name in ("collect", "toArrow", "toPandas"):

        def collect_spy(df, original_method=getattr(df_class, method_name)):
            result = original_method(df)
            results.append((df.columns, len(pickle.dumps(result))))
            return result

        monkeypatch.setattr(df_class, method_name, collect_spy)
    return results


def assert_trees_packed(fetched: list) -> None:
    column_names = {name for columns, _ in fetched for name in columns}
    assert "packed" in column_names and "left_child" not in column_names


def test_all_waves_share_one_input_scan_and_one_root_split_pass(spark, monkeypatch):
    training = noise(spark, 300)
    rows_read = spark.sparkContext.accumulator(0)
    passes = []
    counting_udf = udf(lambda key: rows_read.add(1) or key, "long")
    training.examples = training.examples.withColumn("key", counting_udf("key"))
    split_level = growing._Growth.split_level
    monkeypatch.setattr(
        growing._Growth,
        "split_level",
        lambda *args: passes.append(1) or split_level(*args),
    )
    forest = Forests.fit(training, [FOREST_PLAN], FOREST_SETTINGS, wave_nodes=1)
    assert (len(forest.waves), rows_read.value, len(passes)) == (3, 300, 1)


def test_prediction_collects_under_three_bytes_per_node(spark, fetched):
    training = noise(spark, 20_000)
    forest = Forests.fit(training, [FOREST_PLAN], FOREST_SETTINGS)
    fetched.clear()
    assert forest.predictions(training.examples).count() == 20_000
    assert 0 < sum(size for _, size in fetched) < 3 * forest.nodes().count()


def test_saved_forest_predicts_without_collecting_node_rows(
    spark, documents, in_folds, fetched, tmp_path
):
    Classifier.fit(in_folds, FOREST_SETTINGS).save(str(tmp_path))
    predictions = Classifier.load(spark, str(tmp_path)).predict(documents, "id")
    assert predictions.join(documents, "id").where("predicted = label").count() == 60
    assert_trees_packed(fetched)


def test_classify_deliveries_does_not_collect_node_rows(
    spark, awkward_dir, fetched, tmp_path
):
    # The complaints are synthetic test data.
    text = (
        "Product,Consumer complaint narrative\n"
        + "Mortgage,escrow\nStudent loan,college\n" * 20
    )
    input_dir = write_input_files(tmp_path / "in", [text])
    stop_words_path = table_path(awkward_dir, "stop_words")
    result = classify_deliveries(
        spark,
        input_dir,
        input_dir,
        stop_words_path,
        str(tmp_path / "out"),
        FOREST_SETTINGS,
    )
    assert result.where("predicted = product").count() == 80
    assert_trees_packed(fetched)


def test_final_votes_exclude_features_column(spark, monkeypatch):
    training = noise(spark, 300)
    outputs = []
    vote = Forests._vote
    forest = Forests.fit(training, [FOREST_PLAN], FOREST_SETTINGS)
    monkeypatch.setattr(
        Forests,
        "_vote",
        lambda *args, **kwargs: outputs.append(vote(*args, **kwargs)) or outputs[-1],
    )
    assert forest.predictions(training.examples).count() == 300
    assert ["features" in votes_df.columns for votes_df in outputs] == [False]
