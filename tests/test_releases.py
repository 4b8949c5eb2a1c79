"""Tests for training, publishing and serving the production model."""

import numpy as np
import pytest

from forkcast.jobs import refresh, serving, streams, updates
from forkcast.jobs.sql import expected_sql
from forkcast.models.scoring import predict
from forkcast.operators.splits import get_test_rows
from forkcast.plans.design import build_design
from forkcast.plans.serving import DISPLAY_COLUMNS, UNKNOWN_NAME_TEXT
from forkcast.presets import DEPLOYED
from forkcast.sources.published import Outputs
from forkcast.sources.releases import ReleaseStore
from tests.samples import SMALL_LEARNERS, add_file, awkward_tables
from tests.support import assert_same_rows, rows, run_sql

LEARNER = SMALL_LEARNERS["deep_boosting"]


@pytest.fixture(scope="module")
def trained(spark, awkward_dir, tmp_path_factory):
    release_dir = str(tmp_path_factory.mktemp("release"))
    return release_dir, refresh.train_deployed_model(
        spark, awkward_dir, release_dir, LEARNER
    )


@pytest.fixture(scope="module")
def out_dir(trained):
    return trained[0]


@pytest.fixture(scope="module")
def predictions(spark, awkward_dir, out_dir):
    return {
        row.dba: row
        for row in serving.predict_all_names(spark, awkward_dir, out_dir).collect()
    }


@pytest.fixture(scope="module")
def answers(spark, awkward_dir, out_dir):
    return serving.predict_requests(spark, awkward_dir, out_dir)


def test_loaded_release_reproduces_trained_model_scores(spark, trained):
    release_dir, scored_df = trained
    release = ReleaseStore(Outputs(spark, release_dir)).current()
    rescored_df = predict(
        release.model,
        get_test_rows(build_design(release.features, release.encoders, DEPLOYED)),
    )
    assert_same_rows(rescored_df.select(*scored_df.columns), scored_df)


def test_name_predictions_use_encoded_profiles(
    spark, awkward_dir, out_dir, predictions
):
    profiles_df = spark.createDataFrame(
        run_sql(awkward_dir, expected_sql("encoded_profiles"))
    )
    scored_df = predict(
        ReleaseStore(Outputs(spark, out_dir)).current().model, profiles_df
    )
    expected = dict(scored_df.select("name", "probability").collect())
    assert {
        name: row.probability for name, row in predictions.items()
    } == pytest.approx(expected)
    assert len({row.prediction_text for row in predictions.values()}) == 2


def test_request_returns_prediction_and_latest_record_for_name(
    awkward_dir, predictions, answers
):
    expected = run_sql(awkward_dir, expected_sql("lookup_requests")).drop_columns(
        "found"
    )
    assert_same_rows(answers.select(*expected.column_names), expected)
    latest = {
        row["dba"]: row
        for row in run_sql(
            awkward_dir, expected_sql("latest_record_by_name")
        ).to_pylist()
    }
    for answer in answers.collect():
        prediction = predictions.get(answer.dba_input)
        assert answer.prediction_text == (
            prediction.prediction_text if prediction else UNKNOWN_NAME_TEXT
        )
        assert all(
            answer[column] == latest.get(answer.dba_input, {}).get(column)
            for column in DISPLAY_COLUMNS
        )


def test_streamed_answers_are_deduplicated_and_match_batch(
    spark, out_dir, tmp_path, as_if_large, answers
):
    requests = awkward_tables()["name_requests"]
    for batch in (requests[:300], requests[200:]):
        add_file(tmp_path, "name_requests", batch)
        streamed_df = streams.stream_request_answers(spark, str(tmp_path), out_dir)
    assert_same_rows(streamed_df, answers.select(*streamed_df.columns))


def test_backtest_evaluates_each_name_against_next_record(
    spark, awkward_dir, out_dir, predictions
):
    backtest_df = serving.forecast_backtest(spark, awkward_dir, out_dir)
    assert_same_rows(
        backtest_df.select("dba", "row_id", "label"),
        run_sql(awkward_dir, expected_sql("next_records")),
    )
    results = backtest_df.collect()
    assert results and all(
        row.probability == predictions[row.dba].probability for row in results
    )
    reported_accuracy = Outputs(spark, out_dir).read_report("backtest")[0]["accuracy"]
    assert reported_accuracy == pytest.approx(
        sum(row.correct for row in results) / len(results)
    )


def test_calibration_bins_scored_test_rows_into_deciles(spark, awkward_dir, trained):
    release_dir, scored_df = trained
    sorted_scores = (
        scored_df.orderBy("probability", "row_id")
        .select("label", "probability")
        .toPandas()
        .to_numpy()
    )
    expected = [
        (
            decile,
            len(p),
            label.sum(),
            p.min(),
            p.mean(),
            p.max(),
            label.mean(),
            p.mean() - label.mean(),
        )
        for decile, (label, p) in enumerate(
            (chunk.T for chunk in np.array_split(sorted_scores, 10)), start=1
        )
    ]
    np.testing.assert_allclose(
        rows(refresh.model_calibration(spark, awkward_dir, release_dir)), expected
    )


@pytest.mark.parametrize(
    "name",
    [
        "name_directory",
        "latest_record_by_name",
        "recent_records_by_name",
        "name_profiles",
    ],
)
def test_lookups_depend_only_on_release(spark, awkward_dir, out_dir, tmp_path, name):
    assert_same_rows(
        getattr(serving, name)(spark, str(tmp_path), out_dir),
        run_sql(awkward_dir, expected_sql(name)),
    )


def test_retraining_serves_updates_with_new_encodings(spark, awkward_dir, tmp_path):
    release_dir = str(tmp_path)
    releases = ReleaseStore(Outputs(spark, str(tmp_path)))
    assert "AARDVARK" not in dict(
        serving.encoded_profiles(spark, awkward_dir, release_dir)
        .select("name", "dba")
        .collect()
    )
    scored_df = refresh.retrain_from_published(spark, awkward_dir, release_dir, LEARNER)

    features = run_sql(awkward_dir, expected_sql("rebuild_with_updates"))
    assert_same_rows(releases.current().features, features)
    codes = {
        name: code for code, name in enumerate(sorted(set(features["dba"].to_pylist())))
    }
    assert "AARDVARK" in codes
    assert (
        dict(
            serving.encoded_profiles(spark, awkward_dir, release_dir)
            .select("name", "dba")
            .collect()
        )
        == codes
    )
    expected = {row["row_id"]: codes[row["dba"]] for row in features.to_pylist()}
    assert dict(scored_df.select("row_id", "dba_code").collect()) == expected
    assert scored_df.where("split = 'test'").count() == len(codes)


class FlakyLearner:
    """A learner whose first `failures` calls to `fit` raise an error."""

    def __init__(self, failures):
        self.failures = failures

    def fit(self, train_df):
        self.failures -= 1
        if self.failures >= 0:
            raise RuntimeError("training failed")
        return LEARNER.fit(train_df)


def test_refresh_retries_resumes_and_publishes_atomically(
    spark, awkward_dir, tmp_path, monkeypatch
):
    releases = ReleaseStore(Outputs(spark, str(tmp_path)))
    ingest_calls = []
    original_ingest = refresh.ingest

    def ingest_spy(*args):
        ingest_calls.append(args)
        return original_ingest(*args)

    def run_refresh(learner):
        return refresh.scheduled_refresh(
            spark, awkward_dir, str(tmp_path), learner, retry_delay_seconds=0
        )

    monkeypatch.setattr(refresh, "ingest", ingest_spy)
    with pytest.raises(RuntimeError, match="training failed"):
        run_refresh(FlakyLearner(failures=2))
    assert releases.current() is None

    test, train = run_refresh(FlakyLearner(failures=1)).orderBy("split").collect()
    first_release_parts = releases.current().parts
    assert len(ingest_calls) == 1
    features = run_sql(awkward_dir, expected_sql("feed_to_feature_csv"))
    assert_same_rows(releases.current().features, features)
    assert (test.num_rows, test.num_rows + train.num_rows) == (
        len(features["dba"].unique()),
        features.num_rows,
    )
    assert train.scored_rows == 2 * max(
        train.critical_rows, train.num_rows - train.critical_rows
    )

    assert run_refresh(LEARNER).orderBy("split").collect() == [test, train]
    assert len(ingest_calls) == 2
    assert not set(first_release_parts.values()) & set(
        releases.current().parts.values()
    )


def test_export_is_not_resumed_after_source_changes(spark, tmp_path):
    releases = ReleaseStore(Outputs(spark, str(tmp_path)))
    export = releases.export_features(spark.range(1), {"responses": 1})
    assert releases.unreleased_export({"responses": 1}) == export
    assert releases.unreleased_export({"responses": 2}) is None


def test_records_with_unseen_categories_are_quarantined_unencoded(
    spark, awkward_dir, tmp_path
):
    encoded_df = updates.encode_new_records(spark, awkward_dir, str(tmp_path))
    quarantined_df = Outputs(spark, str(tmp_path)).table("quarantined_unseen").read()
    assert_same_rows(
        quarantined_df.select("row_id"),
        encoded_df.where("NOT accepted").select("row_id"),
    )
    assert not quarantined_df.where("dba = 'AARDVARK'").isEmpty()
