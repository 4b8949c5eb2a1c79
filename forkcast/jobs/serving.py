"""Jobs that look up restaurants by name and predict their next inspection.

All jobs serve from the release in ``out_dir``, so their results are consistent. Before the first release, lookup
jobs use the published feature table or build one, and prediction jobs train a release.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forkcast.jobs._inputs import (
    load_cleaned_records,
    features_of,
    get_serving_encoders,
    get_serving_features,
    load_updated_records,
)
from forkcast.jobs.refresh import get_or_train_release
from forkcast.operators.metrics import label_report
from forkcast.operators.profiles import last_n, get_latest_records
from forkcast.plans import serving
from forkcast.plans.changes import added_records, next_records
from forkcast.plans.features import build_features
from forkcast.presets import DEPLOYED
from forkcast.schemas import TIME_ORDER
from forkcast.scratch import materialize_with_cleanup, materialize
from forkcast.sources.published import Outputs
from forkcast.sources.releases import ReleaseStore
from forkcast.sources.tables import read_inspections, read_requests, read_updates

_NAMES_ONLY = DEPLOYED.only("dba")


def _load_served_names(
    spark: SparkSession, data_dir: str, out_dir: str | None
) -> DataFrame:
    return serving.build_name_index(
        get_serving_features(spark, data_dir, Outputs(spark, out_dir), _NAMES_ONLY)
    )


def _load_distinct_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(
        serving.deduplicate_requests(read_requests(spark, data_dir)), "requests"
    )


def name_directory(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """List every name in the production features with its sort position, for users to search."""
    return serving.directory(_load_served_names(spark, data_dir, out_dir))


def lookup_requests(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count the records for each requested name, using an exact match on the upper-cased input."""
    matched = serving.match_requests(
        _load_distinct_requests(spark, data_dir),
        _load_served_names(spark, data_dir, out_dir),
    )
    return matched.select(
        "request_id",
        "dba_input",
        "num_records",
        (F.col("num_records") > 0).alias("found"),
    )


def tolerant_lookup(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Match requested names ignoring case and surrounding whitespace, which also finds mixed-case names."""
    return serving.match_normalized_names(
        _load_distinct_requests(spark, data_dir),
        _load_served_names(spark, data_dir, out_dir),
    )


def partial_name_search(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """For each unmatched request, find the names that contain the input as a substring."""
    return serving.suggest_names(
        _load_distinct_requests(spark, data_dir),
        _load_served_names(spark, data_dir, out_dir),
    )


def unreachable_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the names that no request can match: all their records were 'trimmed', or their 'case' is mixed."""
    records = load_cleaned_records(spark, data_dir, _NAMES_ONLY.source_fields)
    return serving.find_unreachable_names(
        records, build_features(records, _NAMES_ONLY).rows
    )


def latest_record_by_name(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the latest record for each name, which is displayed alongside its prediction."""
    display_preset = DEPLOYED.only("dba", *TIME_ORDER, *serving.DISPLAY_COLUMNS)
    features = get_serving_features(
        spark, data_dir, Outputs(spark, out_dir), display_preset
    )
    return get_latest_records(features, "dba", TIME_ORDER).select(
        "dba", "row_id", *serving.DISPLAY_COLUMNS
    )


def recent_records_by_name(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """List each name's ten most recent records, from which its profile's text columns are derived."""
    output_cols = [
        "row_id",
        "camis",
        "inspection_date",
        "score",
        *serving.PROFILE_TEXT_COLUMNS,
    ]
    features = get_serving_features(
        spark, data_dir, Outputs(spark, out_dir), DEPLOYED.only("dba", *output_cols)
    )
    return last_n(features, "dba", TIME_ORDER).select("dba", "recency", *output_cols)


def name_profiles(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Aggregate each name's history into the single recency-weighted row that the model scores."""
    return serving.build_name_profiles(
        get_serving_features(spark, data_dir, Outputs(spark, out_dir))
    )


def rolling_name_profiles(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return each record's outcome with its name's point-in-time profile, as of just before that record."""
    return serving.build_point_in_time_profiles(
        get_serving_features(spark, data_dir, Outputs(spark, out_dir))
    )


def encoded_profiles(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Encode each name's profile as model input using the serving encoders."""
    outputs = Outputs(spark, out_dir)
    features = get_serving_features(spark, data_dir, outputs)
    encoders = get_serving_encoders(outputs, lambda: features)
    return serving.encode_profiles(
        serving.build_name_profiles(features), encoders
    ).drop("num_records")


def serve_requests(requests: DataFrame, out_dir: str) -> DataFrame:
    """Run every lookup type for the raw ``requests``, using only the current release in ``out_dir``."""
    release = ReleaseStore(Outputs(requests.sparkSession, out_dir)).current()
    if release is None:
        raise FileNotFoundError(f"No release has been published in {out_dir}")
    distinct_requests = materialize(serving.deduplicate_requests(requests), "requests")
    return serving.build_lookup_details(
        distinct_requests, release.features, release.encoders
    )


def serve_from_published(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the snapshot's features, then the updated features, and serve all requests from each ``release``."""
    outputs = Outputs(spark, out_dir)

    def publish_and_serve(raw_records: DataFrame) -> DataFrame:
        ReleaseStore(outputs).publish_for_lookups(features_of(raw_records, DEPLOYED))
        return serve_requests(read_requests(spark, data_dir), outputs.location.path)

    initial_results = materialize_with_cleanup(
        spark, "answers", lambda: publish_and_serve(read_inspections(spark, data_dir))
    )
    updated_results = materialize_with_cleanup(
        spark,
        "answers",
        lambda: publish_and_serve(load_updated_records(spark, data_dir)),
    )
    return initial_results.select(F.lit(1).alias("release"), "*").union(
        updated_results.select(F.lit(2), "*")
    )


def predict_all_names(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict the outcome of the next inspection for every name."""
    release = get_or_train_release(spark, data_dir, Outputs(spark, out_dir))
    return serving.predict_next(release.features, release.encoders, release.model)


def predict_requests(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the predicted outcome, record count and latest record for each requested name."""
    release = get_or_train_release(spark, data_dir, Outputs(spark, out_dir))
    return serving.answer_requests(
        _load_distinct_requests(spark, data_dir),
        release.features,
        release.encoders,
        release.model,
    )


def forecast_backtest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Evaluate each name's served prediction against its first record after the snapshot."""
    outputs = Outputs(spark, out_dir)
    release = get_or_train_release(spark, data_dir, outputs)
    new_records = added_records(
        read_inspections(spark, data_dir), read_updates(spark, data_dir)
    )
    actuals = next_records(release.features, new_records)
    predictions = serving.predict_next(
        release.features, release.encoders, release.model
    )
    is_correct = (F.col("prediction") == F.col("label")).alias("correct")
    backtest = actuals.join(predictions, "dba").select(
        *actuals.columns, "probability", "prediction", is_correct
    )
    backtest = outputs.publish("backtest", backtest)
    outputs.report_rows("backtest", label_report(backtest))
    return backtest
