"""Batch prediction of the next inspection outcome by restaurant name."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forkcast.functions.text import match_form, normalize_name, strip
from forkcast.models.scoring import Model, predict
from forkcast.operators.cleaning import most_frequent
from forkcast.operators.encoding import apply_encoders
from forkcast.operators.joins import lookup_join
from forkcast.operators.profiles import (
    last_n,
    get_latest_records,
    recency_profiles,
    record_counts,
    rolling_profiles,
)
from forkcast.operators.running import number_rows
from forkcast.operators.search import find_substring_matches
from forkcast.plans.design import model_inputs
from forkcast.plans.features import is_critical
from forkcast.presets import DEPLOYED, TARGET
from forkcast.schemas import TIME_ORDER
from forkcast.scratch import materialize
from forkcast.session import run_concurrently

# User-facing prediction messages.
CRITICAL_TEXT = "Critical Violation"
NOT_CRITICAL_TEXT = "Not Critical Violation/ No violation"
UNKNOWN_NAME_TEXT = "No records found for the given restaurant name."

# Columns from a name's latest record that are displayed with its prediction.
DISPLAY_COLUMNS = (
    "score",
    "inspection_year",
    "inspection_month",
    "percentage_critical",
    "percentage_not_critical",
    "critical_to_non_critical_ratio",
    "boro",
    "cuisine_description",
    "prev_critical",
    "critical_flag",
)

PROFILE_COLUMNS = [column for column in (*DEPLOYED.features, TARGET) if column != "dba"]
PROFILE_TEXT_COLUMNS = [
    column for column in PROFILE_COLUMNS if column not in DEPLOYED.numeric_features
]

MIN_FRAGMENT_LENGTH = 4
MAX_SUGGESTIONS = 5


def prediction_text(prediction: Column) -> Column:
    """Map a predicted class to its user-facing message. A null prediction indicates an unknown name."""
    return (
        F.when(prediction == 1, CRITICAL_TEXT)
        .when(prediction == 0, NOT_CRITICAL_TEXT)
        .otherwise(UNKNOWN_NAME_TEXT)
    )


def build_name_index(features: DataFrame) -> DataFrame:
    """Materialize ``num_records`` per ``dba`` for use in name lookups."""
    return materialize(record_counts(features, "dba"), "names")


def directory(name_index: DataFrame) -> DataFrame:
    """Assign each name a 1-based ``position`` in code point order."""
    return number_rows(name_index.select("dba"), "dba", "position", start=1)


def find_unreachable_names(records: DataFrame, features: DataFrame) -> DataFrame:
    """Return the names in the cleaned ``records`` that no request can match, each with a ``reason``."""
    served_names = features.select("dba", F.lit(True).alias("served")).distinct()
    reason = F.when(F.col("served").isNull(), "trimmed").when(
        normalize_name(F.col("dba")) != F.col("dba"), "case"
    )
    return (
        records.groupBy("dba")
        .agg(
            F.count("*").alias("num_records"),
            F.count_distinct("camis").alias("num_restaurants"),
        )
        .join(served_names, "dba", "left")
        .select("dba", reason.alias("reason"), "num_records", "num_restaurants")
        .where(F.col("reason").isNotNull())
    )


def build_name_profiles(features: DataFrame) -> DataFrame:
    """Build one recency-weighted profile per name, aggregated across all branches of a chain."""
    profiles = recency_profiles(
        features, "dba", TIME_ORDER, DEPLOYED.numeric_features, PROFILE_TEXT_COLUMNS
    )
    return profiles.select("dba", "num_records", *PROFILE_COLUMNS)


def build_point_in_time_profiles(features: DataFrame) -> DataFrame:
    """Return each record's ``label`` and the profile of its name as of just before that record."""
    labelled = features.withColumn("label", is_critical())
    profiles = rolling_profiles(
        labelled, "dba", TIME_ORDER, DEPLOYED.numeric_features, PROFILE_TEXT_COLUMNS
    )
    return profiles.select("row_id", "dba", "label", "num_records", *PROFILE_COLUMNS)


def encode_profiles(profiles: DataFrame, encoders: DataFrame) -> DataFrame:
    """Encode profiles as model input, keeping the original ``dba`` in ``name``. Unseen categories raise an error."""
    with_name = materialize(profiles, "profiles").withColumn("name", F.col("dba"))
    encoded = apply_encoders(with_name, encoders, DEPLOYED.text_features, "name")
    return encoded.select("name", "num_records", *model_inputs(DEPLOYED))


def predict_next(features: DataFrame, encoders: DataFrame, model: Model) -> DataFrame:
    """Predict the outcome of the next inspection for each name."""
    scored = predict(model, encode_profiles(build_name_profiles(features), encoders))
    text = prediction_text(F.col("prediction")).alias("prediction_text")
    return scored.select(
        F.col("name").alias("dba"), "num_records", "probability", "prediction", text
    )


def deduplicate_requests(requests: DataFrame) -> DataFrame:
    """Deduplicate requests by ``request_id`` and normalize the requested name into the join key ``dba_input``."""
    return requests.select(
        "request_id", normalize_name(F.col("dba")).alias("dba_input")
    ).dropDuplicates(["request_id"])


def match_requests(requests: DataFrame, name_lookup: DataFrame) -> DataFrame:
    """Left join requests to ``name_lookup`` by name. ``num_records`` is 0 for unknown names."""
    matched = lookup_join(
        requests,
        name_lookup.withColumnRenamed("dba", "dba_input"),
        "dba_input",
        "request_id",
    )
    return matched.na.fill({"num_records": 0})


def lookup_by_name(features: DataFrame, requests: DataFrame) -> DataFrame:
    """Filter the feature rows to the requested names."""
    names = materialize(
        requests.select(F.col("dba_input").alias("dba")).distinct(), "requested-names"
    )
    return lookup_join(features, names, "dba", "row_id", "left_semi")


def answer_requests(
    requests: DataFrame, features: DataFrame, encoders: DataFrame, model: Model
) -> DataFrame:
    """Return each request's prediction, record count and latest record. Each distinct name is scored only once."""
    requested_rows = materialize(lookup_by_name(features, requests), "requested-rows")
    latest = get_latest_records(requested_rows, "dba", TIME_ORDER).select(
        "dba", *DISPLAY_COLUMNS
    )
    results = materialize(
        predict_next(requested_rows, encoders, model).join(latest, "dba"), "answers"
    )
    text = prediction_text(F.col("prediction")).alias("prediction_text")
    return match_requests(requests, results).select(
        "request_id", "dba_input", text, "num_records", *DISPLAY_COLUMNS
    )


def match_normalized_names(requests: DataFrame, name_index: DataFrame) -> DataFrame:
    """Count each request's matches, ignoring case and padding, and select the name with the most records."""
    name_variants = name_index.groupBy(match_form(F.col("dba")).alias("form")).agg(
        F.count("*").alias("num_names"),
        F.sum("num_records").alias("num_records"),
        most_frequent(F.col("dba"), F.col("num_records")).alias("best_dba"),
    )
    request_keys = requests.select(
        "request_id", strip(F.col("dba_input")).alias("form")
    )
    matched = lookup_join(
        request_keys, materialize(name_variants, "spellings"), "form", "request_id"
    )
    return matched.drop("form").na.fill({"num_names": 0, "num_records": 0})


def suggest_names(requests: DataFrame, name_index: DataFrame) -> DataFrame:
    """For each unmatched input ``fragment``, count the names containing it and list up to ``MAX_SUGGESTIONS``."""
    request_counts = requests.groupBy(F.col("dba_input").alias("dba")).count()
    fragments = materialize(
        request_counts.join(name_index, "dba", "left_anti")
        .groupBy(strip(F.col("dba")).alias("fragment"))
        .agg(F.sum("count").alias("num_requests"))
        .where(F.length("fragment") >= MIN_FRAGMENT_LENGTH),
        "fragments",
    )
    name_positions = materialize(directory(name_index), "directory")
    matches = find_substring_matches(
        fragments, name_positions, normalize_name(F.col("dba")), "position"
    )
    match_counts = matches.groupBy("fragment").agg(F.count("*").alias("num_names"))
    match_rank = F.row_number().over(Window.partitionBy("fragment").orderBy("position"))
    top_matches = (
        matches.withColumn("place", match_rank)
        .where(F.col("place") <= MAX_SUGGESTIONS)
        .join(name_positions, "position")
        .groupBy("fragment")
        .agg(F.sort_array(F.collect_list("dba")).alias("names"))
    )
    suggestions = fragments.join(match_counts, "fragment", "left").join(
        top_matches, "fragment", "left"
    )
    return suggestions.na.fill({"num_names": 0}).withColumn(
        "names", F.coalesce("names", F.array())
    )


def build_lookup_details(
    requests: DataFrame, features: DataFrame, encoders: DataFrame
) -> DataFrame:
    """Return the exact, normalized and partial matches for each request.

    Exact matches include the name's position, recent records and model input. Only requested names are profiled.
    """
    name_index = build_name_index(features)

    def build_name_details() -> DataFrame:
        requested_rows = materialize(
            lookup_by_name(features, requests), "requested-rows"
        )
        ids_by_recency = F.sort_array(F.collect_list(F.struct("recency", "row_id")))[
            "row_id"
        ]
        recent = (
            last_n(requested_rows, "dba", TIME_ORDER)
            .groupBy(F.col("dba").alias("name"))
            .agg(ids_by_recency.alias("recent"))
        )
        details = encode_profiles(build_name_profiles(requested_rows), encoders).join(
            recent, "name"
        )
        return materialize(
            details.withColumnRenamed("name", "dba_input"), "described-names"
        )

    details, normalized_matches, partial_matches = run_concurrently(
        requests.sparkSession,
        build_name_details,
        lambda: match_normalized_names(requests, name_index).select(
            "request_id", "best_dba"
        ),
        lambda: materialize(
            suggest_names(requests, name_index).select("fragment", "num_names"),
            "partial-matches",
        ),
    )
    # Join the wide details table last so that no later join shuffles a copy of its columns for every request.
    fragment = strip(F.col("dba_input")).alias("fragment")
    with_fragment = requests.join(normalized_matches, "request_id").select(
        "*", fragment
    )
    with_matches = lookup_join(
        with_fragment,
        partial_matches,
        "fragment",
        "request_id",
        keys_from=requests.select("request_id", fragment),
    )
    return lookup_join(
        with_matches, details, "dba_input", "request_id", keys_from=requests
    ).select(
        "request_id",
        "dba_input",
        F.coalesce("num_records", F.lit(0)).alias("num_records"),
        "best_dba",
        F.when(F.col("num_records").isNull(), F.col("num_names")).alias(
            "partial_matches"
        ),
        # The encoder and the directory both index names in code point order, so the position is the code plus 1.
        (F.col("dba").cast("bigint") + 1).alias("position"),
        F.col("recent")[0].alias("latest_row_id"),
        F.col("recent").alias("recent_row_ids"),
        *DEPLOYED.features,
    )
