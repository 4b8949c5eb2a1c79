"""Tests that the feature build materializes and shuffles only the data it needs."""

import pytest

from forkcast.operators import columns, history
from forkcast.plans import features
from forkcast.plans.cleaning import clean_records
from forkcast.presets import EXPLORATORY
from forkcast.schemas import RECORD_FIELDS
from forkcast.scratch import materialize
from tests.support import rows
from tests.test_shuffles import shuffle_inputs


@pytest.fixture(scope="module")
def stored(spark):
    """Return the DataFrames materialized by the exploratory history build on synthetic records, keyed by label."""
    field_exprs = dict.fromkeys(RECORD_FIELDS, "string(id % 7)") | {
        "inspection_date": "'2024-01-01T00:00:00.000'"
    }
    raw_df = spark.range(40).selectExpr(
        "id AS row_id", *(f"{expr} AS {field}" for field, expr in field_exprs.items())
    )
    materialized = {}
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            features,
            "materialize",
            lambda df, label: materialize(materialized.setdefault(label, df), label),
        )
        features.derive_history(
            clean_records(raw_df, EXPLORATORY.source_fields, EXPLORATORY).records,
            EXPLORATORY,
        )
    return materialized


def test_code_frequency_bounds_do_not_materialize_records(stored):
    assert list(stored) == ["history"]


def test_derivable_columns_are_not_shuffled(stored, capsys):
    shuffled_cols = " ".join(shuffle_inputs(stored["history"], capsys))
    assert "camis#" in shuffled_cols
    assert [
        name
        for name in ("action#", "inspection_year#", "violation_code_freq#")
        if name in shuffled_cols
    ] == []


@pytest.mark.parametrize("size", [0, 1, 12, 40])
def test_frequencies_from_counts_match_row_level_frequencies(spark, monkeypatch, size):
    monkeypatch.setattr(history, "COUNTS_PER_RUN", 4)
    df = spark.range(size).selectExpr("id", "nullif(id % 3, 0) AS code")
    expected_df = history.prior_value_frequency(
        df, "code", "id", "uses", "frequency"
    ).select("frequency")
    assert rows(history.prior_frequency_distribution(df, "code", "frequency")) == rows(
        expected_df
    )


def test_descriptive_columns_are_packed_before_shuffle(stored, capsys):
    shuffled_cols = " ".join(shuffle_inputs(stored["history"], capsys))
    assert [
        name
        for name in ("zipcode#", "boro#", "cuisine_description#", "dba#")
        if name in shuffled_cols
    ] == []


def test_packed_text_columns_round_trip(spark):
    # Synthetic edge-case strings.
    texts = [None, "", " ", "caf\u00e9", "\x1f", "a\x1fb"]
    df = spark.createDataFrame(
        [(a, b, "c") for a in texts for b in texts], "a string, b string, c string"
    )
    packed_df, unpack_exprs = columns.pack_text_columns(df, ["a", "c", "b"])
    assert rows(
        packed_df.repartition(2).withColumns(unpack_exprs).select(*df.columns)
    ) == rows(df)
