"""Tests that wide rows are not shuffled more often than necessary."""

import re

import pytest

from forkcast.operators.encoding import fit_encoders
from forkcast.operators.joins import flag_members
from forkcast.plans.changes import apply_updates
from forkcast.plans.serving import build_lookup_details
from forkcast.presets import COLUMN_TYPES, DEPLOYED
from forkcast.schemas import RECORD_FIELDS
from tests.support import rows


def shuffle_inputs(df, capsys):
    """Return the input columns of each shuffle in the physical plan, as one string per shuffle."""
    df.explain("formatted")
    return re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out)


def test_name_details_are_shuffled_once(spark, as_if_large, capsys):
    placeholders = {"string": "'ALPHA'", "timestamp_ntz": "'2024-01-01'"}
    exprs = (
        f"CAST({placeholders.get(dtype, 'id')} AS {dtype}) AS {name}"
        for name, dtype in COLUMN_TYPES.items()
    )
    features_df = spark.range(2).selectExpr(*exprs).select(*DEPLOYED.columns)
    requests_df = spark.createDataFrame(
        [(1, "ALPHA"), (2, " ALPHA"), (3, None)], "request_id bigint, dba_input string"
    )
    details_df = build_lookup_details(
        requests_df, features_df, fit_encoders(features_df, DEPLOYED.text_features)
    )
    assert (
        sum("recent#" in columns for columns in shuffle_inputs(details_df, capsys)) == 1
    )
    assert rows(
        details_df.select(
            "request_id", "num_records", "best_dba", "partial_matches", "recent_row_ids"
        )
    ) == [
        (1, 2, "ALPHA", None, [1, 0]),
        (2, 0, "ALPHA", 1, None),
        (3, 0, None, None, None),
    ]


@pytest.mark.parametrize(("budget", "shuffled"), [(3000, False), (0, True)])
def test_flag_members_avoids_shuffle_when_bitmaps_fit_broadcast_limit(
    spark, settings, capsys, budget, shuffled
):
    settings(
        {
            "spark.forkcast.broadcastBytes": budget,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        }
    )
    numbers = [None, -(2**63), *range(-1100, 2100), 2099, 2**63 - 2, 2**63 - 1]
    members = [-(2**63), *range(-1025, 3000, 3), 1, 1, 2**63 - 1]
    facts_df, members_df = (
        spark.createDataFrame([(n,) for n in keys], "n bigint")
        for keys in (numbers, [*members, None])
    )
    flagged_df = flag_members(facts_df, members_df, "n", "member")
    assert bool(shuffle_inputs(flagged_df, capsys)) == shuffled
    assert rows(flagged_df) == [(n, n in members) for n in numbers]


def test_apply_updates_does_not_shuffle_snapshot(spark, settings, capsys):
    settings(
        {
            "spark.forkcast.broadcastBytes": 1000,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        }
    )

    def make_records(ids_df, version, *extra_exprs):
        return ids_df.selectExpr(
            "id AS row_id",
            *(f"'{version}' || id AS {field}" for field in RECORD_FIELDS),
            *extra_exprs,
        )

    cdc_exprs = (
        "id AS update_id",
        "timestamp_seconds(id) AS changed_at",
        "id % 4 = 0 AS withdrawn",
    )
    updated_df = apply_updates(
        make_records(spark.range(2000), "old"),
        make_records(spark.range(0, 2100, 2), "new", *cdc_exprs),
    )
    assert all(
        "withdrawn#" in columns for columns in shuffle_inputs(updated_df, capsys)
    )
    expected = [(n, f"old{n}") for n in range(1, 2000, 2)] + [
        (n, f"new{n}") for n in range(2, 2100, 4)
    ]
    assert rows(updated_df.select("row_id", "camis")) == sorted(expected)
