"""Tests that oversampling shuffles feature values once and returns the same rows regardless of partitioning."""

from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from forkcast.operators.oversampling import smote, smote_to_targets
from forkcast.scratch import scratch_path, scratch_scope
from tests.support import rows
from tests.test_neighbours import COLS, points_to_df, make_labelled_points
from tests.test_shuffles import shuffle_inputs


def test_smote_materializes_only_synthetic_rows_with_no_downstream_shuffle(
    spark, as_if_large, capsys
):
    points = np.random.default_rng(0).random((4000, 5)) * [10**6, 1, 1, 1, 1]
    with scratch_scope(spark):
        result_df = smote_to_targets(
            points_to_df(spark, points, label=np.zeros(4000, np.int32)), COLS, {0: 5000}
        )
        scratch_dir = Path(scratch_path(spark, "next").removeprefix("file:")).parent
        assert (
            1000
            <= sum(
                pq.read_metadata(file).num_rows
                for file in scratch_dir.rglob("*.parquet")
            )
            < 1200
        )
        assert shuffle_inputs(result_df, capsys) == []
        assert result_df.count() == 5000


def test_multiple_cells_and_batches_match_single_cell_result(spark, monkeypatch):
    # Use distinct points on a coarse grid so that many neighbours tie on distance.
    points = np.unique(
        np.random.default_rng(1).integers(-2, 3, (300, 5)), axis=0
    ).astype(float)
    df = points_to_df(spark, points, label=np.zeros(len(points), np.int32))
    single_cell_rows = rows(smote_to_targets(df, COLS, {0: 1200}, whole=["a"]))
    monkeypatch.setattr("forkcast.operators.neighbours.CELL_ROWS", 50)
    monkeypatch.setattr("forkcast.operators.interpolation.CELL_ROWS", 50)
    assert rows(smote_to_targets(df, COLS, {0: 1200}, whole=["a"])) == single_cell_rows


@pytest.mark.parametrize("row_id", ["row_id DIV 2", "nullif(row_id, 0)"])
def test_smote_handles_duplicate_and_null_row_ids(spark, row_id):
    df = make_labelled_points(spark, 12, 200)[1].withColumn("row_id", F.expr(row_id))
    synthetic = smote(
        df.withColumn("a", F.coalesce("row_id", F.lit(0)).cast("double")), COLS
    ).where("gap IS NOT NULL")
    synthetic = synthetic.fillna(0).toPandas()
    assert len(synthetic) == 188
    np.testing.assert_array_equal(
        synthetic.a,
        synthetic.base_row_id
        + synthetic.gap * (synthetic.neighbour_row_id - synthetic.base_row_id),
    )
