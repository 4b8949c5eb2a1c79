import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from forkcast.jobs.cleaning import ordered_export
from forkcast.jobs.features import build_features_deployed
from forkcast.operators.cleaning import (
    fill_median,
    fill_mode,
    fill_remaining_nulls,
    impute_by_band,
    normalize_missing,
)
from forkcast.operators.trimming import filter_range
from forkcast.plans.cleaning import clean_records
from forkcast.plans.features import OUTLIER_COLUMNS, build_features
from forkcast.presets import DEPLOYED
from forkcast.sources.published import Outputs
from forkcast.sources.tables import read_inspections
from tests.samples import ten_records
from tests.support import rows


def test_fill_median_interpolates_and_replaces_null_and_nan(spark):
    df = spark.createDataFrame(
        [(1.0,), (2.0,), (3.0,), (10.0,), (None,), (float("nan"),)], "x double"
    )
    assert rows(fill_median(df)) == [(1,), (2,), (2.5,), (2.5,), (3,), (10,)]


def test_remaining_nulls_use_column_median_computed_after_band_imputation(spark):
    data = [
        (1.0, "low"),
        (20.0, None),
        (30.0, None),
        *[(None, "low")] * 3,
        (None, "unknown"),
        (None, "unseen"),
    ]
    df = spark.createDataFrame(data, "x double, band string")
    bands = {"low": (0, 10), "unseen": (50, 60)}
    imputed_df = impute_by_band(df, "x", "band", bands, origin="origin", fill_rest=True)
    assert rows(imputed_df.where("origin = 'rest'")) == [
        (1, "unknown", "rest"),
        (1, "unseen", "rest"),
    ]
    assert rows(imputed_df.drop("origin")) == rows(
        fill_median(impute_by_band(df, "x", "band", bands))
    )


def test_fill_mode_breaks_ties_by_smallest_value_and_skips_all_null_columns(spark):
    df = spark.createDataFrame(
        [("b", None), ("a", None), (None, None)], "x string, y string"
    )
    assert rows(fill_mode(df)) == [("a", None), ("a", None), ("b", None)]
    assert rows(normalize_missing(fill_mode(df))) == [
        ("a", "N/A"),
        ("a", "N/A"),
        ("b", "N/A"),
    ]


def test_fill_remaining_nulls_uses_placeholder_for_missing_strings(spark):
    df = spark.createDataFrame(
        [(1, "a"), (None, None), (3, "nan"), (5, " nan")], "x int, y string"
    )
    assert rows(fill_remaining_nulls(df)) == [
        (1, "a"),
        (3, "N/A"),
        (3, "N/A"),
        (5, " nan"),
    ]


@pytest.mark.parametrize(
    ("closed", "kept"),
    [("both", [1, 2, 3]), ("left", [1, 2]), ("right", [2, 3]), ("neither", [2])],
)
def test_filter_range_respects_open_and_closed_bounds(spark, closed, kept):
    df = spark.createDataFrame([(1,), (2,), (3,), (None,)], "x int")
    assert [x for (x,) in rows(filter_range(df, "x", 1, 3, closed))] == kept


def test_trimming_drops_all_records_when_all_scores_are_null(spark):
    records = clean_records(
        ten_records(spark).withColumn("score", F.lit("pending"))
    ).records
    assert records.where("score IS NULL").count() == 10
    assert build_features(records, DEPLOYED).rows.isEmpty()


def test_feature_build_quarantines_raw_records_and_reports_trim_bounds(
    spark, awkward_dir, tmp_path
):
    features = build_features_deployed(spark, awkward_dir, str(tmp_path))
    outputs = Outputs(spark, str(tmp_path))
    quarantined = outputs.table("quarantined_dates").read()
    assert "2023-02-29T00:00:00.000" in {
        row.inspection_date for row in quarantined.collect()
    }
    assert quarantined.exceptAll(read_inspections(spark, awkward_dir)).isEmpty()
    assert features.join(quarantined, "row_id").isEmpty()
    assert set(outputs.read_report("trim_bounds")) == set(OUTLIER_COLUMNS)
    assert outputs.table("features").read().count() == features.count()


def test_exports_are_sorted_within_and_across_files(
    spark, awkward_dir, tmp_path, settings
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": False})
    positions = ordered_export(spark, awkward_dir, str(tmp_path)).toPandas()
    for table, position_col in (
        ("records_by_time", "time_position"),
        ("records_by_restaurant", "restaurant_position"),
    ):
        files = sorted((tmp_path / table).glob("*/*.parquet"))
        exported_ids = [
            row_id
            for file in files
            for row_id in pq.read_table(file)["row_id"].to_pylist()
        ]
        assert (
            len(files) > 1
            and exported_ids == positions.sort_values(position_col).row_id.tolist()
        )
