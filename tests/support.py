"""Test helpers for comparing results and running reference SQL."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from forkcast.schemas import TABLE_SCHEMAS


def rows(df: DataFrame, *order_by: str) -> list[tuple]:
    """Collect the rows as tuples, sorted by ``order_by`` (all columns by default)."""
    return [tuple(row) for row in df.orderBy(*(order_by or df.columns)).collect()]


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def run_sql(data_dir: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in TABLE_SCHEMAS:
            path = Path(data_dir) / f"{table}.parquet"
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(table)
        return connection.sql(statement).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order and floating-point rounding error."""
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    scalar_fields = [
        field for field in expected.schema if not pa.types.is_nested(field.type)
    ]
    assert [actual[field.name].type for field in scalar_fields] == [
        field.type for field in scalar_fields
    ]
    sort_keys = [
        (field.name, "ascending")
        for field in sorted(
            scalar_fields, key=lambda field: pa.types.is_floating(field.type)
        )
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for field in expected.schema:
        actual_col, expected_col = actual[field.name], expected[field.name]
        if pa.types.is_floating(field.type):
            assert actual_col.is_null().equals(expected_col.is_null()), field.name
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=1e-11,
                err_msg=field.name,
            )
        else:
            mismatches = [
                pair
                for pair in zip(actual_col.to_pylist(), expected_col.to_pylist())
                if pair[0] != pair[1]
            ]
            assert mismatches[:3] == [], field.name


def brute_force_distances(points: np.ndarray, k: int = 5) -> np.ndarray:
    """Return each point's distances to its ``k`` nearest neighbors, computed by comparing all pairs."""
    return np.array(
        [np.sort(np.linalg.norm(points - point, axis=1))[1 : k + 1] for point in points]
    )


def mean_recall(scored_df: DataFrame) -> float:
    pdf = scored_df.toPandas()
    return (pdf.label == pdf.prediction).groupby(pdf.label).mean().mean()
