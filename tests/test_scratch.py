from pathlib import Path
from urllib.parse import urlparse

from forkcast.scratch import materialize


def stored_bytes(df):
    return sum(Path(urlparse(uri).path).stat().st_size for uri in df.inputFiles())


def test_materialized_table_is_less_than_half_default_parquet_size(spark, tmp_path):
    df = spark.range(0, 100_000, 1, 1)
    baseline_path = str(tmp_path / "plain")
    df.write.parquet(baseline_path)
    assert (
        stored_bytes(materialize(df, "numbers"))
        < stored_bytes(spark.read.parquet(baseline_path)) / 2
    )
