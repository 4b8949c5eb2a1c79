from forkcast.plans import changes
from forkcast.schemas import RECORD_FIELDS
from forkcast.scratch import materialize
from tests.support import rows


def test_next_records_materializes_only_required_columns(spark, monkeypatch):
    field_exprs = dict.fromkeys(RECORD_FIELDS, "'A'")
    field_exprs |= {
        "inspection_date": "'2024-01-0' || id || 'T00:00:00.000'",
        "critical_flag": "' Critical'",
    }
    added_df = spark.range(1, 5).selectExpr(
        "id AS row_id", *(f"{expr} AS {field}" for field, expr in field_exprs.items())
    )
    features_df = spark.sql(
        "SELECT 'A' AS dba, TIMESTAMP_NTZ '2024-01-02' AS inspection_date"
    )
    materialized = {}
    monkeypatch.setattr(
        changes,
        "materialize",
        lambda df, label: materialize(materialized.setdefault(label, df), label),
    )
    assert rows(changes.next_records(features_df, added_df)) == [("A", 3, 1)]
    assert sorted(materialized["added"].columns) == [
        "critical_flag",
        "dba",
        "inspection_date",
        "row_id",
    ]
