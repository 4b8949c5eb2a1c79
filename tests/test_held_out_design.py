from forkcast.operators.encoding import apply_encoders, fit_encoders
from forkcast.operators.splits import get_test_rows
from forkcast.plans import design
from forkcast.presets import COLUMN_TYPES, DEPLOYED
from tests.support import rows


def test_build_test_design_skips_encoding_train_rows(spark, monkeypatch):
    """Of the five names, one has a duplicated latest row and one has a latest row with a null ID."""
    overrides = {
        "row_id": "nullif(id, 48)",
        "dba": "id % 5",
        "inspection_date": "timestamp_seconds(id)",
    }
    column_exprs = (
        f"CAST({overrides.get(name, 'id')} AS {data_type}) AS {name}"
        for name, data_type in COLUMN_TYPES.items()
    )
    features_df = (
        spark.range(50)
        .union(spark.range(49, 50))
        .selectExpr(*column_exprs)
        .select(*DEPLOYED.columns)
    )
    encoders = fit_encoders(features_df, DEPLOYED.text_features)
    expected = rows(get_test_rows(design.build_design(features_df, encoders, DEPLOYED)))
    encoded_counts = []

    def apply_encoders_spy(df, *args):
        encoded_counts.append(df.count())
        return apply_encoders(df, *args)

    monkeypatch.setattr(design, "apply_encoders", apply_encoders_spy)
    assert rows(design.build_test_design(features_df, encoders, DEPLOYED)) == expected
    assert [row[0] for row in expected] == [45, 46, 47, 49, 49] and encoded_counts == [
        6
    ]
