from itertools import product

from pyspark.sql import functions as F

from forkcast.operators.profiles import recency_profiles, recent_mode
from tests.support import rows
from tests.test_shuffles import shuffle_inputs


def test_profile_text_columns_are_packed_before_shuffle_and_modes_are_preserved(
    spark, capsys
):
    groups = enumerate(product([None, "", "B", "a"], repeat=3))
    records = [
        (key, day, values[day], values[day // 2])
        for key, values in groups
        for day in range(3)
    ]
    df = spark.createDataFrame(records, "key int, day int, area string, kind string")
    profiles_df = recency_profiles(df, "key", "day", [], ["area", "kind"])
    assert not any(
        "area#" in columns for columns in shuffle_inputs(profiles_df, capsys)
    )
    assert rows(profiles_df) == rows(
        df.groupBy("key").agg(F.count("*"), recent_mode("area"), recent_mode("kind")),
        "key",
    )
    assert rows(recency_profiles(df, "key", "day", [], ["area"])) == rows(
        profiles_df.drop("kind")
    )
