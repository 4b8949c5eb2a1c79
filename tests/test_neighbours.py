import numpy as np
import pyarrow as pa
import pytest

from forkcast.operators.boxes import KdTree, with_tie_breaker
from forkcast.operators.neighbours import nearest_neighbours
from forkcast.operators.oversampling import minority_rows, smote, smote_to_targets
from tests.support import assert_same_rows, brute_force_distances

COLS = list("abcde")


def make_skewed_points(size):
    """Generate points where a third are duplicates and another third share one value in the dominant dimension."""
    rng = np.random.default_rng(size)
    points = np.column_stack(
        [rng.integers(0, high, size) for high in (10**9, 40, 12)]
        + [rng.random((size, 2))]
    )
    points[:, -1] *= 1e-7
    points[1::3, 0] = 5 * 10**8
    points[::3] = points[:1]
    return points


def points_to_df(spark, points, **extra_columns):
    return spark.createDataFrame(
        pa.table(
            {
                "row_id": np.arange(len(points)),
                **extra_columns,
                **dict(zip(COLS, points.T)),
            }
        )
    )


def get_neighbour_distances(spark, points, **options):
    """Return neighbour distances by row and rank, asserting there are no self-matches or duplicate neighbours."""
    neighbours = (
        nearest_neighbours(points_to_df(spark, points), COLS, **options)
        .toPandas()
        .sort_values(["row_id", "rank"])
    )
    k = min(5, len(points) - 1)
    assert neighbours["rank"].tolist() == list(range(1, k + 1)) * len(points)
    assert (neighbours.row_id != neighbours.neighbour_row_id).all()
    assert not neighbours.duplicated(["row_id", "neighbour_row_id"]).any()
    distances = np.linalg.norm(
        points[neighbours.row_id] - points[neighbours.neighbour_row_id], axis=1
    )
    np.testing.assert_allclose(neighbours.distance, distances, rtol=1e-12)
    return distances.reshape(len(points), k)


@pytest.mark.parametrize("size", [1, 2, 6, 70, 4000])
def test_neighbours_match_brute_force(spark, as_if_large, size):
    points = make_skewed_points(size)
    np.testing.assert_allclose(
        get_neighbour_distances(spark, points),
        brute_force_distances(points),
        rtol=1e-12,
    )


def test_cell_with_many_query_points_is_processed_in_batches(spark, monkeypatch):
    monkeypatch.setattr("forkcast.operators.neighbours.CELL_ROWS", 50)
    points = np.random.default_rng(0).random((600, 5))
    np.testing.assert_allclose(
        get_neighbour_distances(spark, points),
        brute_force_distances(points),
        rtol=1e-12,
    )


def test_distances_keep_precision_with_large_coordinates(spark):
    points = np.full((900, 5), 1e9)
    points[:, 0] += np.arange(900) % 7 * 1e6
    points[:, -1] = np.random.default_rng(0).random(900) * 1e-8
    np.testing.assert_allclose(
        get_neighbour_distances(spark, points),
        brute_force_distances(points),
        rtol=1e-12,
    )


def test_empty_input_returns_no_neighbours(spark):
    assert nearest_neighbours(
        points_to_df(spark, make_skewed_points(3)).limit(0), COLS
    ).isEmpty()


def test_slack_bounds_approximation_error(spark, as_if_large):
    points = np.random.default_rng(0).random((3000, 5))
    approx = get_neighbour_distances(spark, points, slack=1.0)
    exact = brute_force_distances(points)
    assert (approx <= 2 * exact).all()
    assert (approx <= exact[:, -1:] * (1 + 1e-12)).mean() >= 0.8


def test_duplicate_points_are_split_across_boxes_without_replication():
    points = with_tie_breaker(np.ones((1000, 3)), np.arange(1000))
    tree = KdTree(points, 50)
    assert np.bincount(tree.box_of(points)).max() <= 50
    assert len(tree.reach(points, np.zeros(1000))[0]) == 1000


def make_labelled_points(spark, num_minority, num_majority):
    points = (
        np.random.default_rng(3)
        .integers(-20, 20, (num_minority + num_majority, 5))
        .astype(float)
    )
    return points, points_to_df(
        spark, points, label=np.int32([0] * num_minority + [1] * num_majority)
    )


def test_smote_interpolates_between_row_and_one_of_five_nearest_neighbours(spark):
    points, df = make_labelled_points(spark, 30, 3030)
    result_df = smote(df, COLS, whole=["a"])
    assert_same_rows(result_df.where("row_id IS NOT NULL").select(*df.columns), df)
    synthetic = result_df.where("row_id IS NULL").toPandas()
    assert len(synthetic) == 3000 and set(synthetic.label) == {0}
    base = points[synthetic.base_row_id]
    neighbour = points[synthetic.neighbour_row_id]
    expected = base + synthetic.gap.to_numpy()[:, None] * (neighbour - base)
    expected[:, 0] = np.trunc(expected[:, 0])
    np.testing.assert_array_equal(synthetic[COLS], expected)
    assert synthetic.neighbour_row_id.max() < 30
    assert (
        np.linalg.norm(neighbour - base, axis=1)
        <= brute_force_distances(points[:30])[synthetic.base_row_id, -1] + 1e-9
    ).all()
    assert (
        synthetic.groupby("base_row_id").neighbour_row_id.nunique().tolist() == [5] * 30
    )
    assert synthetic.base_row_id.value_counts().between(60, 140).all()


def test_smote_is_deterministic_regardless_of_partitioning(spark):
    _, df = make_labelled_points(spark, 8, 40)
    assert_same_rows(smote(df, COLS), smote(df.repartition(5), COLS))


def test_smote_reaches_target_count_per_label(spark):
    counts_df = (
        smote_to_targets(make_labelled_points(spark, 8, 10)[1], COLS, {0: 50, 1: 100})
        .groupBy("label")
        .count()
    )
    assert dict(counts_df.collect()) == {0: 50, 1: 100}


def test_too_few_input_rows_raises_only_when_oversampling_is_needed(spark):
    with pytest.raises(ValueError, match="at least 6"):
        smote(make_labelled_points(spark, 5, 40)[1], COLS)
    with pytest.raises(ValueError, match="more than its target"):
        smote_to_targets(make_labelled_points(spark, 8, 8)[1], COLS, {0: 7})
    assert smote(make_labelled_points(spark, 2, 2)[1], COLS).count() == 4


@pytest.mark.parametrize(("zeros", "ones", "rarer"), [(2, 3, 0), (3, 2, 1), (2, 2, 0)])
def test_minority_rows_selects_least_frequent_label(spark, zeros, ones, rarer):
    assert {
        row.label
        for row in minority_rows(make_labelled_points(spark, zeros, ones)[1]).collect()
    } == {rarer}


def test_clearance_is_lower_bound_on_distance_to_points_in_other_boxes():
    points = np.random.default_rng(0).random((800, 3)) * [1000, 1, 1]
    box_ids, clearance = KdTree(points, 100).locate(points)
    squared_distances = ((points[:, None] - points) ** 2).sum(axis=2)
    assert (
        clearance
        <= np.where(box_ids[:, None] != box_ids, squared_distances, np.inf).min(axis=1)
    ).all()
    assert (clearance > brute_force_distances(points).max() ** 2).mean() > 0.7
