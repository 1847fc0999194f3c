from decimal import Decimal

import numpy as np
import pytest

from tests import brute_force
from tests.support import assert_rows_equal, run_duckdb_query
from tillwise import execution
from tillwise.execution import create_local_df
from tillwise.operators import cluster_quality, kmeans
from tillwise.operators.grid import aggregate_to_grid
from tillwise.operators.rfm import MEASURES
from tillwise.operators.scaling import Scaling
from tillwise.operators.segments import (
    SEGMENT_NAMES,
    Segmentation,
    label_clusters,
    segment_by_group,
)
from tillwise.operators.stored_segments import refine_centres
from tillwise.plans import scores_sql, segmentation
from tillwise.plans.common import cast_decimals_to_double
from tillwise.sources.inputs import SCHEMAS
from tillwise.sources.tables import Table

CUSTOMER_SCHEMA = "country string, recency long, frequency long, monetary decimal(38,4)"


def assert_valid_segments(customers):
    """Assert that a pandas DataFrame is well clustered, with labels ranked by mean spend."""
    points = brute_force.pairwise_distances(customers[list(MEASURES)])
    labels = customers.segment_label.to_numpy()
    k = min(len(SEGMENT_NAMES), len(np.unique(points, axis=0)))
    mean_spend = [
        customers.monetary[labels == name].mean() for name in SEGMENT_NAMES[:k]
    ]

    assert set(labels) == set(SEGMENT_NAMES[:k])
    assert mean_spend == sorted(mean_spend, reverse=True)
    assert brute_force.nearest_centroid_agreement(points, labels) >= 0.99
    if len(points) >= 200:
        assert brute_force.inertia(points, labels) <= 1.05 * brute_force.best_inertia(
            points, k
        )


def compute_silhouette(spark, clusters: dict):
    rows = [(name, float(x)) for name, values in clusters.items() for x in values]
    points = create_local_df(spark, rows, "cluster string, x double")
    return cluster_quality.cluster_silhouette(points, ["x"], "cluster")


def test_scaling_uses_population_stddev_and_zeroes_constant_columns(spark):
    df = create_local_df(
        spark, [(x, 0.1) for x in (0, 1, 4, 6)], "x long, constant double"
    )
    scaling = Scaling.fit(df, ["x", "constant"])
    assert scaling.scales == pytest.approx([2.384848, 1])
    assert {row.constant for row in scaling.apply(df).collect()} == {0}


def test_grid_bounds_cell_count_and_preserves_weight_and_variance(spark):
    points = spark.range(200_000).selectExpr("randn(1) AS x", "exp(randn(2)) AS y")
    cells = aggregate_to_grid(points, ["x", "y"], [], max_cells=500).toPandas()

    assert 100 < len(cells) < 650
    assert cells.weight.sum() == 200_000
    sum_of_squares = cells.weight @ (
        cells.variance + (np.stack(cells.centroid) ** 2).sum(1)
    )
    assert sum_of_squares == pytest.approx(
        points.selectExpr("sum(x * x + y * y)").first()[0]
    )


def test_segmentation_preserves_rfm_scores(spark, medium_data):
    customers = segmentation.customer_segments(spark, medium_data).toPandas()

    assert_valid_segments(customers)
    scores = customers.drop(columns=["segment", "segment_label"]).itertuples(
        index=False
    )
    assert_rows_equal(
        scores, run_duckdb_query(medium_data, scores_sql.RFM_TABLE).fetchall()
    )


def test_segment_report_matches_separate_segmentation_run(spark, small_data):
    customers = segmentation.customer_segments(spark, small_data).toPandas()

    report = segmentation.learned_segment_report(spark, small_data).collect()

    assert {row.segment_label for row in report} == set(customers.segment_label)
    for row in report:
        members = customers[customers.segment_label == row.segment_label]
        q1, median, q3 = members.monetary.quantile([0.25, 0.5, 0.75])
        inliers = members.monetary[
            members.monetary.between(2.5 * q1 - 1.5 * q3, 2.5 * q3 - 1.5 * q1)
        ]
        box_stats = (
            len(members),
            min(inliers.min(), q1),
            median,
            max(inliers.max(), q3),
        )
        assert (
            row.customers,
            row.whisker_low,
            row.median,
            row.whisker_high,
        ) == pytest.approx(box_stats)
        summary_stats = (
            100 * len(members) / len(customers),
            *members[list(MEASURES)].mean(),
        )
        assert (row.pct, *(row[f"avg_{n}"] for n in MEASURES)) == pytest.approx(
            summary_stats, abs=0.0501
        )


def test_kmeans_converges_on_full_data_after_coarse_grid_initialization(
    spark, monkeypatch
):
    monkeypatch.setattr(kmeans, "SEEDING_CELLS", 30)
    points = np.random.default_rng(1).gamma(2, size=(3000, 2))
    df = create_local_df(spark, map(tuple, points), "x double, y double")

    model = kmeans.fit_kmeans(df, ["x", "y"], [3]).first()

    centres = np.array(model.centres)
    labels = brute_force.distances(
        points / model.scales, centres / model.scales
    ).argmin(1)
    assert np.allclose(
        centres, [points[labels == i].mean(0) for i in range(3)], rtol=1e-12
    )


def test_segmentation_is_robust_to_extreme_outlier(spark, tmp_path):
    rng = np.random.default_rng(3)
    rows = [
        ("UK", int(days), 1, Decimal(int(days) % 17))
        for days in rng.gamma(1, 200, 20_000)
    ]
    customers = create_local_df(
        spark, [*rows, ("UK", 1, 10**6, Decimal(10**10))], CUSTOMER_SCHEMA
    )

    model = Segmentation.fit(customers)
    model.save(spark, str(tmp_path))

    assert Segmentation.load(spark, str(tmp_path)) == model
    assert_valid_segments(model.assign(customers).toPandas())
    refitted_model = Segmentation.fit(customers.repartition(3))
    assert np.allclose(refitted_model.centres, model.centres)


def test_countries_are_segmented_independently(spark, medium_data):
    customers = segmentation.segments_by_country(spark, medium_data).toPandas()

    assert len(customers) == len(
        run_duckdb_query(medium_data, scores_sql.RFM_BY_COUNTRY).fetchall()
    )
    for _, country_customers in customers.groupby("country"):
        assert_valid_segments(country_customers)


@pytest.mark.parametrize("models_per_wave", [execution.MAX_PINNED_ROWS, 3])
def test_small_groups_get_one_segment_per_distinct_point(
    spark, monkeypatch, models_per_wave
):
    monkeypatch.setattr(execution, "MAX_PINNED_ROWS", models_per_wave)
    spend = {
        "lone": ["5"],
        "alike": ["5", "5", "5"],
        "close": ["5", "5.0001", "5.0002", "900000"],
        None: ["1", "1", "2"],
    }
    rows = [
        (country, 3, 1, Decimal(x))
        for country, amounts in spend.items()
        for x in amounts
    ]
    customers = segment_by_group(
        create_local_df(spark, rows, CUSTOMER_SCHEMA), ["country"]
    ).toPandas()

    assert len(customers) == len(rows)
    for _, country_customers in customers.groupby("country", dropna=False):
        assert_valid_segments(country_customers)


def test_labelling_marks_extra_clusters_dormant_and_breaks_ties_by_lowest_id(spark):
    clustered = create_local_df(
        spark, enumerate([1, 9, 9, 2, 3, 50]), "cluster int, monetary long"
    )
    expected_labels = ["Dormant", "Loyal", "At Risk", "Dormant", "Dormant", "Champions"]
    assert_rows_equal(label_clusters(clustered, "cluster"), enumerate(expected_labels))


def test_refine_centres_matches_lloyd_kmeans(spark, small_data):
    points = (
        run_duckdb_query(small_data, scores_sql.RFM_TABLE)
        .df()[list(MEASURES)]
        .to_numpy()
    )
    stored_centres = run_duckdb_query(
        small_data, "FROM segment_centres ORDER BY cluster_no"
    ).df()
    expected = []
    for model, rows in stored_centres.groupby("model"):
        scales = rows[[f"{name}_scale" for name in MEASURES]].to_numpy()[0]
        initial_centres = rows[list(MEASURES)].to_numpy()
        labels, centres = brute_force.fit_lloyd_kmeans(
            points / scales, initial_centres / scales
        )
        for i, (cluster_no, centre) in enumerate(zip(rows.cluster_no, centres)):
            offsets = points[labels == i] / scales - centre
            expected.append(
                (model, cluster_no, len(offsets), *centre * scales, (offsets**2).sum())
            )

    assert_rows_equal(segmentation.refine_centres(spark, small_data), expected)


def test_refine_centres_breaks_ties_by_lowest_id_and_leaves_empty_clusters_unchanged(
    spark,
):
    centre_rows = [
        ("m", cluster_no, days, 1.0, 1.0, 3.0, 1.0, 1.0)
        for cluster_no, days in [(8, 2.0), (5, 6.0)]
    ]
    centres = create_local_df(spark, centre_rows, SCHEMAS["segment_centres"])
    customers = create_local_df(spark, [("UK", 4, 1, Decimal(1))], CUSTOMER_SCHEMA)

    expected = [("m", 5, 1, 4.0, 1.0, 1.0, 0.0), ("m", 8, 0, 2.0, 1.0, 1.0, 0.0)]
    assert_rows_equal(refine_centres(customers, centres), expected)


def test_silhouette_uses_unsquared_euclidean_distance(spark):
    per_cluster = compute_silhouette(spark, {"a": [0, 1], "b": [4, 6]})
    assert_rows_equal(
        cluster_quality.overall_silhouette(per_cluster), [(4, 0.653734, 0.0)], 1e-6
    )


def test_silhouette_is_zero_for_singleton_and_coincident_clusters(spark):
    per_cluster = compute_silhouette(
        spark, {"a": [0.1] * 30, "b": [0.1] * 7, "lone": [9]}
    )
    assert_rows_equal(
        per_cluster, [("a", 30, 0.0, 0.0), ("b", 7, 0.0, 0.0), ("lone", 1, 0.0, 0.0)]
    )


def test_silhouette_is_null_with_only_one_cluster(spark):
    assert_rows_equal(compute_silhouette(spark, {"a": [0, 1]}), [("a", 2, None, None)])


def test_silhouette_error_bound_holds_and_meets_tolerance(spark):
    rng = np.random.default_rng(5)
    points = brute_force.pairwise_distances(rng.lognormal(size=(4000, 3)))
    labels = (points[:, 0] + rng.normal(size=4000) > 0).astype(int)
    df = create_local_df(
        spark, zip(labels, *points.T), "cluster long, x double, y double, z double"
    )
    expected = brute_force.silhouette_scores(points, labels)

    for tolerance in (0.02, 0.001):
        result = cluster_quality.cluster_silhouette(
            df, "xyz", "cluster", tolerance=tolerance
        )
        for row in result.collect():
            error = abs(row.silhouette - expected[labels == row.cluster].mean())
            assert error - 1e-12 <= row.error_bound <= tolerance


def test_coarse_grids_are_refined_in_batches_only_where_error_exceeds_tolerance(
    spark, monkeypatch
):
    compute_bounds = cluster_quality._bracket_silhouette
    clusterings_per_call = []

    def compute_bounds_spy(points, *args):
        clusterings_per_call.append(
            {row.clustering for row in points.select("clustering").collect()}
        )
        return compute_bounds(points, *args)

    monkeypatch.setattr(cluster_quality, "_bracket_silhouette", compute_bounds_spy)
    monkeypatch.setattr(cluster_quality, "FIRST_CELLS", 2)
    monkeypatch.setattr(cluster_quality, "CELLS_PER_WAVE", 60)
    unseparated_points = np.random.default_rng(2).normal(size=(600, 2))
    labels = (unseparated_points[:, 0] > 0).astype(int)
    datasets = {
        "blurred": unseparated_points,
        "apart": unseparated_points / 1000 + labels[:, None],
    }
    rows = [
        (name, *row)
        for name, points in datasets.items()
        for row in zip(labels, *points.T)
    ]
    points = create_local_df(
        spark, rows, "clustering string, cluster long, x double, y double"
    )

    result = cluster_quality.cluster_silhouette(
        points, "xy", "cluster", ["clustering"]
    ).collect()

    assert len(result) == 4 and clusterings_per_call[:2] == [
        {"blurred", "apart"},
        {"blurred"},
    ]
    for row in result:
        expected = brute_force.silhouette_scores(datasets[row.clustering], labels)[
            labels == row.cluster
        ]
        assert abs(row.silhouette - expected.mean()) - 1e-12 <= row.error_bound <= 0.02


def test_sweep_silhouette_is_accurate_when_cells_aggregate_many_points(spark):
    points = brute_force.pairwise_distances(
        np.random.default_rng(4).gamma(1.5, size=(5000, 3))
    )
    df = create_local_df(spark, map(tuple, points), "x double, y double, z double")

    for row in cluster_quality.sweep_clusterings(df, "xyz", [2, 5]).collect():
        labels = brute_force.distances(points, np.array(row.means)).argmin(1)
        assert row.sizes == np.bincount(labels).tolist()
        expected = brute_force.silhouette_scores(points, labels).mean()
        assert row.silhouette == pytest.approx(expected, abs=0.02)


def test_segment_choices_account_for_all_customers_and_variance(
    spark, medium_data, tmp_path
):
    result = segmentation.segment_choices_from_exports(
        spark, medium_data, str(tmp_path)
    )
    choices = result.toPandas()

    customers = cast_decimals_to_double(
        Table(spark, str(tmp_path / "customer_segments")).read()
    ).toPandas()
    measures = customers[list(MEASURES)].to_numpy()
    assert_valid_segments(customers)
    for k, rows in choices.sort_values("spend_rank").groupby("k"):
        means = rows[[f"avg_{name}" for name in MEASURES]].to_numpy()
        between_cluster_ss = rows.customers @ (
            ((means - measures.mean(0)) / measures.std(0)) ** 2
        ).sum(1)
        assert list(rows.segment_label) == [*SEGMENT_NAMES, *["Dormant"] * 6][:k]
        assert rows.avg_monetary.is_monotonic_decreasing
        assert rows.customers @ means == pytest.approx(measures.sum(0))
        assert rows.inertia.iloc[0] + between_cluster_ss == pytest.approx(measures.size)
    curves = choices.groupby("k").agg(
        {"customers": "sum", "inertia": "max", "silhouette": "max"}
    )
    assert list(curves.index) == list(range(2, 11))
    assert_rows_equal(
        Table(spark, str(tmp_path / "k_sweep")).read(), curves.itertuples()
    )


def test_profile_silhouettes_match_brute_force(spark, medium_data):
    profiles = run_duckdb_query(medium_data, "FROM customer_profiles").df()
    profiles = profiles[profiles.segment_label.isin(SEGMENT_NAMES)]
    labels = profiles.segment_label.to_numpy()
    exact_scores = brute_force.silhouette_scores(
        brute_force.pairwise_distances(profiles[list(MEASURES)]), labels
    )
    groups = {
        "All": exact_scores,
        **{name: exact_scores[labels == name] for name in SEGMENT_NAMES},
    }

    expected = [(name, len(values), values.mean()) for name, values in groups.items()]
    assert_rows_equal(
        segmentation.cluster_silhouette(spark, medium_data), expected, 0.01
    )


def test_sweep_inertia_is_close_to_best_of_ten_initializations(spark, medium_data):
    points = brute_force.pairwise_distances(
        run_duckdb_query(medium_data, scores_sql.RFM_TABLE).df()[list(MEASURES)]
    )
    curve = sorted(segmentation.k_sweep(spark, medium_data).collect())

    assert [row[:2] for row in curve] == [(k, len(points)) for k in range(2, 11)]
    for row in curve:
        assert 0.85 <= row.inertia / brute_force.best_inertia(points, row.k) <= 1.05


def test_sweep_recovers_known_clusters_and_skips_infeasible_k(spark):
    values = [0.0, 0.0, 0.1, 5.0, 5.0, 9.0]
    points = brute_force.pairwise_distances(np.c_[values])
    labels = np.array([0, 0, 0, 1, 1, 2])
    inertia = brute_force.inertia(points, labels)
    silhouette = brute_force.silhouette_scores(points, labels)

    curve = cluster_quality.k_sweep(
        create_local_df(spark, zip(values), "x double"), ["x"], [3, 4, 5]
    )

    assert_rows_equal(curve, [(3, 6, inertia, silhouette.mean())])
