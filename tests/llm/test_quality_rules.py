import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    drop_null_ids,
    generate_low_quality_text,
    make_edge_case_rows,
    generate_prose,
)
from tillwise.llm import mcd
from tillwise.llm.quality_rules import drop_low_quality, evaluate_quality


def run_concentration_steps(points, support_size, scale, rng):
    """Run reference MCD C-steps (full sort) from one random start; return the log-determinant."""
    subset = points[rng.choice(len(points), 4, replace=False)]
    for _ in range(30):
        centre = subset.mean(axis=0)
        covariance = scale * np.cov(subset.T, bias=True) + np.eye(3)
        offsets = points - centre
        subset = points[
            np.argsort((offsets @ np.linalg.inv(covariance) * offsets).sum(axis=1))[
                :support_size
            ]
        ]
    return np.linalg.slogdet(covariance).logabsdet


def test_mcd_is_robust_to_outliers_and_matches_multi_start_reference(spark):
    rng = np.random.default_rng(0)
    inliers = rng.normal(size=(1000, 3)) @ [[9, 6, 0], [0, 5, 0], [0, 0, 0]]
    groups = {
        "near": np.vstack([inliers, rng.normal(70, 9, (500, 3))]),
        "far": inliers + 1000,
    }
    points = np.vstack(list(groups.values()))
    names = [name for name, members in groups.items() for _ in members]
    vectors_df = spark.createDataFrame(
        pa.table([names, *points.T], ["model", "x", "y", "z"])
    )
    estimates = {
        row.model: row
        for row in mcd.fit_mcd(vectors_df.repartition(3), "xyz", 0.6).collect()
    }
    scale = 0.6 / mcd.chi_square_cdf(mcd.chi_square_quantile(0.6, 3), 5)
    assert estimates["near"].centre == pytest.approx([0, 0, 0], abs=1.5)
    assert estimates["far"].centre == pytest.approx([1000] * 3, abs=1.5)
    for name, members in groups.items():
        min_log_det = min(
            run_concentration_steps(members, len(members) * 6 // 10, scale, rng)
            for _ in range(30)
        )
        assert estimates[name].log_det == pytest.approx(min_log_det, abs=0.05)


def test_chi_square_quantiles_match_published_values():
    assert mcd.chi_square_quantile(0.95, 1) == pytest.approx(3.841, abs=1e-3)
    assert mcd.chi_square_quantile(0.999, 6) == pytest.approx(22.458, abs=1e-3)


def test_outliers_are_detected_per_language_and_source(spark):
    kinds = ["symbols", "table", "shouting", "stutter", "stuffing"]
    clean = [
        (i, generate_prose(i, 25 + i * 3), "north", "news" if i % 2 else None)
        for i in range(300)
    ]
    spam = [
        (300 + i, generate_low_quality_text(i, kinds[i % 5]), "north", "news")
        for i in range(24)
    ]
    price_lists = [
        (400 + i, generate_low_quality_text(i, "table"), "north", "price lists")
        for i in range(60)
    ]
    rare = [
        (500, generate_prose(1, 90, "south"), "south", "blog"),
        (501, generate_low_quality_text(1, "symbols"), None, "blog"),
    ]
    rows = clean + spam + price_lists + rare + make_edge_case_rows()
    result = evaluate_quality(create_documents_df(spark, rows)).collect()
    kept_by_id = {row.doc_id: row.kept for row in result}
    assert len(result) == len(drop_null_ids(rows))
    assert all(kept_by_id[row[0]] for row in clean + price_lists + rare[:1])
    assert not any(
        kept_by_id[row[0]]
        for row in spam + rare[1:] + make_edge_case_rows()[: len(EDGE_CASE_TEXTS)]
    )


def test_drops_low_quality_text_sharing_id_with_valid_text(spark):
    clean = [(i, generate_prose(i, 100)) for i in range(20)]
    result = drop_low_quality(
        create_documents_df(
            spark, [*clean, (1, generate_low_quality_text(1, "symbols")), (2, None)]
        )
    ).collect()
    assert sorted((row.doc_id, row.text) for row in result) == clean


@pytest.mark.parametrize(
    "rows, kept",
    [([], []), ([(1, None)], [False]), ([(1, generate_prose(1, 50))], [True])],
)
def test_handles_tables_too_small_to_fit_mcd(spark, rows, kept):
    assert [
        row.kept for row in evaluate_quality(create_documents_df(spark, rows)).collect()
    ] == kept
