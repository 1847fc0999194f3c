from collections import Counter

import pytest

from tillwise.operators.splits import ClassCounts, stratified_split


@pytest.fixture(scope="module")
def customers(spark):
    return spark.range(1003).selectExpr(
        "id AS customer_id", "int(id < 334) AS is_churned"
    )


@pytest.fixture(scope="module")
def split(customers) -> set:
    return set(stratified_split(customers).collect())


@pytest.mark.parametrize(
    ("everyone", "share", "test"),
    [
        ((0, 0), 0.25, (0, 0)),
        ((1, 0), 0.25, (1, 0)),
        ((2, 2), 0.25, (0, 1)),
        ((6, 3), 0.25, (2, 1)),
        ((100, 0), 0.07, (7, 0)),
    ],
)
def test_holdout_size_rounds_up_and_churned_count_rounds_half_up(everyone, share, test):
    assert ClassCounts(*everyone).divide(share)[1] == ClassCounts(*test)


def test_train_and_test_splits_have_exact_class_counts(split):
    sizes = Counter((row.split, row.is_churned) for row in split)
    assert sizes == {
        ("test", 1): 84,
        ("test", 0): 167,
        ("train", 1): 250,
        ("train", 0): 502,
    }


@pytest.mark.parametrize("classes", [{0}, {1}, {0, 1}])
def test_fold_sizes_differ_by_at_most_one(split, classes):
    sizes = Counter(
        r.fold for r in split if r.split == "train" and r.is_churned in classes
    )
    assert set(sizes) == set(range(5))
    assert max(sizes.values()) - min(sizes.values()) <= 1


def test_split_assignment_depends_on_seed_but_not_partitioning(customers, split):
    assert set(stratified_split(customers.repartition(3)).collect()) == split
    reseeded = set(stratified_split(customers, seed=1).collect())
    assert reseeded != split
    assert Counter(row[1:] for row in reseeded) == Counter(row[1:] for row in split)


def test_rejects_non_binary_labels(customers):
    with pytest.raises(ValueError, match="0 or 1"):
        ClassCounts.of(customers, "customer_id")
