"""End-to-end tests from a small CSV export to churn features, with hand-calculated results."""

from datetime import date, datetime

import pytest

from tests.support import assert_rows_equal
from tillwise.execution import pin
from tillwise.operators import cleaning, features, rfm
from tillwise.sources.exports import read_exports
from tillwise.sources.inputs import LINE_COLUMNS

HEADERS = [
    "Invoice,StockCode,Description,Quantity,InvoiceDate,Price,Customer ID,Country",
    "InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country",
]

# Synthetic test data; the last five records are deliberately invalid.
RECORDS = """
1001,A1,"Mug, blue",2,2024-06-29 12:00:00,10.00,1.0,UK
1001,B2,Plate,1,2024-06-29 12:00:00,5.00,1.0,UK
1002,A1,Mug,3,2024-01-10 09:00:00,10.00,1.0,UK
1003,A1,Mug,1,2024-04-01 12:00:00,20.00,2.0,France
1004,B2,Plate,4,2024-04-01 11:59:00,5.00,3.0,France
1005,C3,,1,2024-03-31 12:00:00,8.00,4.0,Spain
1006,C3,Bowl,5,2024-06-28 18:00:00,8.00,5.0,UK
1006,C3,Bowl,5,2024-06-28 18:00:00,8.00,5.0,UK
c1007,A1,Mug,1,2023-12-01 08:00:00,0.001,6.0,Germany
,B2,Plate,2,2024-05-15 10:00:00,5.00,7.0,UK
C1008,A1,Mug,2,2024-07-05 10:00:00,10.00,1.0,UK
1009,A1,Mug,1,not a date,10.00,,UK
1010,A1,Mug,-1,2024-06-01 10:00:00,10.00,8.0,UK
1011,A1,Mug,1,2024-06-01 10:00:00,0.00,8.0,UK
1012,A1,Mug,1,2024-06-01 10:00:00,NaN,8.0,UK
"""


def load(spark, export_dir, header=HEADERS[0]):
    (export_dir / "sales.csv").write_text(header + RECORDS)
    return read_exports(spark, str(export_dir / "sales.csv")).select(*LINE_COLUMNS)


@pytest.fixture(scope="module")
def lines(spark, tmp_path_factory):
    return pin(cleaning.clean_lines(load(spark, tmp_path_factory.mktemp("export"))))


@pytest.mark.parametrize("header", HEADERS)
def test_profile_excludes_invalid_lines_from_totals_and_reference_time(
    spark, tmp_path, header
):
    first_date = date(2023, 12, 1)
    last_date = date(2024, 6, 29)
    as_of = datetime(2024, 6, 30, 12)
    profile_df = cleaning.transaction_profile(load(spark, tmp_path, header))
    assert_rows_equal(
        profile_df, [(15, 1, 10, 7, 193.001, first_date, last_date, as_of)]
    )


def test_cleaning_is_idempotent(lines):
    assert_rows_equal(cleaning.clean_lines(lines), lines.collect())


def test_computes_rfm_scores(lines):
    expected = [
        (1, 1, 2, 55.0, 1, 1, 1, 3),
        (2, 90, 1, 20.0, 3, 1, 2, 6),
        (3, 90, 1, 20.0, 4, 2, 3, 9),
        (4, 91, 1, 8.0, 5, 3, 5, 13),
        (5, 1, 1, 80.0, 1, 4, 1, 6),
        (6, 212, 1, 0.001, 5, 5, 5, 15),
        (7, 46, 0, 10.0, 2, 5, 4, 11),
    ]
    assert_rows_equal(rfm.rfm_table(lines), expected)


def test_single_customer_gets_best_rfm_score(lines):
    assert_rows_equal(
        rfm.rfm_table(lines.filter("customer_id = 4")), [(4, 1, 1, 8.0, 1, 1, 1, 3)]
    )


def test_computes_churn_features(lines):
    expected = [
        (1, 6, 2, 8.3333, 27.5, 3.0, 172, 1, 0.297, 0.6667, 25.0, 30.0, 0.8065, 0),
        (2, 1, 1, 20.0, 20.0, 1.0, 90, 90, 0.25, 0.0, 20.0, 0.0, 20.0, 0),
        (3, 4, 1, 5.0, 20.0, 4.0, 90, 90, 0.25, 0.0, 0.0, 20.0, 0.0, 0),
        (4, 1, 1, 8.0, 8.0, 1.0, 91, 91, 0.2479, 1.0, 0.0, 8.0, 0.0, 1),
        (5, 10, 1, 8.0, 80.0, 10.0, 1, 1, 0.9677, 0.0, 80.0, 0.0, 80.0, 0),
        (6, 1, 1, 0.001, 0.001, 1.0, 212, 212, 0.124, 0.0, 0.0, 0.001, 0.0, 1),
        (7, 2, 1, 5.0, None, None, 46, 46, 0.0, 0.0, 10.0, 0.0, 10.0, 0),
    ]
    features_df = features.churn_features(lines)
    assert_rows_equal(
        features_df.select("customer_id", *features.FEATURES[2:14], "is_churned"),
        expected,
        1e-4,
    )


def test_uses_supplied_rfm_scores_and_churn_days_does_not_affect_trend(lines):
    rfm_df = rfm.rfm_table(lines.filter("customer_id = 2"))
    features_df = features.churn_features(lines, rfm_df, churn_days=45).filter(
        "customer_id IN (1, 2, 7)"
    )

    actual_df = features_df.select(
        "customer_id", "rfm_score", "recent_revenue", "is_churned"
    )
    assert_rows_equal(
        actual_df, [(1, None, 25.0, 0), (2, 3, 20.0, 1), (7, None, 10.0, 1)]
    )
    assert_rows_equal(
        features.build_feature_matrix(features_df).select("rfm_score"),
        [(0.0,), (3.0,), (0.0,)],
    )
