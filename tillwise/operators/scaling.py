"""Standardization by mean and population standard deviation."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, expr

from tillwise.execution import create_local_df


def fit_scaling_by_group(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute the ``offsets`` and ``scales`` arrays that standardize ``columns`` in each group.

    A constant column uses its value as the offset and 1 as the scale. It is detected by comparing
    min and max, since rounding can leave its computed standard deviation just above 0.
    """

    def build_stat_array(varying_expr: str, constant_expr: str) -> Column:
        template = f"if(min({{x}}) < max({{x}}), {varying_expr}, {constant_expr})"
        return array(
            *(expr(template.format(x=f"double(`{name}`)")) for name in columns)
        )

    return df.groupBy(*by).agg(
        build_stat_array("avg({x})", "coalesce(min({x}), 0)").alias("offsets"),
        build_stat_array("stddev_pop({x})", "1").alias("scales"),
    )


@dataclass(frozen=True)
class Scaling:
    """Standardization parameters fitted on one DataFrame and reusable on others."""

    columns: list[str]
    means: list[float]
    scales: list[float]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> "Scaling":
        """Fit the means and scales of ``columns`` on all rows of ``df``."""
        stats = fit_scaling_by_group(df, columns).first()
        return cls(list(columns), stats.offsets, stats.scales)

    def apply(self, df: DataFrame, prefix: str = "") -> DataFrame:
        """Standardize the columns in place, or into new ones named with ``prefix``."""
        return df.withColumns(
            {
                prefix + name: expr(f"(double(`{name}`) - ({mean!r}D)) / {scale!r}D")
                for name, mean, scale in zip(self.columns, self.means, self.scales)
            }
        )

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return the scaling parameters as a DataFrame with one row per feature."""
        return create_local_df(
            spark,
            zip(self.columns, self.means, self.scales),
            "feature string, feature_mean double, feature_scale double",
        )
