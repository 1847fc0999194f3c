"""End-to-end analysis pipeline, from CSV exports to scored and segmented customers."""

import json
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillwise.functions.probabilities import DEFAULT_THRESHOLD
from tillwise.operators import (
    cleaning,
    cluster_quality,
    dashboard,
    profiles,
    rfm,
    splits,
)
from tillwise.operators.classifiers import FOREST, KINDS, ChurnModel, ModelSettings
from tillwise.operators.comparison import Experiment
from tillwise.operators.features import FEATURES, churn_features
from tillwise.operators.intake import IngestionStore
from tillwise.operators.segments import SEGMENT_COUNT, SEGMENT_NAMES, Segmentation
from tillwise.plans import models, reports
from tillwise.plans.common import (
    INTAKE,
    JobOutputs,
    cast_decimals_to_double,
    log,
    log_rows,
    restore_archive,
)
from tillwise.sources.exports import read_exports
from tillwise.sources.versions import VersionStore

CUSTOMER_COLUMNS = (
    "customer_id",
    *rfm.MEASURES,
    "rfm_score",
    "is_churned",
    "segment_label",
    "churn_probability",
)
HOME_MARKETS = ("Averland", "Brenmark", "Estrévia")


@dataclass(frozen=True)
class AnalysisSettings:
    """Configuration for an analysis run.

    Enable ``sweep`` to also publish elbow and silhouette curves, which help tune ``segments``.
    """

    segments: int = SEGMENT_COUNT
    sweep: bool = False
    as_of: datetime | None = None
    features: Sequence[str] = FEATURES
    churn_days: int = rfm.CHURN_DAYS
    test_share: float = splits.TEST_SHARE
    folds: int = splits.FOLDS
    scoring_model: str = FOREST
    time_format: str | None = None
    models: ModelSettings = ModelSettings()

    def __post_init__(self):
        if self.scoring_model not in KINDS:
            raise ValueError(f"The scoring model must be one of {', '.join(KINDS)}.")


class Analysis:
    """A resumable pipeline in which each stage publishes its output before the next starts.

    Every stage reads persisted upstream outputs rather than in-memory results, so resumed and
    uninterrupted runs see the same input.
    """

    def __init__(
        self,
        spark: SparkSession,
        exports: str,
        output: str,
        settings: AnalysisSettings = AnalysisSettings(),
    ):
        self._spark = spark
        self._exports = exports
        self._outputs = JobOutputs(spark, output, "analysis")
        self._settings = settings

    def run(self) -> DataFrame:
        """Run the stages that have not finished yet, and return the final customer table."""
        self._claim_output()
        store = self._load()
        profile_df = self._stage(
            "profile", lambda: cleaning.transaction_profile(store.raw_lines())
        )
        log_rows("Loaded", profile_df)
        lines_df = store.clean_lines()
        now = self._settings.as_of or profile_df.first().reference_time
        rfm_df, features = self._measure(lines_df, now)
        if self._settings.sweep:
            self._sweep(rfm_df)
        scored_df = profiles.score_customers(
            features, self._segment(rfm_df), self._train(features)
        )
        customer_profiles_df = self._stage(
            "customer_profiles", lambda: profiles.customer_profiles(scored_df, lines_df)
        )
        self._stage("campaign_audiences", lambda: self._audiences(customer_profiles_df))
        return self._stage("customers", lambda: scored_df.select(*CUSTOMER_COLUMNS))

    def _claim_output(self) -> None:
        """Record the run config, or raise if it differs from the stored one, to avoid mixed results."""
        versions = VersionStore(self._spark, self._outputs.path("settings"))
        settings = json.loads(json.dumps(asdict(self._settings), default=str))
        # No other stage depends on the sweep, so it may be added to a finished run.
        del settings["sweep"]
        run_config = {"exports": self._exports, **settings}
        if versions.current() is None:
            versions.publish(run_config)
        elif versions.current() != run_config:
            raise ValueError(
                f"{self._outputs.folder} holds an analysis of other input or with other settings."
            )

    def _stage(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        table = self._outputs.table(name)
        if table.exists():
            log.info("Keeping %s from an earlier run", name)
        else:
            table.replace(build())
        return table.read()

    def _load(self) -> IngestionStore:
        store = IngestionStore(self._spark, self._outputs.path(INTAKE))
        if not store.has():
            store.store(
                read_exports(self._spark, self._exports, self._settings.time_format)
            )
        return store

    def _measure(
        self, lines_df: DataFrame, now: datetime | None
    ) -> tuple[DataFrame, DataFrame]:
        rfm_df = self._stage("rfm", lambda: rfm.rfm_table(lines_df, now))
        features = self._stage(
            "features",
            lambda: churn_features(lines_df, rfm_df, self._settings.churn_days, now),
        )
        return rfm_df, features

    def _sweep(self, rfm_df: DataFrame) -> None:
        def run_k_sweep() -> DataFrame:
            return cluster_quality.k_sweep(
                rfm_df, rfm.MEASURES, seed=self._settings.models.seed
            )

        log_rows("Sweep", self._stage("k_sweep", run_k_sweep))

    def _segment(self, rfm_df: DataFrame) -> Segmentation:
        settings = self._settings
        path = self._outputs.path("segmentation")
        if VersionStore(self._spark, path).current() is None:
            fitted = Segmentation.fit(
                rfm_df, settings.segments, seed=settings.models.seed
            )
            fitted.save(self._spark, path)
        segmentation = Segmentation.load(self._spark, path)
        segments_df = self._stage("segments", lambda: segmentation.assign(rfm_df))
        summary_df = self._stage(
            "segment_summary", lambda: profiles.segment_summary(segments_df)
        )
        log_rows("Segment", summary_df)
        return segmentation

    def _train(self, features: DataFrame) -> ChurnModel:
        log_rows(
            "Model", self._stage("model_comparison", lambda: self._compare(features))
        )
        return ChurnModel.load(
            self._spark, self._outputs.path(self._settings.scoring_model)
        )

    def _compare(self, features: DataFrame) -> DataFrame:
        """Publish the models and their details. Writing the returned metrics completes the stage."""
        settings = self._settings
        comparison = Experiment(
            features,
            settings.features,
            test_share=settings.test_share,
            folds=settings.folds,
            settings=settings.models,
        ).compare(deliver=self._outputs.publish_model)
        self._outputs.publish_all(comparison.details())
        return comparison.metrics

    def _audiences(self, customers: DataFrame) -> DataFrame:
        unfiltered_view = dashboard.create_ad_hoc_view(self._spark)
        selection = dashboard.select_customers(customers, unfiltered_view)
        return dashboard.campaign_audiences(selection, unfiltered_view).drop(
            "filter_id"
        )


def full_analysis_run(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run every stage on the archived exports, resuming any interrupted run in ``output``."""
    outputs = JobOutputs(spark, output, "full_analysis_run")
    landing_dir = restore_archive(spark, data_dir, outputs.path("landing"))
    return cast_decimals_to_double(Analysis(spark, landing_dir, outputs.folder).run())


def dashboard_from_transactions(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    segments: Sequence[str] | None = SEGMENT_NAMES,
    countries: Sequence[str] | None = HOME_MARKETS,
    min_revenue: float | None = 100,
    max_revenue: float | None = 20_000,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Build and publish customer profiles from raw lines, then return a filtered dashboard view.

    To apply other filters without refitting, run ``dashboard_view`` on ``output``.
    """
    output_dir = JobOutputs(spark, output, "dashboard_from_transactions").folder
    models.customer_profile_build(spark, data_dir, output_dir)
    return reports.dashboard_view(
        spark,
        output_dir,
        output_dir,
        segments,
        countries,
        min_revenue,
        max_revenue,
        threshold,
    )
