"""Estimate the accuracy of labellers from their agreement, without ground-truth labels."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, exp, when

GOOD, ABSTAIN, BAD = 1, 0, -1

# Caps the distinct vote combinations at 3^12, regardless of the number of documents.
MAX_LABELLERS = 12


@dataclass(frozen=True)
class LabelModel:
    """The class prior for good documents, and each labeller's accuracy on good and bad documents.

    Assumes votes are conditionally independent given the true label and abstentions are
    uninformative.
    """

    good_share: float
    right_on_good: tuple[float, ...]
    right_on_bad: tuple[float, ...]

    @classmethod
    def fit(
        cls, votes_df: DataFrame, num_labellers: int, tolerance: float = 1e-9
    ) -> "LabelModel":
        """Run expectation-maximisation on the ``votes`` arrays of all rows.

        Spark counts each vote combination; these counts are sufficient statistics for the fit.
        """
        if num_labellers > MAX_LABELLERS:
            raise ValueError(f"At most {MAX_LABELLERS} labellers can be combined.")
        vote_counts = sorted(votes_df.groupBy("votes").count().collect())
        votes = np.array([row["votes"] for row in vote_counts]).reshape(
            len(vote_counts), num_labellers
        )
        counts = np.array([row["count"] for row in vote_counts], float)

        def estimate_accuracy(weights: np.ndarray, label: int) -> tuple[float, ...]:
            # Smooth with pseudocounts (1.5 correct out of 2) in case a labeller has few votes.
            return tuple(
                (weights @ (votes == label) + 1.5) / (weights @ (votes != ABSTAIN) + 2)
            )

        # Each heuristic detects one kind of defect, so every BAD vote halves the initial posterior.
        p_good = 0.5 ** (votes == BAD).sum(axis=1)
        while True:
            good_counts = counts * p_good
            bad_counts = counts * (1 - p_good)
            class_prior = (good_counts.sum() + 1) / (counts.sum() + 2)
            model = cls(
                class_prior,
                estimate_accuracy(good_counts, GOOD),
                estimate_accuracy(bad_counts, BAD),
            )
            prior_log_odds, good_llrs, bad_llrs = model._evidence()
            log_odds = (
                prior_log_odds + (votes == GOOD) @ good_llrs + (votes == BAD) @ bad_llrs
            )
            previous = p_good
            p_good = 1 / (1 + np.exp(-log_odds))
            if np.abs(p_good - previous).max(initial=0) < tolerance:
                return model

    def posterior(self) -> Column:
        """Return the probability that a document is good, given its ``votes``."""
        log_odds, good_llrs, bad_llrs = self._evidence()
        for i, (good_llr, bad_llr) in enumerate(
            zip(good_llrs.tolist(), bad_llrs.tolist())
        ):
            vote = col("votes")[i]
            log_odds = (
                when(vote == GOOD, good_llr).when(vote == BAD, bad_llr).otherwise(0.0)
                + log_odds
            )
        return 1 / (1 + exp(-log_odds))

    def _evidence(self) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the prior log odds of good and the log-likelihood ratios of good and bad votes."""
        sensitivity = np.array(self.right_on_good)
        specificity = np.array(self.right_on_bad)
        prior_log_odds = float(np.log(self.good_share / (1 - self.good_share)))
        return (
            prior_log_odds,
            np.log(sensitivity / (1 - specificity)),
            np.log((1 - sensitivity) / specificity),
        )
