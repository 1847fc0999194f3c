"""Thresholds and bins for churn probabilities, which may be null, NaN or out of range."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    explode,
    floor,
    greatest,
    isnan,
    least,
    lit,
    rint,
    sequence,
    when,
)

DEFAULT_THRESHOLD = 0.5

# Number of equal steps from 0 to 1 on the threshold slider.
SLIDER_STEPS = 20


def is_probability(value: Column) -> Column:
    """Return whether ``value`` is in [0, 1]; NaN is rejected because Spark orders it above 1."""
    return value.between(0, 1)


def exceeds(
    probability: Column, threshold: Column | float = DEFAULT_THRESHOLD
) -> Column:
    """Return whether ``probability`` is strictly above ``threshold``; false for null and NaN."""
    return probability.isNotNull() & ~isnan(probability) & (probability > threshold)


def histogram_bin(probability: Column, num_bins: int) -> Column:
    """Return the zero-based equal-width bin index; a probability of 1 falls in the last bin."""
    return least(floor(probability * num_bins), lit(num_bins - 1)).cast("int")


def explode_slider_steps() -> Column:
    """Generate one row per slider step, from 0 to ``SLIDER_STEPS`` inclusive."""
    return explode(sequence(lit(0), lit(SLIDER_STEPS)))


def slider_threshold(step: Column) -> Column:
    """Return the threshold for a slider step."""
    return step / SLIDER_STEPS


def steps_exceeded(probability: Column) -> Column:
    """Count the slider steps whose threshold is strictly below ``probability``.

    Grouping by this count avoids a separate scan per threshold. Only the nearest threshold is
    ambiguous, so it is the only one compared.
    """
    clamped = greatest(lit(0.0), least(probability, lit(1.0)))
    nearest_step = rint(clamped * SLIDER_STEPS).cast("int")
    step_count = nearest_step + (probability > slider_threshold(nearest_step)).cast(
        "int"
    )
    return when(exceeds(probability, 0.0), step_count).otherwise(0)
