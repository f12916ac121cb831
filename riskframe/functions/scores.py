"""Scoring expressions for probabilities and class proportions."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    exp,
    floor,
    least,
    lit,
    log,
    try_divide,
    when,
)

DECISION_THRESHOLD = 0.5
SCORE_BANDS = 10
# Added to the numerator and denominator of a log ratio to keep it finite when either is zero.
SHARE_EPSILON = 1e-10


def sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))


def predicted_class(probability_column: str) -> Column:
    """Return 1 if the probability is strictly above the decision threshold, otherwise 0. Nulls are preserved."""
    return (col(probability_column) > DECISION_THRESHOLD).cast("int")


def score_band(probability_column: str) -> Column:
    """Bin a probability into equal-width bands numbered from 1. A probability of 1 falls in the last band."""
    return least(
        lit(SCORE_BANDS), 1 + floor(SCORE_BANDS * col(probability_column))
    ).cast("int")


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def log_ratio(share: Column, other: Column) -> Column:
    return log((share + SHARE_EPSILON) / (other + SHARE_EPSILON))


def divergence(share: Column, other: Column) -> Column:
    """Compute one bin's contribution to the information value (IV) or population stability index (PSI)."""
    return (share - other) * log_ratio(share, other)


def smoothed_woe(
    bad_count: Column, good_count: Column, total_bad: Column, total_good: Column
) -> Column:
    """Compute the encoder's weight of evidence (bad over good) with add-one smoothing, or 0 for fewer than two rows."""
    weight = log(
        ((bad_count + 1) / (total_bad + 2)) / ((good_count + 1) / (total_good + 2))
    )
    return when(bad_count + good_count >= 2, weight).otherwise(0.0)
