"""Expressions on numeric arrays: pooling, argmax, softmax and cross-entropy."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_INFINITY = float("inf")


def first_vector(hidden_states: Column) -> Column:
    """Return the encoder's hidden state at the first position; null if there is none."""
    return F.get(hidden_states, 0)


def is_finite_vector(vector: Column, width: int) -> Column:
    """Return true if the vector contains exactly ``width`` finite numbers, otherwise false or null."""
    # array_contains returns null, not false, when there is no match and the array contains a null.
    has_no_nan = ~F.array_contains(vector, F.lit(float("nan")).cast("float"))
    is_bounded = (F.array_min(vector) > -_INFINITY) & (F.array_max(vector) < _INFINITY)
    return (F.array_size(vector) == width) & has_no_nan & is_bounded


def argmax(logits: Column) -> Column:
    """Return the zero-based index of the largest logit, choosing the first on a tie."""
    return (F.array_position(logits, F.array_max(logits)) - 1).cast("int")


def _repeat_scalar(values: Column, scalar: Column) -> Column:
    """Repeat ``scalar`` to the length of ``values``. Inside a lambda, it would be recomputed for every element."""
    return F.array_repeat(scalar, F.array_size(values))


def _shifted_exp(logits: Column) -> Column:
    """Exponentiate the logits after subtracting their maximum to avoid overflow."""
    return F.zip_with(
        logits,
        _repeat_scalar(logits, F.array_max(logits)),
        lambda logit, max_logit: F.exp(logit - max_logit),
    )


def _sum_shifted_exp(logits: Column) -> Column:
    return F.aggregate(_shifted_exp(logits), F.lit(0.0), lambda acc, x: acc + x)


def softmax(logits: Column) -> Column:
    """Convert logits to class probabilities."""
    return F.zip_with(
        _shifted_exp(logits),
        _repeat_scalar(logits, _sum_shifted_exp(logits)),
        lambda x, total: x / total,
    )


def cross_entropy(logits: Column, target_id: Column) -> Column:
    """Return the negative natural logarithm of the target class's probability."""
    return F.log(_sum_shifted_exp(logits)) + (
        F.array_max(logits) - F.get(logits, target_id)
    )
