"""General-purpose building blocks for column expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating an expensive ``value`` once even if ``func`` reuses it."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def or_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def or_false(condition: Column) -> Column:
    """Replace null with false."""
    return F.coalesce(condition, F.lit(False))


def or_empty_string(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def is_non_empty(text: Column | str) -> Column:
    """Check whether a string is neither null nor empty. Never returns null."""
    return or_empty_string(text) != ""


def list_length(entries: Column | str) -> Column:
    """Return the size of an array, or 0 for null."""
    return or_zero(F.array_size(entries))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or 0 if either is null or the denominator is 0."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def one_based_position(index: Column | str) -> Column:
    """Convert a ``posexplode`` index to a 1-based position, or 0 for a null or empty array."""
    return (F.coalesce(index, F.lit(-1)) + 1).alias("position")


def weighted_sampling_key(weight: Column, *seed_cols: Column | str) -> Column:
    """Return a deterministic key for weighted random sampling, seeded by ``seed_cols``.

    Keys are exponentially distributed, so a row has the smallest key in its group with probability
    proportional to ``weight`` (Efraimidis and Spirakis, 2006).
    """
    uniform = (F.pmod(F.xxhash64(*seed_cols), F.lit(2**52)) + 1) / 2**52
    return -F.log(uniform) / weight
