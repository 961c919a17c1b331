"""Arithmetic on array columns."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    exp,
    get,
    lit,
    transform,
    zip_with,
)

from wardcast.functions.literals import array_literal


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once per row.

    Catalyst inlines a column that is referenced once into the lambda that uses it, where it would be
    re-evaluated for every array element.
    """
    return transform(array(value), lambda x: func(x))[0]


def array_take(values: Column, indices: Iterable[int]) -> Column:
    """Select the array elements at the given constant indices."""
    index_array = array_literal(indices, "int")
    return evaluate_once(
        values, lambda arr: transform(index_array, lambda index: get(arr, index))
    )


def array_sum(values: Column) -> Column:
    """Sum an array of doubles."""
    return aggregate(values, lit(0.0), lambda total, value: total + value)


def dot(values: Column, weights: Column) -> Column:
    """Compute the dot product of two arrays."""
    return array_sum(zip_with(values, weights, lambda value, weight: value * weight))


def softmax(scores: Column) -> Column:
    """Convert an array of scores to probabilities with the softmax function."""
    exp_scores = evaluate_once(
        scores, lambda arr: transform(arr, lambda score: exp(score - array_max(arr)))
    )
    return evaluate_once(
        exp_scores, lambda arr: transform(arr, lambda x: x / array_sum(arr))
    )
