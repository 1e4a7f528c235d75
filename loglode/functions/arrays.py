"""Expressions over array columns."""

import json
import math
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite_vector(vector: Column, dims: int | None = None) -> Column:
    """Check that the array is non-empty, contains only finite numbers and has length ``dims``, if given. Never null."""
    # array_contains returns null if an element is null, and NaN sorts above infinity.
    is_finite = ~F.array_contains(vector, -math.inf) & (F.array_max(vector) < math.inf)
    return F.coalesce(
        is_finite if dims is None else is_finite & (F.size(vector) == dims),
        F.lit(False),
    )


def array_from_template(template: str, size: int) -> Column:
    """Build an array by formatting a SQL template, such as ``avg(coords[{i}])``, with each index ``{i}``."""
    return F.expr(f"array({', '.join(template.format(i=i) for i in range(size))})")


def constant_array(values: list, item_type: str) -> Column:
    """Build an array from a single JSON literal. ``lit`` would create one expression per element of a long list."""
    return F.from_json(F.lit(json.dumps(values)), f"array<{item_type}>")


def running_totals(values: Column) -> Column:
    """Return the cumulative sums of an array."""
    return F.aggregate(
        values,
        F.array().cast("array<double>"),
        lambda acc, x: F.array_append(
            acc, F.coalesce(F.try_element_at(acc, F.lit(-1)), F.lit(0.0)) + x
        ),
    )


def filter_allowed_values(values: Column, allowed: Column) -> Column:
    """Keep the values found in ``allowed``, preserving order and, unlike ``array_intersect``, duplicates."""
    return evaluate_once(
        F.array_except(values, allowed),
        lambda disallowed: F.filter(
            values, lambda value: ~F.array_contains(disallowed, value)
        ),
    )


def run_lengths(sorted_values: Column) -> Column:
    """Count the occurrences of each distinct value in one pass. The array must be sorted and free of nulls."""

    def find_run_offsets(values: Column) -> Column:
        positions = F.sequence(F.lit(0), F.size(values))
        return F.filter(
            positions, lambda i: ~F.get(values, i).eqNullSafe(F.get(values, i - 1))
        )

    def offsets_to_lengths(offsets: Column) -> Column:
        return F.transform(
            F.slice(offsets, 2, F.size(offsets)), lambda end, i: end - offsets[i]
        )

    return evaluate_once(
        evaluate_once(sorted_values, find_run_offsets), offsets_to_lengths
    )


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``, so lambdas in ``func`` don't recompute it per element."""
    return F.transform(F.array(value), func)[0]
