"""Helpers for comparing results as multisets of rows."""

import math
from collections import Counter

from pyspark.sql import DataFrame


def _to_tuples(rows):
    return [
        tuple(row) for row in (rows.collect() if isinstance(rows, DataFrame) else rows)
    ]


def _sort_key(row):
    non_float_key = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_key, [
        math.inf if value != value else value
        for value in row
        if isinstance(value, float)
    ]


def _values_equal(a, b, relative, absolute):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=relative, abs_tol=absolute) or (
            a != a and b != b
        )
    return a == b and type(a) is type(b)


def assert_same_rows(actual, expected, relative=0.0, absolute=0.0):
    """Assert that rows match in any order, including duplicates. Doubles must be equal unless a tolerance is given."""
    actual = sorted(_to_tuples(actual), key=_sort_key)
    expected = sorted(_to_tuples(expected), key=_sort_key)
    if len(actual) != len(expected):
        got, wanted = Counter(map(repr, actual)), Counter(map(repr, expected))
        unexpected = list(got - wanted)[:3]
        missing = list(wanted - got)[:3]
        raise AssertionError(
            f"{len(actual)} rows instead of {len(expected)}; surplus {unexpected}, missing {missing}"
        )
    for got, wanted in zip(actual, expected):
        assert all(
            _values_equal(a, b, relative, absolute)
            for a, b in zip(got, wanted, strict=True)
        ), f"{got} != {wanted}"
