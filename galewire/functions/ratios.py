"""Ratios of counts, rounded to one decimal place using integer arithmetic to guarantee half-up rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import call_function, col


def rounded_ratio(numerator: Column, denominator: Column) -> Column:
    return call_function("div", 20 * numerator + denominator, 2 * denominator) / 10.0


def percentage(count_col: str, total_col: str) -> Column:
    return rounded_ratio(100 * col(count_col), col(total_col))
