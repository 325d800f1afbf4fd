"""The six derived features, as native Spark expressions.

Each rule is an ordered list of (condition, value) branches ending in a default; the first
branch whose condition holds gives the value. The same definitions drive both the value
(``*_value``) and the number of the branch that fired (``*_branch``), so reports on
branch frequencies can never drift from the features themselves.

A feature is null whenever any of its inputs is null: a null test would otherwise fall
through to a later branch, and ``NaN > x`` is true in Spark, so inputs are guarded
explicitly. All arithmetic is double precision.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from typing import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """Branches as (condition, value) builders over the inputs, then a default value."""

    branches: tuple[tuple[Callable[..., Column], Callable[..., Column]], ...]
    default: Callable[..., Column] | None = None

    def _inputs(self, cols):
        return [F.col(c) if isinstance(c, str) else c for c in cols]

    def _missing(self, cols):
        return reduce(lambda a, b: a | b, [c.isNull() | F.isnan(c) for c in cols])

    def value(self, *cols) -> Column:
        cols = [c.cast("double") for c in self._inputs(cols)]
        expr = None
        for cond, val in self.branches:
            expr = F.when(cond(*cols), val(*cols)) if expr is None else expr.when(cond(*cols), val(*cols))
        if self.default is not None:
            expr = expr.otherwise(self.default(*cols))
        return F.when(self._missing(cols), F.lit(None).cast("double")).otherwise(expr.cast("double"))

    def branch(self, *cols) -> Column:
        """1-based number of the branch that gives the value; 0 when the value is null."""
        cols = [c.cast("double") for c in self._inputs(cols)]
        expr = None
        for i, (cond, _) in enumerate(self.branches, start=1):
            expr = F.when(cond(*cols), F.lit(i)) if expr is None else expr.when(cond(*cols), F.lit(i))
        n = len(self.branches) + (1 if self.default is not None else 0)
        expr = expr.otherwise(F.lit(n)) if self.default is not None else expr
        return F.when(self._missing(cols), F.lit(0)).otherwise(expr).cast("int")


def _always(*_):
    return F.lit(True)


# feature11 / feature21: the plain product of two scaled measures.
PRODUCT = Rule(branches=((_always, lambda a, b: a * b),))


def threshold_blend_rule(high: float = 0.65, low: float = 0.35) -> Rule:
    """feature12: a + b if either exceeds ``high``; a - b if a < ``low`` or b > ``low``;
    otherwise the mean. The second test on b is ``>`` by design, not a typo."""
    return Rule(
        branches=(
            (lambda a, b: (a > high) | (b > high), lambda a, b: a + b),
            (lambda a, b: (a < low) | (b > low), lambda a, b: a - b),
        ),
        default=lambda a, b: (a + b) / 2,
    )


def gated_gap_rule(high: float = 0.5, low: float = 0.25) -> Rule:
    """feature13: |b - c| if a > ``high``; b * c if a < ``low``; otherwise sqrt(|a + c|)."""
    return Rule(
        branches=(
            (lambda a, b, c: a > high, lambda a, b, c: F.abs(b - c)),
            (lambda a, b, c: a < low, lambda a, b, c: b * c),
        ),
        default=lambda a, b, c: F.sqrt(F.abs(a + c)),
    )


def banded_rule(first: float = 0.25, second: float = 0.5, third: float = 0.75) -> Rule:
    """feature22: by the band of a, each band including its lower edge:
    a + b below ``first``; a * a below ``second``; a * b below ``third``; else the mean."""
    return Rule(
        branches=(
            (lambda a, b: a < first, lambda a, b: a + b),
            (lambda a, b: a < second, lambda a, b: a * a),
            (lambda a, b: a < third, lambda a, b: a * b),
        ),
        default=lambda a, b: (a + b) / 2,
    )


def gated_sum_rule(high: float = 0.5, low: float = 0.25) -> Rule:
    """feature23: |b + c| if a > ``high``; a * c if a < ``low``; otherwise sqrt(|a + c|)."""
    return Rule(
        branches=(
            (lambda a, b, c: a > high, lambda a, b, c: F.abs(b + c)),
            (lambda a, b, c: a < low, lambda a, b, c: a * c),
        ),
        default=lambda a, b, c: F.sqrt(F.abs(a + c)),
    )


THRESHOLD_BLEND = threshold_blend_rule()
GATED_GAP = gated_gap_rule()
BANDED = banded_rule()
GATED_SUM = gated_sum_rule()


def product(a, b) -> Column:
    return PRODUCT.value(a, b)


def threshold_blend(a, b) -> Column:
    return THRESHOLD_BLEND.value(a, b)


def gated_gap(a, b, c) -> Column:
    return GATED_GAP.value(a, b, c)


def banded(a, b) -> Column:
    return BANDED.value(a, b)


def gated_sum(a, b, c) -> Column:
    return GATED_SUM.value(a, b, c)


# Which feature comes from which rule and which scaled inputs, per series.
WIDE_FEATURES = {
    "feature11": (PRODUCT, ("C1_scaled", "C2_scaled")),
    "feature12": (THRESHOLD_BLEND, ("C2_scaled", "C4_scaled")),
    "feature13": (GATED_GAP, ("C6_scaled", "C8_scaled", "C10_scaled")),
}
NARROW_FEATURES = {
    "feature21": (PRODUCT, ("C21_scaled", "C22_scaled")),
    "feature22": (BANDED, ("C21_scaled", "C22_scaled")),
    "feature23": (GATED_SUM, ("C23_scaled", "C24_scaled", "C25_scaled")),
}


def feature_columns(spec: dict) -> dict[str, Column]:
    """``{feature name: Column}`` for a feature spec such as ``WIDE_FEATURES``."""
    return {name: rule.value(*inputs) for name, (rule, inputs) in spec.items()}


def branch_columns(spec: dict) -> dict[str, Column]:
    """``{feature name: branch-number Column}`` for a feature spec."""
    return {name: rule.branch(*inputs) for name, (rule, inputs) in spec.items()}
