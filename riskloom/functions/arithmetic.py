"""Null-aware arithmetic expressions. Missing values are always null, never NaN."""

from collections.abc import Sequence
from itertools import combinations

from riskloom.functions.names import Expressions, literal, quoted


def ratio(numerator: str, denominator: str, on_zero: str = "inf") -> str:
    """Divide two expressions, returning null for a null operand or 0 / 0.

    Any other division by zero returns infinity with the numerator's sign (null if
    `on_zero="null"`).
    """
    if on_zero not in ("inf", "null"):
        raise ValueError(f"on_zero must be 'inf' or 'null', not {on_zero!r}")
    quotient = f"try_divide(double({numerator}), {denominator})"
    if on_zero == "inf":
        quotient = f"if(({denominator}) = 0, ({numerator}) * double('inf'), {quotient})"
    return f"nanvl({quotient}, NULL)"


def smoothed_ratio(numerator: str, denominator: str) -> str:
    """Divide by `1 + denominator`, for counts that are often 0."""
    return ratio(numerator, f"1 + ({denominator})")


def count_odds(count: str, other_counts: Sequence[str]) -> str:
    """Divide a count by the sum of the other counts."""
    return ratio(count, " + ".join(f"({other})" for other in other_counts))


def pairwise_ratios(columns: Sequence[str]) -> Expressions:
    """Build `<a>_div_<b>` for each pair of columns where `a` precedes `b`."""
    return {
        f"{a}_div_{b}": ratio(quoted(a), quoted(b)) for a, b in combinations(columns, 2)
    }


def difference(minuend: str, subtrahend: str) -> str:
    """Subtract two expressions, returning null if either is null."""
    return f"nanvl(({minuend}) - ({subtrahend}), NULL)"


def positive_part(value: str) -> str:
    """Return the value if it is positive, otherwise 0 (including for null)."""
    return f"greatest({value}, 0D)"


def clamp(value: str, low: str, high: str) -> str:
    """Clamp a value to `[low, high]`, preserving nulls."""
    return f"if(({value}) IS NULL, NULL, least(greatest({value}, {low}), {high}))"


def finite_or_null(value: str) -> str:
    """Return the value if it is finite, otherwise null."""
    return f"if(abs({value}) < double('inf'), {value}, NULL)"


def weighted_average(values: Sequence[str], weights: Sequence[float]) -> str:
    """Return the weighted mean of the values, or null if any value is null."""
    if min(weights) < 0 or sum(weights) <= 0:
        raise ValueError("weights must be non-negative with a positive sum")
    terms = [
        f"{literal(float(w))} * ({value})"
        for value, w in zip(values, weights, strict=True)
    ]
    return f"(({' + '.join(terms)}) / {literal(float(sum(weights)))})"


def quantize_score(score: str) -> str:
    """Convert a score to whole units of 1e-12, so floating-point noise doesn't break ties."""
    return f"rint(({score}) * 1e12)"
