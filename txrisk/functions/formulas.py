"""Spark SQL expression builders for profile and feature definitions.

The wide tables have hundreds of expressions. A SQL string reaches the JVM in a single call, whereas the equivalent
tree of `Column` objects would take dozens. SQL strings also keep the feature definitions easy to read.
"""

# Added to denominators to avoid division by zero when a balance or standard deviation is zero.
EPSILON = "1e-6"
MAX_ABS_ZSCORE = 5


def double_literal(value: float | None) -> str:
    """Format a value as a full-precision SQL double literal."""
    return "CAST(NULL AS DOUBLE)" if value is None else f"{float(value)!r}D"


def flag(condition: str) -> str:
    """Return an expression that is 1 if the condition is true, and 0 if it is false or null."""
    return f"IF({condition}, 1, 0)"


def clip(value: str, low: float, high: float) -> str:
    """Clip the value to [low, high], preserving nulls, which `greatest` alone would skip."""
    return f"nvl2({value}, least(greatest({value}, {double_literal(low)}), {double_literal(high)}), NULL)"


def safe_divide(numerator: str, denominator: str) -> str:
    """Return numerator / (denominator + epsilon), or null in the rare case that the divisor is still zero."""
    return f"try_divide({numerator}, ({denominator}) + {EPSILON})"


def clipped_ratio(numerator: str, denominator: str, low: float, high: float) -> str:
    return clip(safe_divide(numerator, denominator), low, high)


def zscore(value: str, prefix: str) -> str:
    """Return the clipped z-score of the value against the `<prefix>_mean` and `<prefix>_std` columns."""
    return clipped_ratio(
        f"{value} - {prefix}_mean", f"{prefix}_std", -MAX_ABS_ZSCORE, MAX_ABS_ZSCORE
    )


def smoothed_rate(positives: str, total: str, prior: str, prior_weight: float) -> str:
    """Return positives / total, smoothed toward the prior with `prior_weight` pseudo-observations."""
    return f"({positives} + {double_literal(prior_weight)} * {prior}) / ({total} + {double_literal(prior_weight)})"
