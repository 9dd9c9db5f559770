"""SQL aggregates that are exact for a constant column.

Floating-point rounding can make Spark's mean of identical values differ in the last digit and give
them a tiny nonzero variance. Dividing by it would amplify noise, so min and max correct the result.
"""


def mean(expr: str) -> str:
    """Build a SQL expression for the mean, clamped between the minimum and maximum."""
    return f"greatest(min({expr}), least(max({expr}), avg({expr})))"


def stable_dispersion(agg_func: str, expr: str) -> str:
    """Build a variance or standard deviation aggregate (e.g. ``var_pop``) that is 0 for constant input."""
    return f"({agg_func}({expr}) * int(min({expr}) < max({expr})))"
