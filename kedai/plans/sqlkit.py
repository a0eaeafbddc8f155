"""Expression builders for the reference SQL kept beside each job.

The reference SQL states a job's result in plain SQL (DuckDB dialect) so
tests can compare the Spark job with it. DuckDB divides decimals in double
precision, which misplaces half-cent roundings; these builders divide scaled
integers instead and round half away from zero, exactly.
"""

from __future__ import annotations


def as_int(expr: str, scale: int) -> str:
    """``expr * 10^scale`` as a HUGEINT (exact for a decimal of that scale)."""
    return f"CAST(({expr}) * {10 ** scale} AS HUGEINT)"


def half_up_div(num: str, den: str) -> str:
    """Integer ``num / den`` rounded half away from zero (both HUGEINT)."""
    return (f"(sign({num}) * sign({den}) * ((2 * abs({num}) + abs({den})) // (2 * abs({den}))))")


def round_ratio(num: str, den: str, scale: int, num_scale: int = 2, den_scale: int = 2) -> str:
    """``round(num / den, scale)`` exactly, as DECIMAL(38, scale).

    ``num`` and ``den`` are decimal expressions with at most ``num_scale`` and
    ``den_scale`` fractional digits; NULL when ``den`` is 0 or either is NULL.
    """
    a = as_int(num, num_scale)
    b = as_int(den, den_scale)
    shift = den_scale + scale - num_scale
    if shift >= 0:
        top, bottom = f"({a} * {10 ** shift})", b
    else:
        top, bottom = a, f"({b} * {10 ** -shift})"
    q = half_up_div(top, f"nullif({bottom}, 0)")
    if scale == 0:
        return f"CAST({q} AS DECIMAL(38,0))"
    return f"(CAST({q} AS DECIMAL(35,0)) * CAST({10.0 ** -scale:.{scale}f} AS DECIMAL({scale + 1},{scale})))"
