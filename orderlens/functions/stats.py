"""Statistical helpers.

Column expressions (Wilson interval) run inside Spark. The distribution functions below are plain
Python on scalars; they are applied with ``mapInPandas`` to test-result tables that hold one row
per test (tens of rows), never to order rows.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

# Two-sided 95% normal quantile.
Z_95 = 1.959963984540054


def wilson_bounds(successes: Column, total: Column, z: float = Z_95) -> tuple[Column, Column]:
    """Wilson score interval for successes/total, clamped to [0, 1]; null when total is 0."""
    n = total.cast("double")
    p = F.try_divide(successes.cast("double"), n)
    z2 = z * z
    denom = F.lit(1.0) + F.lit(z2) / n
    centre = (p + F.lit(z2) / (F.lit(2.0) * n)) / denom
    margin = F.lit(z) * F.sqrt(p * (F.lit(1.0) - p) / n + F.lit(z2) / (F.lit(4.0) * n * n)) / denom
    valid = total > 0
    return (F.when(valid, F.greatest(F.lit(0.0), centre - margin)),
            F.when(valid, F.least(F.lit(1.0), centre + margin)))


# ---------------------------------------------------------------- scalar distribution functions

def chi2_sf(x: float, dof: float) -> float:
    """Upper tail P(X > x) of the chi-square distribution with a whole number of degrees of freedom.

    With whole degrees of freedom the tail is a finite sum of positive terms (x/2)^s e^(-x/2) / Gamma(s+1):
    s = 0, 1, 2, ... for even ones; s = 1/2, 3/2, ... and the tail for one degree for odd ones.
    """
    if x is None or dof is None or math.isnan(x) or math.isnan(dof) or dof <= 0:
        return float("nan")
    if dof != int(dof):
        raise ValueError(f"degrees of freedom must be a whole number, not {dof}")
    if x <= 0:
        return 1.0
    half, odd = x / 2.0, int(dof) % 2
    powers = np.arange(int(dof) // 2) + odd / 2.0
    terms = [math.exp(s * math.log(half) - half - math.lgamma(s + 1.0)) for s in powers]
    return min(1.0, math.fsum(terms) + (math.erfc(math.sqrt(half)) if odd else 0.0))


# Nodes and weights on [0, 1] of a Gauss-Legendre rule repeated on 40 equal parts.
_NODES, _WEIGHTS = np.polynomial.legendre.leggauss(16)
_NODES = ((np.arange(40)[:, None] + (_NODES + 1.0) / 2.0) / 40.0).ravel()
_WEIGHTS = np.tile(_WEIGHTS / 80.0, 40)


def _t_tail(t: float, dof: float) -> float:
    """Integral of the unscaled density (1 + x^2/dof)^(-(dof+1)/2) from t >= 0 to infinity, over sqrt(dof).

    With x = sqrt(dof) sinh(y) the integrand is cosh(y)^-dof, which falls at least like e^(-dof y) once y is
    large. Integration ends where it is below e^-45 of its first value.
    """
    start = math.asinh(t / math.sqrt(dof))
    if dof < 1.0:
        end = start + 45.0 / dof + math.log(2.0)
    else:
        end = math.asinh(math.sqrt(math.expm1(90.0 / dof) + math.exp(90.0 / dof) * t * t / dof))
    y = start + (end - start) * _NODES
    log_cosh = np.where(y < 1.0, np.log1p(2.0 * np.sinh(np.minimum(y, 1.0) / 2.0) ** 2), y + np.log1p(np.exp(-2.0 * y)) - math.log(2.0))
    return (end - start) * float(_WEIGHTS @ np.exp(-dof * log_cosh))


def t_two_sided_p(t: float, dof: float) -> float:
    """Two-sided p-value of Student's t with (possibly fractional) ``dof``: the share of the density beyond -t and t."""
    if t is None or dof is None or math.isnan(t) or math.isnan(dof) or dof <= 0:
        return float("nan")
    if math.isinf(t):
        return 0.0
    return _t_tail(abs(t), dof) / _t_tail(0.0, dof)


def t_quantile(prob: float, dof: float) -> float:
    """Quantile of Student's t for prob in (0.5, 1), by Newton steps on the tail.

    The tail falls and is convex for t > 0, so steps from 0 approach the quantile from below and never pass it.
    """
    if dof is None or math.isnan(dof) or dof <= 0:
        return float("nan")
    whole = _t_tail(0.0, dof)
    wanted = 2.0 * (1.0 - prob) * whole
    t = 0.0
    for _ in range(500):
        density = math.exp(-(dof + 1.0) / 2.0 * math.log1p(t * t / dof)) / math.sqrt(dof)
        step = (_t_tail(t, dof) - wanted) / density
        t += step
        if step <= 1e-14 * t:
            break
    return t
