"""Statistical column expressions.

Spark runs with ANSI mode on, where ``corr`` raises on a constant column.  The
correlation here is built from the regression moments instead, so a constant
side gives NULL and NULLs drop out pair by pair.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf


def safe_corr(y: Column, x: Column) -> Column:
    """Pearson r over rows where both sides are non-null; NULL if undefined."""
    sxx = F.regr_sxx(y, x)
    syy = F.regr_syy(y, x)
    sxy = F.regr_sxy(y, x)
    r = F.try_divide(sxy, F.sqrt(sxx * syy))
    # Rounding can push |r| a hair past 1; clamp it back.
    return F.when((sxx > 0) & (syy > 0), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)))


def counted_corr(y: Column, x: Column, count: Column) -> Column:
    """Pearson r over distinct pairs that each stand for ``count`` rows; NULL
    if there is no pair or a side is constant."""
    n = F.sum(count)

    def moment(a: Column, b: Column) -> Column:
        return F.sum(count * a * b) - F.try_divide(F.sum(count * a) * F.sum(count * b), n)

    varies = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    r = F.try_divide(moment(x, y), F.sqrt(moment(x, x)) * F.sqrt(moment(y, y)))
    return F.when(varies, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)))


def corrected_skew(m: Column, skew_pop: Column, std_pop: Column) -> Column:
    """Bias-corrected sample skewness from the population form.

    Defined for more than three values; a constant column has skew 0.
    """
    factor = F.sqrt(m * (m - 1)) / (m - 2)
    return F.when(m <= 3, None).when(std_pop == 0, F.lit(0.0)).otherwise(skew_pop * factor)


def _betacf(a: float, b: float, x: float) -> float:
    """Continued fraction of the incomplete beta function (modified Lentz)."""
    tiny = 1e-300
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c, d = 1.0, 1.0 - qab * x / qap
    d = tiny if abs(d) < tiny else d
    d = 1.0 / d
    h = d
    for m in range(1, 400):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = tiny if abs(d) < tiny else d
        c = 1.0 + aa / c
        c = tiny if abs(c) < tiny else c
        d = 1.0 / d
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = tiny if abs(d) < tiny else d
        c = 1.0 + aa / c
        c = tiny if abs(c) < tiny else c
        d = 1.0 / d
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < 1e-15:
            break
    return h


def regularized_beta(a: float, b: float, x: float) -> float:
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    ln_front = math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b) + a * math.log(x) + b * math.log1p(-x)
    front = math.exp(ln_front)
    if x < (a + 1.0) / (a + b + 2.0):
        return front * _betacf(a, b, x) / a
    return 1.0 - front * _betacf(b, a, 1.0 - x) / b


def t_two_sided_p(t: float, dof: float) -> float:
    """Two-sided tail probability of Student's t with ``dof`` degrees of freedom."""
    if t is None or dof is None or dof <= 0 or math.isnan(t):
        return float("nan")
    if math.isinf(t):
        return 0.0
    return regularized_beta(dof / 2.0, 0.5, dof / (dof + t * t))


# Python workers may not have this package installed; ship the UDF's code
# with it instead of a reference to this module.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@pandas_udf(T.DoubleType())
def t_test_p_value(t: pd.Series, dof: pd.Series) -> pd.Series:
    """Vectorised wrapper of :func:`t_two_sided_p` for aggregated rows."""
    out = np.full(len(t), np.nan)
    for i, (tv, dv) in enumerate(zip(t.to_numpy(dtype=float), dof.to_numpy(dtype=float))):
        if not (np.isnan(tv) or np.isnan(dv)):
            out[i] = t_two_sided_p(float(tv), float(dv))
    return pd.Series(out)


def correlation_test(m: Column, r: Column, r_name: str = "r") -> list[Column]:
    """Columns m, r, t, p, significant for a correlation over ``m`` pairs.

    t = r sqrt((m - 2) / (1 - r^2)); p is its two-sided Student-t tail with
    m - 2 degrees of freedom.  Everything but m is NULL when m < 3 or r is
    undefined; when |r| = 1, t is NULL and p is 0.
    """
    ok = (m >= 3) & r.isNotNull()
    perfect = F.abs(r) >= 1.0
    r_out = F.when(ok, r)
    t = F.when(ok & ~perfect, r * F.sqrt((m - 2) / (1 - r * r)))
    p_raw = t_test_p_value(t, (m - 2).cast("double"))
    p = F.when(ok & perfect, F.lit(0.0)).when(ok, F.when(~F.isnan(p_raw), p_raw))
    return [
        m.alias("m"),
        r_out.alias(r_name),
        t.alias("t"),
        p.alias("p"),
        F.when(p.isNotNull(), p < 0.05).alias("significant"),
    ]
