"""Closed-form statistical expressions over aggregated moments.

The Student t tail uses the regularised incomplete beta function from Apache
Commons Math, which ships with Spark, through ``reflect``: it runs in the JVM,
with no Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def regularized_beta(z: Column, a: Column, b: Column) -> Column:
    """I_z(a, b); NULL when any argument is NULL."""
    call = F.call_function(
        "reflect",
        F.lit("org.apache.commons.math3.special.Beta"),
        F.lit("regularizedBeta"),
        z.cast("double"), a.cast("double"), b.cast("double"))
    return F.when(z.isNotNull() & a.isNotNull() & b.isNotNull(), call.cast("double"))


def student_t_two_sided_p(t: Column, df: Column) -> Column:
    """Two-sided p-value of a Student t statistic: I_{df/(df+t^2)}(df/2, 1/2)."""
    z = F.try_divide(df, df + t * t)
    return F.when(df > 0, regularized_beta(z, df / 2.0, F.lit(0.5)))


def two_sided_p_from_r(r: Column, df: Column) -> Column:
    """Two-sided p-value of a regression slope from its correlation r.

    With t = r * sqrt(df / (1 - r^2)), df / (df + t^2) equals 1 - r^2, so a
    perfect fit gives p = 0 without dividing by zero.
    """
    return F.when(df > 0, regularized_beta(F.lit(1.0) - r * r, df / 2.0, F.lit(0.5)))


def normality_p(n: Column, g1: Column, b2: Column) -> Column:
    """D'Agostino-Pearson K^2 omnibus p-value from the sample size, the
    population skewness g1 and the population kurtosis b2 (3 for a normal
    law). NULL for n < 8 or missing moments.

    The skewness part follows D'Agostino (1970), the kurtosis part Anscombe
    and Glynn (1983), combined as in D'Agostino, Belanger and D'Agostino
    (1990); K^2 is chi-squared with two degrees of freedom.
    """
    n = F.when(n >= 8, n.cast("double"))
    y = g1 * F.sqrt((n + 1) * (n + 3) / (6.0 * (n - 2)))
    beta2 = (3.0 * (n * n + 27 * n - 70) * (n + 1) * (n + 3)
             / ((n - 2) * (n + 5) * (n + 7) * (n + 9)))
    w2 = F.sqrt(2.0 * (beta2 - 1)) - 1
    z1 = F.asinh(y * F.sqrt((w2 - 1) / 2.0)) / F.sqrt(F.log(w2) / 2.0)

    mean_b2 = 3.0 * (n - 1) / (n + 1)
    var_b2 = 24.0 * n * (n - 2) * (n - 3) / ((n + 1) ** 2 * (n + 3) * (n + 5))
    x = (b2 - mean_b2) / F.sqrt(var_b2)
    sqrt_beta1 = (6.0 * (n * n - 5 * n + 2) / ((n + 7) * (n + 9))
                  * F.sqrt(6.0 * (n + 3) * (n + 5) / (n * (n - 2) * (n - 3))))
    a = 6.0 + 8.0 / sqrt_beta1 * (2.0 / sqrt_beta1 + F.sqrt(1 + 4.0 / sqrt_beta1 ** 2))
    term1 = 1 - 2.0 / (9.0 * a)
    denom = 1 + x * F.sqrt(2.0 / (a - 4.0))
    term2 = F.cbrt(F.try_divide(1 - 2.0 / a, denom))
    z2 = (term1 - term2) / F.sqrt(2.0 / (9.0 * a))
    k2 = z1 * z1 + z2 * z2
    return F.when(n.isNotNull() & g1.isNotNull() & b2.isNotNull() & (denom != 0),
                  F.exp(-k2 / 2.0))
