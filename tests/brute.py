"""Straightforward single-machine versions of the statistics, used only to
check the distributed operators on small inputs."""

from __future__ import annotations

import math

import numpy as np


def betainc(a: float, b: float, x: float) -> float:
    """Regularised incomplete beta I_x(a, b) by Lentz's continued fraction."""
    if x <= 0:
        return 0.0
    if x >= 1:
        return 1.0
    if x > (a + 1) / (a + b + 2):
        return 1.0 - betainc(b, a, 1 - x)
    lbeta = math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b)
    front = math.exp(math.log(x) * a + math.log(1 - x) * b + lbeta) / a
    tiny = 1e-300
    f, c, d = 1.0, 1.0, 0.0
    for i in range(0, 2000):
        m = i // 2
        if i == 0:
            num = 1.0
        elif i % 2 == 0:
            num = (m * (b - m) * x) / ((a + 2 * m - 1) * (a + 2 * m))
        else:
            num = -((a + m) * (a + b + m) * x) / ((a + 2 * m) * (a + 2 * m + 1))
        d = 1 + num * d
        d = tiny if abs(d) < tiny else d
        d = 1 / d
        c = 1 + num / c
        c = tiny if abs(c) < tiny else c
        cd = c * d
        f *= cd
        if abs(1 - cd) < 1e-15:
            break
    return front * (f - 1)


def t_two_sided(t: float, df: float) -> float:
    return betainc(df / 2, 0.5, df / (df + t * t))


def linregress(x, y):
    x, y = np.asarray(x, float), np.asarray(y, float)
    n = len(x)
    mx, my = x.mean(), y.mean()
    sxx, syy, sxy = ((x - mx) ** 2).sum(), ((y - my) ** 2).sum(), ((x - mx) * (y - my)).sum()
    slope = sxy / sxx
    r = 0.0 if syy == 0 else max(-1.0, min(1.0, sxy / math.sqrt(sxx * syy)))
    df = n - 2
    p = betainc(df / 2, 0.5, 1 - r * r)
    se = math.sqrt((1 - r * r) * syy / sxx / df)
    return slope, my - slope * mx, r, p, se


def ttest_pooled(a, b):
    a, b = np.asarray(a, float), np.asarray(b, float)
    n1, n2 = len(a), len(b)
    df = n1 + n2 - 2
    sp = ((n1 - 1) * a.var(ddof=1) + (n2 - 1) * b.var(ddof=1)) / df
    t = (a.mean() - b.mean()) / math.sqrt(sp * (1 / n1 + 1 / n2))
    return t, t_two_sided(t, df)


def normaltest(x):
    x = np.asarray(x, float)
    n = len(x)
    d = x - x.mean()
    m2, m3, m4 = (d ** 2).mean(), (d ** 3).mean(), (d ** 4).mean()
    g1 = m3 / m2 ** 1.5
    b2 = m4 / m2 ** 2
    y = g1 * math.sqrt((n + 1) * (n + 3) / (6.0 * (n - 2)))
    beta2 = 3.0 * (n * n + 27 * n - 70) * (n + 1) * (n + 3) / ((n - 2.0) * (n + 5) * (n + 7) * (n + 9))
    w2 = -1 + math.sqrt(2 * (beta2 - 1))
    delta = 1 / math.sqrt(0.5 * math.log(w2))
    alpha = math.sqrt(2.0 / (w2 - 1))
    z1 = delta * math.log(y / alpha + math.sqrt((y / alpha) ** 2 + 1))
    e = 3.0 * (n - 1) / (n + 1)
    varb2 = 24.0 * n * (n - 2) * (n - 3) / ((n + 1) * (n + 1.0) * (n + 3) * (n + 5))
    xk = (b2 - e) / math.sqrt(varb2)
    sb1 = 6.0 * (n * n - 5 * n + 2) / ((n + 7) * (n + 9)) * math.sqrt(6.0 * (n + 3) * (n + 5) / (n * (n - 2) * (n - 3)))
    aa = 6.0 + 8.0 / sb1 * (2.0 / sb1 + math.sqrt(1 + 4.0 / sb1 ** 2))
    term1 = 1 - 2 / (9.0 * aa)
    denom = 1 + xk * math.sqrt(2 / (aa - 4.0))
    term2 = math.copysign(abs((1 - 2.0 / aa) / denom) ** (1 / 3.0), denom)
    z2 = (term1 - term2) / math.sqrt(2 / (9.0 * aa))
    k2 = z1 * z1 + z2 * z2
    return g1, b2, math.exp(-k2 / 2)


def lowess(x, y, frac=2.0 / 3.0, iterations=3):
    """Direct O(n^2) LOWESS with the same edge rules as the operator."""
    x, y = np.asarray(x, float), np.asarray(y, float)
    n = len(x)
    k = min(n, max(2, int(math.floor(frac * n + 1e-10))))
    rho = np.ones(n)
    fitted = np.zeros(n)
    for it in range(iterations + 1):
        for i in range(n):
            d = np.abs(x - x[i])
            h = np.sort(d)[k - 1]
            if h == 0:
                w = np.where(d == 0, rho, 0.0)
            else:
                w = np.where(d < h, rho * (1 - (d / h) ** 3) ** 3, 0.0)
            if (w > 1e-12).sum() < 2:
                fitted[i] = y[i]
                continue
            u = x - x[i]
            sw = w.sum()
            mu, my = (w * u).sum() / sw, (w * y).sum() / sw
            var = (w * u * u).sum() / sw - mu * mu
            if var <= 1e-12:
                fitted[i] = my
            else:
                cov = (w * u * y).sum() / sw - mu * my
                fitted[i] = my - cov / var * mu
        if it < iterations:
            e = y - fitted
            s = np.median(np.abs(e))
            if s == 0:
                rho = np.where(e == 0, 1.0, 0.0)
            else:
                rho = np.where(np.abs(e) < 6 * s, (1 - (e / (6 * s)) ** 2) ** 2, 0.0)
    return fitted
