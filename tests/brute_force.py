"""In-memory reference implementations of the statistics, used to verify the Spark jobs."""

import math
from statistics import NormalDist

import numpy as np


def _integrate_upper_tail(log_density, start):
    """Integrate a density from ``start`` to infinity by Gauss-Legendre quadrature over intervals of doubling width."""
    nodes, weights = np.polynomial.legendre.leggauss(40)
    edges = start + np.concatenate([[0], 2.0 ** np.arange(-30, 90)])
    half_widths = np.diff(edges)[:, None] / 2
    return float(
        np.sum(
            half_widths
            * weights
            * np.exp(log_density(edges[:-1, None] + half_widths * (nodes + 1)))
        )
    )


def f_sf(statistic, d1, d2):
    log_norm = (
        math.lgamma((d1 + d2) / 2)
        - math.lgamma(d1 / 2)
        - math.lgamma(d2 / 2)
        + d1 / 2 * math.log(d1 / d2)
    )
    return _integrate_upper_tail(
        lambda x: log_norm
        + (d1 / 2 - 1) * np.log(x)
        - (d1 + d2) / 2 * np.log1p(d1 * x / d2),
        statistic,
    )


def chi_squared_sf(statistic, dof):
    log_norm = -math.lgamma(dof / 2) - dof / 2 * math.log(2)
    return _integrate_upper_tail(
        lambda x: log_norm + (dof / 2 - 1) * np.log(x) - x / 2, statistic
    )


def t_critical(dof):
    low, high = 1.0, 20.0
    for _ in range(50):
        mid = (low + high) / 2
        low, high = (mid, high) if f_sf(mid**2, 1, dof) > 0.05 else (low, mid)
    return low


def dummy_encode(values, prefix="", base=None):
    """Return an indicator column for each level except ``base``, which defaults to the smallest level."""
    levels = sorted(set(values))
    encoded_levels = (
        levels[1:] if base is None else [level for level in levels if level != base]
    )
    return {
        prefix + level: (np.asarray(values) == level) * 1.0 for level in encoded_levels
    }


class Ols:
    """Ordinary least squares using the pseudo-inverse of the full design matrix."""

    def __init__(self, label, columns):
        self.terms = ["intercept", *columns]
        self.y = np.asarray(label, dtype=float)
        self.x = np.column_stack([np.ones(len(self.y)), *columns.values()]).astype(
            float
        )
        self.solver = np.linalg.pinv(self.x, rcond=1e-11)
        self.n, self.k = len(self.y), int(np.linalg.matrix_rank(self.x))
        self.coef = self.solver @ self.y
        self.fitted = self.x @ self.coef
        self.residual = self.y - self.fitted
        self.leverage = np.einsum("ij,ji->i", self.x, self.solver)
        self.ssr = float(self.residual @ self.residual)
        self.r2 = 1 - self.ssr / (self.n * self.y.var())

    def classical(self):
        return self.solver @ self.solver.T * self.ssr / (self.n - self.k)

    def sandwich(self, residuals):
        return (self.solver * residuals**2) @ self.solver.T

    def hc3(self):
        return self.sandwich(self.residual / (1 - self.leverage))

    def coefficient_rows(self, robust):
        dof = self.n - self.k
        critical_value = NormalDist().inv_cdf(0.975) if robust else t_critical(dof)
        rows = []
        for term, coef, std_err in zip(
            self.terms,
            self.coef,
            np.diag(self.hc3() if robust else self.classical()) ** 0.5,
        ):
            statistic = coef / std_err
            p_value = (
                chi_squared_sf(statistic**2, 1)
                if robust
                else f_sf(statistic**2, 1, dof)
            )
            rows.append(
                (
                    term,
                    coef,
                    std_err,
                    statistic,
                    p_value,
                    coef - critical_value * std_err,
                    coef + critical_value * std_err,
                )
            )
        return rows

    def statistics(self):
        n, k = self.n, self.k
        log_likelihood = sum(
            math.log(NormalDist(0, math.sqrt(self.ssr / n)).pdf(resid))
            for resid in self.residual
        )
        adjusted_r2 = 1 - self.ssr / (n - k) / self.y.var(ddof=1)
        aic_bic = 2 * k - 2 * log_likelihood, k * math.log(n) - 2 * log_likelihood
        return (
            n,
            k - 1,
            n - k,
            self.r2,
            adjusted_r2,
            log_likelihood,
            *aic_bic,
            np.linalg.cond(self.x),
        )

    def wald(self, covariance, start=1):
        coef = self.coef[start:]
        statistic = coef @ np.linalg.solve(covariance[start:, start:], coef) / len(coef)
        return (
            statistic,
            len(coef),
            self.n - self.k,
            f_sf(statistic, len(coef), self.n - self.k),
        )

    def inflation_rows(self):
        rows = []
        for i, term in enumerate(self.terms):
            column = self.x[:, i]
            other_columns = np.delete(self.x, i, axis=1)
            resid = (
                column
                - other_columns @ np.linalg.lstsq(other_columns, column, rcond=1e-11)[0]
            )
            total_ss = self.n * (column.var() if i else 1)
            rows.append(
                (
                    term,
                    (
                        total_ss / (resid @ resid)
                        if resid @ resid > 1e-15 * (column @ column)
                        else None
                    ),
                )
            )
        return rows

    def breusch_pagan(self):
        aux_r2 = Ols(self.residual**2, dict(enumerate(self.x.T[1:]))).r2
        return (
            self.n,
            aux_r2,
            self.n * aux_r2,
            self.k - 1,
            chi_squared_sf(self.n * aux_r2, self.k - 1),
        )

    def shape(self):
        standardised = (self.residual - self.residual.mean()) / self.residual.std()
        skew = np.mean(standardised**3)
        kurtosis = np.mean(standardised**4)
        jarque_bera = self.n * (skew**2 / 6 + (kurtosis - 3) ** 2 / 24)
        return skew, kurtosis, jarque_bera, chi_squared_sf(jarque_bera, 2)

    def omnibus(self):
        """Return the K-squared statistic and its p-value, following D'Agostino, Belanger and D'Agostino (1990)."""
        n, (skew, kurtosis, *_) = self.n, self.shape()
        y = skew * math.sqrt((n + 1) * (n + 3) / (6 * (n - 2)))
        beta2 = (
            3
            * (n * n + 27 * n - 70)
            * (n + 1)
            * (n + 3)
            / ((n - 2) * (n + 5) * (n + 7) * (n + 9))
        )
        w2 = math.sqrt(2 * (beta2 - 1)) - 1
        z1 = math.asinh(y / math.sqrt(2 / (w2 - 1))) / math.sqrt(
            math.log(math.sqrt(w2))
        )
        x = (
            (kurtosis - 3 * (n - 1) / (n + 1))
            * (n + 1)
            / math.sqrt(24 * n * (n - 2) * (n - 3) / (n + 3) / (n + 5))
        )
        beta1 = (
            216
            * (n * n - 5 * n + 2) ** 2
            * (n + 3)
            * (n + 5)
            / ((n + 7) * (n + 9)) ** 2
            / (n * (n - 2) * (n - 3))
        )
        a = 6 + 16 / beta1 + 8 * math.sqrt(beta1 + 4) / beta1
        z2 = (
            1 - 2 / (9 * a) - np.cbrt((1 - 2 / a) / (1 + x * math.sqrt(2 / (a - 4))))
        ) * math.sqrt(4.5 * a)
        return z1**2 + z2**2, chi_squared_sf(z1**2 + z2**2, 2)


def histogram_rows(values, bins=50):
    counts, edges = np.histogram(values, bins)
    densities = np.histogram(values, bins, density=True)[0]
    return list(zip(range(1, bins + 1), edges, edges[1:], counts.tolist(), densities))


def qq_rows(values):
    n, ordered = len(values), np.sort(values)
    medians = (np.arange(1, n + 1) - 0.3175) / (n + 0.365)
    medians[0], medians[-1] = 1 - 0.5 ** (1 / n), 0.5 ** (1 / n)
    quantiles = np.array([NormalDist().inv_cdf(median) for median in medians])
    return list(
        zip(
            range(1, n + 1),
            ordered,
            quantiles,
            np.polyval(np.polyfit(quantiles, ordered, 1), quantiles),
        )
    )


def box_plot_row(values):
    q1, median, q3 = np.percentile(values, [25, 50, 75])
    is_low = values < q1 - 1.5 * (q3 - q1)
    is_high = values > q3 + 1.5 * (q3 - q1)
    return (
        len(values),
        q1,
        median,
        q3,
        values[~is_low].min(),
        values[~is_high].max(),
        int(is_low.sum()),
        int(is_high.sum()),
    )


def huber(ols):
    threshold = 1.345 / 0.6745 * np.median(np.abs(ols.residual))
    coef = ols.coef
    for _ in range(300):
        weighted_xt = ols.x.T * (
            threshold / np.maximum(np.abs(ols.y - ols.x @ coef), threshold)
        )
        coef = np.linalg.solve(weighted_xt @ ols.x, weighted_xt @ ols.y)
    return coef, threshold


def components(edges):
    """Return the sorted nodes of each connected component, using breadth-first search."""
    neighbours = {}
    for a, b in edges:
        neighbours.setdefault(a, set()).add(b)
        neighbours.setdefault(b, set()).add(a)
    result = []
    while neighbours:
        visited, frontier = set(), {next(iter(neighbours))}
        while frontier:
            visited |= frontier
            frontier = (
                set().union(*(neighbours.pop(node) for node in frontier)) - visited
            )
        result.append(sorted(visited))
    return sorted(result)


def fit_county_regression(features, model_name, extra_columns=None):
    """Fit the baseline or robust county model and return the rows used along with the fit."""
    first_predictor = {"baseline": "black_pop_share", "robust": "yoy_job_change_pct"}[
        model_name
    ]
    numeric_cols = [
        first_predictor,
        "white_pop_share",
        "asian_pop_share",
        "hispanic_share",
        "republican_share",
    ]
    model_df = features[features.wage_adjusted_loan_amount > 0].dropna(
        subset=[*numeric_cols, "urbanicity"]
    )
    columns = {
        **model_df[numeric_cols],
        **dummy_encode(model_df.urbanicity, base="urban"),
        **(extra_columns or {}),
    }
    return model_df, Ols(np.log(model_df.wage_adjusted_loan_amount), columns)
