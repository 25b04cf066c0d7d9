"""Regression of loan size on reported jobs, with model diagnostics.

Each job fits the model in a single scan of four columns; most need one additional scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from countylens.frames import records_to_df, create_small_df
from countylens.operators.distribution import (
    approximate_qq,
    binned_scatter,
    box_plot,
    histogram,
    normal_qq,
)
from countylens.regression import diagnostics, inference
from countylens.regression.covariance import classical, hc3
from countylens.regression.design import Factor, Model, build_design_matrix
from countylens.regression.huber import fit_huber
from countylens.regression.ols import OlsFit, fit_ols
from countylens.regression.resampling import bootstrap_coefficients, cross_validate
from countylens.sources.tables import Tables
from countylens.workspace import Outputs

LOAN_SIZE = Model(
    label="ln(current_approval_amount)",
    numeric={"ln_jobs": "ln(jobs_reported)", "term_months": "term_months"},
    factors=[Factor("business_type", prefix="type=", base="Corporation")],
    where="current_approval_amount > 0 AND jobs_reported > 0",
)


def fit_loan_size(spark: SparkSession, source: str) -> OlsFit:
    """Fit an OLS regression of log amount on log jobs, loan term and business type over all valid loan rows."""
    return fit_ols(Tables(spark, source)["loans"], LOAN_SIZE)


def loan_design_matrix(spark: SparkSession, source: str) -> DataFrame:
    """Return the label and feature array of each valid loan row. Term names are in the array column's metadata."""
    return build_design_matrix(
        Tables(spark, source)["loans"], LOAN_SIZE, keep=["loan_number", "filename"]
    ).rows


def loan_ols_coefficients(spark: SparkSession, source: str) -> DataFrame:
    """Return the coefficients with classical standard errors, t-tests and confidence intervals."""
    fit = fit_loan_size(spark, source)
    return inference.coefficient_table(fit, classical(fit))


def loan_ols_hc3(spark: SparkSession, source: str) -> DataFrame:
    """Return the coefficients with heteroskedasticity-robust (HC3) standard errors."""
    fit = fit_loan_size(spark, source)
    return inference.coefficient_table(fit, hc3(fit))


def loan_fit_statistics(spark: SparkSession, source: str) -> DataFrame:
    """Return goodness-of-fit statistics and the condition number of the design matrix."""
    fit = fit_loan_size(spark, source)
    return records_to_df(
        spark,
        inference.FitStatistics,
        [inference.fit_statistics(fit)] if fit.df_resid > 0 else [],
    )


def loan_slope_tests(spark: SparkSession, source: str) -> DataFrame:
    """Run joint Wald tests on all slopes and on the business type terms, under classical and HC3 covariance."""
    fit = fit_loan_size(spark, source)
    hypotheses = {
        "all_slopes": None,
        "business_type": list(fit.design.positions[0].values()),
    }
    covariances = [classical(fit), hc3(fit)] if fit.n > len(fit.terms) else []
    test_results = [
        (
            hypothesis,
            covariance.kind,
            *inference.wald_test(fit, covariance, term_indices),
        )
        for hypothesis, term_indices in hypotheses.items()
        for covariance in covariances
    ]
    return records_to_df(
        spark, inference.WaldTest, test_results, labels=["hypothesis", "cov_type"]
    )


def loan_variance_inflation(spark: SparkSession, source: str) -> DataFrame:
    """Return the variance inflation factor (VIF) of each term."""
    return records_to_df(
        spark,
        inference.Inflation,
        inference.variance_inflation(fit_loan_size(spark, source)),
    )


def loan_residuals(spark: SparkSession, source: str) -> DataFrame:
    """Return the fitted value, residual and leverage of each valid loan row."""
    return fit_loan_size(spark, source).residuals(
        "loan_number", "filename", leverage=True
    )


def loan_breusch_pagan(spark: SparkSession, source: str) -> DataFrame:
    """Run the Breusch-Pagan test for heteroskedasticity."""
    fit = fit_loan_size(spark, source)
    return records_to_df(
        spark,
        diagnostics.BreuschPagan,
        [diagnostics.breusch_pagan(fit)] if fit.df_resid > 0 else [],
    )


def loan_residual_normality(spark: SparkSession, source: str) -> DataFrame:
    """Test the residuals for normality using skewness and kurtosis."""
    return records_to_df(
        spark,
        diagnostics.Normality,
        [diagnostics.residual_normality(fit_loan_size(spark, source))],
    )


def loan_durbin_watson(spark: SparkSession, source: str) -> DataFrame:
    """Run the Durbin-Watson test for serial correlation on residuals ordered by approval date."""
    test_result = diagnostics.durbin_watson(
        fit_loan_size(spark, source), ["date_approved", "loan_number", "filename"]
    )
    return records_to_df(spark, diagnostics.DurbinWatson, [test_result])


def loan_residual_histogram(spark: SparkSession, source: str) -> DataFrame:
    """Return a 50-bin density histogram of the residuals."""
    return histogram(fit_loan_size(spark, source).residuals(), "residual")


def loan_residuals_by_fitted(spark: SparkSession, source: str) -> DataFrame:
    """Return the residual mean and spread in 50 fitted-value bins, to reveal nonlinearity and heteroskedasticity."""
    return binned_scatter(
        fit_loan_size(spark, source).residuals(), "fitted", "residual"
    )


def loan_residual_qq(spark: SparkSession, source: str) -> DataFrame:
    """Return normal Q-Q plot data with one row per residual."""
    return normal_qq(fit_loan_size(spark, source).residuals(), "residual")


def approx_residual_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Return a Q-Q table of 99 approximate percentiles, for data too large to sort and plot."""
    return approximate_qq(fit_loan_size(spark, source).residuals(), "residual")


def loan_residual_box(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Return exact residual quartiles, whiskers and outlier counts, and write the outlier loans."""
    fit = fit_loan_size(spark, source)
    box = box_plot(fit.residuals("loan_number", "filename"), "residual", fit.n)
    Outputs(spark, "loan_residual_box", output).write("outliers", box.outliers)
    return box.summary


def loan_huber_regression(spark: SparkSession, source: str) -> DataFrame:
    """Return the coefficients of a Huber regression, which limits the influence of outlier loans."""
    fit = fit_loan_size(spark, source)
    huber_fit = fit_huber(fit)
    rows = (
        [
            (term, coef, huber_fit.threshold)
            for term, coef in zip(fit.terms, huber_fit.coef)
        ]
        if huber_fit
        else []
    )
    return create_small_df(spark, rows, "term STRING, coef DOUBLE, threshold DOUBLE")


def loan_bootstrap_errors(
    spark: SparkSession, source: str, resamples: int = 200
) -> DataFrame:
    """Compute bootstrap standard errors, which assume neither normal nor homoskedastic residuals."""
    fit = fit_loan_size(spark, source)
    rows = (
        zip(
            fit.terms,
            fit.coef,
            bootstrap_coefficients(fit, resamples).std(axis=0, ddof=1),
        )
        if fit.full_rank
        else []
    )
    return create_small_df(spark, rows, "term STRING, coef DOUBLE, boot_std_err DOUBLE")


def loan_cross_validation(
    spark: SparkSession, source: str, folds: int = 5
) -> DataFrame:
    """Compute out-of-sample errors by k-fold cross-validation. All rows of a loan share a fold to prevent leakage."""
    return cross_validate(
        Tables(spark, source)["loans"], LOAN_SIZE, f"pmod(loan_number, {folds})"
    )
