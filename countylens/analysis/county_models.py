"""The analysis stage: do a county's racial makeup, vote and urbanicity explain its wage-adjusted lending?

The *baseline* model has classical errors. Its residuals have unequal variance, and the black and white
shares are collinear, so the *robust* model trades the former for job growth and uses HC3 errors.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from countylens import sqltext
from countylens.analysis.exploration import LOG_TARGET, completeness
from countylens.frames import records_to_df, run_concurrently, create_small_df
from countylens.operators.distribution import BoxPlot, box_plot, histogram, normal_qq
from countylens.operators.relational import union_batches
from countylens.plans.layers import publish_source, published_features
from countylens.plans.models import county_features
from countylens.regression import diagnostics, inference
from countylens.regression.covariance import Covariance, classical, hc3
from countylens.regression.design import Factor, Model
from countylens.regression.ols import fit_ols
from countylens.sinks.warehouse import Warehouse
from countylens.workspace import Outputs, checkpoint


def _build_county_model(*predictors: str) -> Model:
    return Model(
        LOG_TARGET,
        {name: name for name in predictors},
        [Factor("urbanicity", base="urban")],
    )


BASELINE = _build_county_model(
    "black_pop_share",
    "white_pop_share",
    "asian_pop_share",
    "hispanic_share",
    "republican_share",
)
ROBUST = _build_county_model(
    "yoy_job_change_pct",
    "white_pop_share",
    "asian_pop_share",
    "hispanic_share",
    "republican_share",
)
MODELS = {"baseline": (BASELINE, classical), "robust": (ROBUST, hc3)}

# The columns that name a feature row, and the order in which serial correlation is tested.
ROW_ORDER = ("state", "county", "loan_amount")


class CountyStudy:
    """One of ``MODELS`` fitted to the county features, with its result tables.

    Rows that lack a value the model uses are left out. All tables are empty unless more rows remain than terms.
    """

    def __init__(self, features: DataFrame, name: str):
        model, self._estimate_covariance = MODELS[name]
        self.spark = features.sparkSession
        self.fit = fit_ols(features, model)
        self.is_fitted = self.fit.df_resid > 0
        self.delivered: dict[str, DataFrame] = {}

    @cached_property
    def covariance(self) -> Covariance:
        """The covariance of the coefficients, of the model's kind."""
        return self._estimate_covariance(self.fit)

    def coefficients(self) -> DataFrame:
        """Each term's coefficient with its standard error, test and 95% interval."""
        return inference.coefficient_table(self.fit, self.covariance)

    def summary(self) -> DataFrame:
        """Goodness of fit, information criteria, the test of all slopes, and conditioning."""
        rows = []
        if self.is_fitted:
            *measures, condition_number = inference.fit_statistics(self.fit)
            slopes = inference.wald_test(self.fit, self.covariance)
            rows.append((*measures, slopes.f_stat, slopes.p, condition_number))
        schema = """n BIGINT, df_model BIGINT, df_resid BIGINT, r2 DOUBLE, adj_r2 DOUBLE, log_likelihood DOUBLE,
                    aic DOUBLE, bic DOUBLE, f_stat DOUBLE, f_p DOUBLE, condition_number DOUBLE"""
        return create_small_df(self.spark, rows, schema)

    def variance_inflation(self) -> DataFrame:
        """The variance inflation factor of each term."""
        factors = inference.variance_inflation(self.fit) if self.is_fitted else []
        return records_to_df(self.spark, inference.Inflation, factors)

    def assumptions(self) -> DataFrame:
        """Tests of the residuals for unequal variance, non-normality and serial correlation."""
        rows = []
        if self.is_fitted:
            variance = diagnostics.breusch_pagan(self.fit)
            n, *shape = diagnostics.residual_normality(self.fit)
            serial = diagnostics.durbin_watson(self.fit, ROW_ORDER)
            rows.append((n, variance.bp_stat, variance.p, *shape, serial.durbin_watson))
        schema = """n BIGINT, bp_stat DOUBLE, bp_p DOUBLE, skew DOUBLE, kurtosis DOUBLE, jarque_bera DOUBLE,
                    jb_p DOUBLE, omnibus DOUBLE, omnibus_p DOUBLE, durbin_watson DOUBLE"""
        return create_small_df(self.spark, rows, schema)

    def residuals(self) -> DataFrame:
        """Each county's fitted value and residual: who got more or less than predicted."""
        return self.fit.residuals(*ROW_ORDER).filter(str(self.is_fitted))

    def residual_histogram(self) -> DataFrame:
        """The density of the residuals in 50 bins."""
        return histogram(self.residuals(), "residual")

    def residual_qq(self) -> DataFrame:
        """The sorted residuals against normal quantiles."""
        return normal_qq(self.residuals(), "residual")

    def residual_box(self) -> BoxPlot:
        """Quartiles and whiskers of the residuals, and the outlying counties."""
        return box_plot(
            self.residuals(), "residual", self.fit.n if self.is_fitted else 0
        )

    def write_tables(self, outputs: Outputs) -> None:
        """Deliver the coefficients and the tables by which the model is judged, each under the name of its method."""

        def write(method: Callable[[], DataFrame | BoxPlot]) -> None:
            table = method()
            if isinstance(table, BoxPlot):
                outputs.write("residual_outliers", table.outliers)
                table = table.summary
            self.delivered[method.__name__] = outputs.write(method.__name__, table)

        plots = (
            self.residual_qq,
            self.residual_box,
            self.residual_histogram,
            self.residuals,
        )
        checks = (self.summary, self.variance_inflation, self.assumptions, *plots)
        run_concurrently(self.spark, write, (self.coefficients, *checks))


def analyze(
    warehouse: Warehouse, name: str, output: str | None = None, strict: bool = False
) -> CountyStudy:
    """Fit one of ``MODELS`` to the gold view, and write its tables to a new folder under ``output``.

    Incomplete rows are reported first; with ``strict`` they raise ``IncompleteRowsError`` and nothing is fitted.
    """
    features = checkpoint(published_features(warehouse))
    outputs = Outputs(warehouse.spark, f"{name}_model", output)
    outputs.write("completeness", completeness(features, strict))
    study = CountyStudy(features, name)
    study.write_tables(outputs)
    return study


def baseline_model(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    strict: bool = False,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Publish the layers of a source, analyze the baseline model and return its coefficients."""
    return analyze(
        publish_source(spark, source, warehouse), "baseline", output, strict
    ).coefficients()


def robust_model(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    strict: bool = False,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Publish the layers of a source, analyze the robust model and return its coefficients."""
    return analyze(
        publish_source(spark, source, warehouse), "robust", output, strict
    ).coefficients()


def _compare_models(
    spark: SparkSession, source: str, table: Callable[[CountyStudy], DataFrame]
) -> DataFrame:
    features = checkpoint(county_features(spark, source))

    def labelled(name: str) -> DataFrame:
        return table(CountyStudy(features, name)).selectExpr(
            f"{sqltext.string(name)} AS model", "*"
        )

    return union_batches(run_concurrently(spark, labelled, MODELS))


def county_model_summary(spark: SparkSession, source: str) -> DataFrame:
    """Both county models by fit, information criteria, overall significance and conditioning."""
    return _compare_models(spark, source, CountyStudy.summary)


def county_model_vif(spark: SparkSession, source: str) -> DataFrame:
    """The variance inflation factor of every term of both county models."""
    return _compare_models(spark, source, CountyStudy.variance_inflation)


def county_model_assumptions(spark: SparkSession, source: str) -> DataFrame:
    """The Breusch-Pagan, Jarque-Bera and Durbin-Watson tests of both county models."""
    return _compare_models(spark, source, CountyStudy.assumptions).drop(
        "omnibus", "omnibus_p"
    )


def county_model_residuals(spark: SparkSession, source: str) -> DataFrame:
    """Each county's fitted value and residual under both models."""
    return _compare_models(spark, source, CountyStudy.residuals)


def county_model_histogram(spark: SparkSession, source: str) -> DataFrame:
    """The 50-bin density of the residuals of both county models."""
    return _compare_models(spark, source, CountyStudy.residual_histogram)


def county_model_qq(spark: SparkSession, source: str) -> DataFrame:
    """The sorted residuals of both county models against normal quantiles."""
    return _compare_models(spark, source, CountyStudy.residual_qq)


def county_model_box(spark: SparkSession, source: str) -> DataFrame:
    """Quartiles, whiskers and outlier counts of the residuals of both county models."""
    return _compare_models(spark, source, lambda study: study.residual_box().summary)
