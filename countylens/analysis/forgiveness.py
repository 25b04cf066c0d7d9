"""Predict the probability of loan forgiveness from features available at approval time."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countylens.analysis.programme import IS_AT_CAP
from countylens.frames import create_small_df
from countylens.operators.joins import Lookup, join_lookup
from countylens.sources.tables import Tables
from countylens.workspace import Outputs, checkpoint, checkpoint_with_metrics

log = logging.getLogger(__name__)

# Number of loans at which a group's own forgiveness rate gets the same weight as the overall rate.
_SMOOTHING_WEIGHT = 30

# Loans are target-encoded by lender, industry and borrower type.
_TARGET_ENCODING_KEYS = {
    "lender": "xxhash64(originating_lender_id)",
    "industry": "xxhash64(left(naics_code, 2))",
    "kind": "xxhash64(business_type, processing_method, rural_urban_indicator, year(date_approved))",
}
_APPROVAL_TIME_COLUMNS = (
    "IF(abs(initial_approval_amount) < double('inf'), initial_approval_amount, NULL) AS amount",
    "jobs_reported",
    "term_months",
    *(f"{sql} AS {key}" for key, sql in _TARGET_ENCODING_KEYS.items()),
)
_PREDICTORS = (
    "ln(amount) - 10",
    "ln(jobs_reported)",
    "ln(term_months / 36)",
    "jobs_reported = 1",
    IS_AT_CAP,
    f"jobs_reported = 1 AND {IS_AT_CAP}",
    *(f"ln({key}_rate / (1 - {key}_rate))" for key in _TARGET_ENCODING_KEYS),
)


class ForgivenessScores(NamedTuple):
    """Per-loan forgiveness probabilities and the holdout ROC AUC (``None`` unless the holdout has both classes)."""

    loans: DataFrame
    held_out_auc: float | None


def _deduplicate_loans(loans: DataFrame) -> DataFrame:
    """Return one row per loan, selected by approval-time columns only to avoid target leakage."""
    return (
        loans.groupBy("loan_number")
        .agg(
            F.expr(f"max(struct({', '.join(_APPROVAL_TIME_COLUMNS)})) AS known"),
            F.expr(
                "count_if(forgiveness_amount > 0 AND forgiveness_amount < double('inf')) > 0 AS forgiven"
            ),
        )
        .selectExpr(
            "* EXCEPT (known)",
            "pmod(loan_number, 5) = 0 AS held_out",
            "double(forgiven) AS label",
            "known.*",
        )
    )


def _with_features(loans: DataFrame, overall_rate: float) -> DataFrame:
    """Add the feature vector, with leave-one-out target encodings from training loans smoothed to the overall rate."""
    count_aggs = F.expr("count(*) AS trained"), F.expr("sum(label) AS positive")
    group_stats = Lookup.of(
        loans.filter("NOT held_out")
        .groupingSets([[key] for key in _TARGET_ENCODING_KEYS], *_TARGET_ENCODING_KEYS)
        .agg(*count_aggs)
    )
    numerator_expr = f"coalesce(positive, 0) - IF(held_out, 0, label) + {_SMOOTHING_WEIGHT * overall_rate}D"
    denominator_expr = (
        f"coalesce(trained, 0) - IF(held_out, 0, 1) + {_SMOOTHING_WEIGHT}"
    )
    for key in _TARGET_ENCODING_KEYS:
        stats_lookup = Lookup(
            group_stats.rows.select(key, "trained", "positive"), group_stats.size
        )
        loans = join_lookup(loans, stats_lookup, [key], "left")
        loans = loans.selectExpr(
            "* EXCEPT (trained, positive)",
            f"({numerator_expr}) / ({denominator_expr}) AS {key}_rate",
        )
    predictors_sql = ", ".join(f"coalesce(double({sql}), 0D)" for sql in _PREDICTORS)
    return loans.withColumn(
        "features", array_to_vector(F.expr(f"array({predictors_sql})"))
    )


def score_forgiveness(loans: DataFrame) -> ForgivenessScores:
    """Deduplicate the loans, train a logistic regression on an 80% split and score every loan."""
    loans, counts = checkpoint_with_metrics(
        _deduplicate_loans(loans),
        trained="count_if(NOT held_out)",
        trained_forgiven="count_if(NOT held_out AND forgiven)",
        tested="count_if(held_out)",
        tested_forgiven="count_if(held_out AND forgiven)",
    )
    overall_rate = (counts["trained_forgiven"] + 0.5) / (counts["trained"] + 1)
    probability = F.lit(overall_rate)
    if 0 < counts["trained_forgiven"] < counts["trained"]:
        loans = _with_features(loans, overall_rate)
        estimator = LogisticRegression(
            regParam=5 / counts["trained"], maxIter=50, tol=1e-4
        )
        loans = estimator.fit(loans.filter("NOT held_out")).transform(loans)
        probability = vector_to_array("probability")[1]
    scored_df = checkpoint(
        loans.select(
            "loan_number",
            "held_out",
            "forgiven",
            "label",
            probability.alias("probability"),
        )
    )

    auc = None
    if 0 < counts["tested_forgiven"] < counts["tested"]:
        auc = BinaryClassificationEvaluator(rawPredictionCol="probability").evaluate(
            scored_df.filter("held_out")
        )
    return ForgivenessScores(scored_df.drop("label"), auc)


def forgiveness_scores(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Return each loan's predicted forgiveness probability, and log and write the holdout AUC."""
    scores = score_forgiveness(Tables(spark, source)["loans"])
    log.info("Forgiveness model: held-out AUC %s", scores.held_out_auc)
    evaluation_df = create_small_df(
        spark, [(scores.held_out_auc,)], "held_out_auc DOUBLE"
    )
    Outputs(spark, "forgiveness_scores", output).write("evaluation", evaluation_df)
    return scores.loans
