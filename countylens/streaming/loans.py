"""Loan-level streaming jobs: file ingestion, latest record per loan, weekly approvals and the loan size model."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from countylens.analysis.lending import APPROVAL_WEEK
from countylens.analysis.loan_size import LOAN_SIZE
from countylens.frames import create_small_df
from countylens.functions.links import path_basename
from countylens.functions.numbers import finite_sum
from countylens.ingest.current import CurrentLoans
from countylens.ingest.landing import Landing
from countylens.ingest.loans import LOANS_TABLE, load_new_loans, get_loans_table
from countylens.regression.covariance import classical
from countylens.regression.design import Model
from countylens.regression.moments import centred_moments, collect_cells
from countylens.regression.ols import OlsFit
from countylens.sinks.table import StoredTable
from countylens.sinks.warehouse import Warehouse
from countylens.streaming.runner import Schedule, file_stream_reader


def watch_loan_files(
    warehouse: Warehouse,
    landing: Landing,
    schedule: Schedule,
    files_per_batch: int = 20_000,
) -> StreamingQuery:
    """Ingest loan files into the bronze layer as they arrive in the landing zone.

    The stream contains only file names, at most ``files_per_batch`` per micro-batch; the loader reads the contents.
    Replaying a batch after a restart is a no-op because its files are already in the ledger. Spark's file source
    skips hidden files (names starting with an underscore or a dot), so these are loaded at startup and in every batch.
    """
    spark = warehouse.spark
    is_hidden = F.col("name").rlike("^[_.]")
    get_loans_table(warehouse)
    initial_files = landing.files(spark, LOANS_TABLE)
    if (
        hidden_files := initial_files.narrowed(initial_files.rows.filter(is_hidden))
    ).count:
        load_new_loans(warehouse, landing, hidden_files)
    file_names_df = (
        file_stream_reader(spark, files_per_batch)
        .format("binaryFile")
        .schema(
            "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"
        )
        .load(landing.folder(LOANS_TABLE))
        .select(path_basename("path").alias("name"))
    )

    def write_batch(batch_df: DataFrame, _: int) -> None:
        files = landing.files(spark, LOANS_TABLE)
        candidates_df = files.rows.join(batch_df, "name", "left_semi").union(
            files.rows.filter(is_hidden)
        )
        load_new_loans(warehouse, landing, files.narrowed(candidates_df))

    return schedule.start(file_names_df, write_batch)


def stream_latest_loans(
    loans: DataFrame, current_loans: CurrentLoans, schedule: Schedule
) -> StreamingQuery:
    """Upsert the latest record for each loan, tolerating late and duplicate rows. The table is the only state."""
    return schedule.start(loans, current_loans.merge)


def _deduplicate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deduplicate each Arrow batch before the shuffle. Streaming deduplication would send all duplicates to one task."""
    for batch in batches:
        distinct = (
            pa.table(batch)
            .group_by(batch.schema.names, use_threads=False)
            .aggregate([])
        )
        yield from distinct.to_batches()


def stream_weekly_approvals(
    loans: DataFrame, table: StoredTable, schedule: Schedule
) -> StreamingQuery:
    """Maintain approval counts and dollar totals per week and state, deduplicating redelivered approvals.

    Duplicates and late approvals can arrive at any time and late ones must still count, so no watermark is used.
    The deduplication state is therefore kept on disk, partitioned by the full deduplication key.
    """
    approvals_df = loans.filter("date_approved IS NOT NULL").selectExpr(
        "loan_number",
        "date_approved",
        "project_state",
        # The state store compares keys bytewise, so normalise signed zeros and NaNs.
        "nanvl(initial_approval_amount + 0D, double('NaN')) AS amount",
    )
    weekly_df = (
        approvals_df.mapInArrow(_deduplicate_batches, approvals_df.schema)
        .dropDuplicates()
        .groupBy(F.expr(APPROVAL_WEEK), "project_state")
        .agg(F.expr("count(*) AS approvals"), finite_sum("amount").alias("amount"))
    )
    return schedule.start(
        weekly_df,
        lambda batch_df, _: table.replace(batch_df),
        "complete",
        large_state=True,
    )


def stream_regression(
    loans: DataFrame, table: StoredTable, schedule: Schedule, model: Model = LOAN_SIZE
) -> StreamingQuery:
    """Refit a model and write its coefficients after each micro-batch, without rereading earlier rows.

    The state holds sufficient statistics for an exact fit: the count, means and covariances per category level.
    """
    model_df = model.rows(loans)

    def write_coefficients(moments_df: DataFrame, _: int) -> None:
        fit = OlsFit(model_df, model, collect_cells(moments_df, model))
        estimates = (
            zip(fit.terms, fit.coef, classical(fit).std_err) if fit.df_resid > 0 else []
        )
        schema = "term STRING, coef DOUBLE, std_err DOUBLE, n BIGINT"
        table.replace(
            create_small_df(
                table.spark, [(*estimate, fit.n) for estimate in estimates], schema
            )
        )

    return schedule.start(
        centred_moments(model_df, model), write_coefficients, "complete"
    )
