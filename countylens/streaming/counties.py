"""County-level streaming jobs.

The state is one running total per state and county name. This is small relative to the loans, so the output
table is overwritten atomically after each micro-batch and readers never see a partial batch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from countylens.functions.numbers import finite_sum
from countylens.plans.counties import build_county_profiles
from countylens.plans.features import FEATURE_COLUMNS, join_conformed
from countylens.plans.matching import (
    PLACE_COLUMNS,
    census_names,
    aggregate_by_spelling,
    state_names,
)
from countylens.plans.models import LOAN_AMOUNT_COLUMNS
from countylens.sinks.table import StoredTable
from countylens.sinks.warehouse import GOLD, SILVER, Warehouse
from countylens.sources.tables import Tables
from countylens.streaming.runner import Schedule

LIVE_FEATURES = "live_county_features"


def _running_totals(
    loans: DataFrame, group_cols: Sequence[str], amount_cols: Sequence[str]
) -> DataFrame:
    sums = [finite_sum(name).alias(name) for name in amount_cols]
    return (
        loans.filter("project_county_name IS NOT NULL")
        .groupBy(*group_cols)
        .agg(F.expr("count(*) AS row_count"), *sums)
    )


def stream_county_totals(
    loans: DataFrame, states: DataFrame, table: StoredTable, schedule: Schedule
) -> StreamingQuery:
    """Maintain loan row counts and dollar totals per state and county spelling."""
    group_cols = ["state_name", "project_county_name"]
    totals_df = _running_totals(
        loans.join(state_names(states), "project_state"),
        group_cols,
        LOAN_AMOUNT_COLUMNS,
    )
    return schedule.start(
        totals_df, lambda batch_df, _: table.replace(batch_df), "complete"
    )


def stream_county_features(
    loans: DataFrame, tables: Tables, warehouse: Warehouse, schedule: Schedule
) -> StreamingQuery:
    """Maintain the gold view ``live_county_features``, which is created by the first micro-batch.

    Static county data from ``tables`` is joined once at startup and stored by match key.
    Totals per state name and spelling are stored with their match keys, so new spellings need no special handling.
    """
    profiles_table = warehouse.table(SILVER, "live_county_profiles")
    profiles_table.replace(
        join_conformed(
            [census_names(tables["census_estimates"]), *build_county_profiles(tables)]
        )
    )
    totals_table = warehouse.table(SILVER, "live_place_totals")
    join_sql = (
        f"{totals_table.name} JOIN {profiles_table.name} USING (state_name, match_key)"
    )

    def write_batch(batch_df: DataFrame, _: int) -> None:
        spellings_df = aggregate_by_spelling(
            batch_df, tables["state_crosswalk"], ["current_approval_amount"]
        )
        totals_table.replace(
            spellings_df.selectExpr(
                "* EXCEPT (match_keys)", "explode_outer(match_keys) AS match_key"
            )
        )
        if not warehouse.spark.catalog.tableExists(warehouse.name(GOLD, LIVE_FEATURES)):
            warehouse.define_view(
                GOLD,
                LIVE_FEATURES,
                f"SELECT {', '.join(FEATURE_COLUMNS)} FROM {join_sql}",
            )

    return schedule.start(
        _running_totals(loans, PLACE_COLUMNS, ["current_approval_amount"]),
        write_batch,
        "complete",
    )
