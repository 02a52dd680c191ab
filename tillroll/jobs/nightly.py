"""The nightly run for a reporting day: daily report, year-over-year matrix and that day's summary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll import settings
from tillroll.functions.columns import DEFAULT_SEED, money, safe_ratio
from tillroll.jobs.daily import as_stored_rows
from tillroll.jobs.quality import reporting_day
from tillroll.jobs.summary import summary_for_today
from tillroll.operators.daily import daily_totals, with_calendar, with_change_on_previous, with_goals
from tillroll.operators.periods import growth_matrix, period_vs_prior
from tillroll.plans.calendar import calendar_for
from tillroll.plans.periods import MATRIX_COLUMNS
from tillroll.schemas import DAILY_REPORT_COLUMNS
from tillroll.sinks.files import append_table, export_csv, snapshot
from tillroll.sources.tables import scan_calendar, scan_sales_lines


def nightly_refresh(
    spark: SparkSession,
    tables_dir: str,
    as_of: str | None = None,
    seed: int = DEFAULT_SEED,
    reporting_dir: str | None = None,
    summary_path: str | None = None,
    export_dir: str | None = None,
) -> DataFrame:
    """One command for a reporting day; returns the year-over-year matrix it appended.

    1. Build the daily report once from the sales lines and keep it as a run
       snapshot, together with each day's exact decimal revenue.
    2. Compare the five periods with the days 365 days earlier from that
       snapshot (no second pass over the lines) and keep the matrix.
    3. Replace the reporting day in the day-partitioned product and place summary.
    4. Append the report to ``dw_order_by_day`` and the matrix to
       ``dw_amount_diff`` under ``reporting_dir``, and export both as CSV.

    Without ``as_of``, the reporting day is the stored calendar's day flagged
    today and the stored flags are used; with it, flags are re-derived.
    """
    run = settings.run_folder(spark, "nightly_refresh")
    reporting_dir = reporting_dir or f"{run}/reporting"
    export_dir = export_dir or f"{run}/export"
    summary_path = summary_path or f"{reporting_dir}/product_place_summary"

    calendar = scan_calendar(spark, tables_dir)
    if as_of is None:
        as_of = reporting_day(spark, tables_dir)
    else:
        calendar = calendar_for(calendar, as_of)

    totals = daily_totals(scan_sales_lines(spark, tables_dir))
    days = totals.select(
        "create_date",
        "amount",
        money(F.col("amount")).alias("sum_amount"),
        F.col("buyers").alias("sum_order"),
        safe_ratio(money(F.col("amount")), "buyers").alias("amount_div_order"),
    )
    built = with_change_on_previous(with_calendar(with_goals(days, seed), calendar))
    kept = snapshot(built.select(*DAILY_REPORT_COLUMNS, "amount"), f"{run}/report")

    period_totals = period_vs_prior(kept, ["amount", "sum_order"])
    matrix = snapshot(growth_matrix(period_totals, [], "amount", "sum_order").select(*MATRIX_COLUMNS), f"{run}/matrix")

    # Replacing a day can be repeated, appending cannot: the appends come last,
    # when everything they add has been computed.
    summary_for_today(spark, tables_dir, as_of, summary_path, calendar=calendar)

    report = kept.select(*DAILY_REPORT_COLUMNS)
    append_table(as_stored_rows(report), f"{reporting_dir}/dw_order_by_day")
    export_csv(report, f"{export_dir}/daily_report")
    append_table(matrix, f"{reporting_dir}/dw_amount_diff")
    export_csv(matrix, f"{export_dir}/year_over_year")

    return matrix
