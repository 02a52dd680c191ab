"""Work on the stored daily report: reading it as days, cleaning and restating it.

Earlier runs appended their whole result each time, so the stored table holds
exact repeats, corrected reruns of some days, dates written with a time part,
and flags and changes frozen at the day each row was written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.columns import change_on_previous, day_of_text, money
from tillroll.operators.daily import daily_totals
from tillroll.schemas import DAILY_REPORT_COLUMNS, FLAG_COLUMNS
from tillroll.sources.tables import stored_report_by_day

MEASURE_COLUMNS = [c for c in DAILY_REPORT_COLUMNS if c != "create_date" and c not in FLAG_COLUMNS]


def report_rows_in_period(stored: DataFrame, flag: str = "is_current_quarter") -> DataFrame:
    """Every stored row flagged in a period, once per stored copy, with its day as a date."""
    return stored_report_by_day(stored).where(F.col(flag) == 1)


def prior_year_days(stored: DataFrame, flag: str = "is_current_month", offset_days: int = 365) -> DataFrame:
    """Stored rows whose day is a flagged day moved back ``offset_days``, once per stored copy.

    The shifted days form a set (a semi join), so a day is never repeated
    because several flagged rows map to it. The set has at most one row per
    day of the stored report.
    """
    report = stored_report_by_day(stored)
    shifted = (
        report.where(F.col(flag) == 1)
        .select(F.date_sub("create_date", offset_days).alias("create_date"))
        .where(F.col("create_date").isNotNull())
        .distinct()
    )
    return report.join(shifted, "create_date", "left_semi")


def dedupe_stored_report(stored: DataFrame) -> DataFrame:
    """Keep exact repeats once; corrected versions of a day all stay.

    Rows are compared on the day and all twelve other values, NULL equal to
    NULL (distinct does that, and treats equal infinities as equal).
    """
    return stored_report_by_day(stored).distinct()


def restate_stored_report(stored: DataFrame, calendar: DataFrame) -> DataFrame:
    """The stored report re-derived for the calendar's reporting day.

    Repeats (equal in every value but the stale flags and change) are removed
    and days outside the calendar dropped. Where a day still has several
    versions (corrected reruns), nothing in the table says which is newest, so
    every version stays and ``versions`` says how many the day has. Flags come
    from the calendar, not the stored row. Each version is compared with the
    previous stored day, never with another version of its own day; of several
    versions there, the one with the greatest revenue counts, since late lines
    mostly add revenue. The window runs over one row per day, which the
    calendar bounds.
    """
    dated = stored_report_by_day(stored).where(F.col("create_date").isNotNull())
    measures = dated.select("create_date", *[c for c in MEASURE_COLUMNS if c != "amount_diff"]).distinct()
    flagged = measures.join(F.broadcast(calendar.select("create_date", *FLAG_COLUMNS)), "create_date", "inner")
    days = flagged.groupBy("create_date").agg(F.count("*").alias("versions"), F.max("sum_amount").alias("_amount"))
    previous = F.lag("_amount").over(Window.orderBy("create_date"))
    days = days.select("create_date", "versions", previous.alias("_previous"))
    return (
        flagged.join(F.broadcast(days), "create_date")
        .withColumn("amount_diff", change_on_previous("sum_amount", "_previous"))
        .select(*DAILY_REPORT_COLUMNS, "versions")
    )


def audit_stored_report(stored: DataFrame, lines: DataFrame, calendar: DataFrame) -> DataFrame:
    """Every stored report row next to the figures that the present lines give for its day.

    Repeated and corrected rows each keep a row of their own; a day with lines
    but no stored row adds one with NULL stored figures, and a stored row whose
    day has no lines, lies outside the calendar or can't be read has NULL
    current figures. A gap is stored minus current.
    """
    current = daily_totals(
        lines.join(F.broadcast(calendar.select("create_date").distinct()), "create_date", "left_semi")
    ).select("create_date", money(F.col("amount")).alias("current_amount"), F.col("buyers").alias("current_buyers"))
    rows = stored.select(
        day_of_text("create_date").alias("create_date"),
        F.col("sum_amount").alias("stored_amount"),
        F.col("sum_order").alias("stored_buyers"),
    )
    return rows.join(current, "create_date", "full").select(
        "create_date",
        "stored_amount",
        "current_amount",
        (F.col("stored_amount") - F.col("current_amount")).alias("amount_gap"),
        "stored_buyers",
        "current_buyers",
        (F.col("stored_buyers") - F.col("current_buyers")).alias("buyers_gap"),
    )
