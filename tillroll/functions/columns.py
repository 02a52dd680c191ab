"""Column expressions shared by the reports.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
DAY_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?$"

# Goal factors are drawn uniformly from [GOAL_LOW, GOAL_LOW + GOAL_WIDTH).
GOAL_LOW = 0.85
GOAL_WIDTH = 0.25
DEFAULT_SEED = 42


def as_column(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_day(text: Column | str) -> Column:
    """yyyy-MM-dd text to a date; NULL for any other text, impossible days included."""
    text = as_column(text)
    return F.when(text.rlike(DAY_PATTERN), F.try_to_date(text, "yyyy-MM-dd"))


def parse_day_strict(text: Column | str, what: str = "day") -> Column:
    """yyyy-MM-dd text to a date, failing the query on text that is not a day."""
    text = as_column(text)
    day = parse_day(text)
    return F.when(day.isNotNull(), day).otherwise(
        F.raise_error(F.concat(F.lit(f"not a yyyy-MM-dd {what}: "), F.coalesce(text, F.lit("NULL"))))
    )


def day_of_text(text: Column | str) -> Column:
    """The day written in the first ten characters of a stored date text."""
    return parse_day(F.substring(as_column(text), 1, 10))


def parse_day_or_day_time(text: Column | str) -> Column:
    """Day of 'yyyy-MM-dd' or 'yyyy-MM-dd hh:mm:ss' text; NULL for anything else."""
    text = as_column(text)
    day = F.try_to_date(F.substring(text, 1, 10), "yyyy-MM-dd")
    time_ok = (F.length(text) == 10) | F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss")).isNotNull()
    return F.when(text.rlike(DAY_TIME_PATTERN) & time_ok, day)


def format_day(day: Column | str) -> Column:
    return F.date_format(as_column(day), "yyyy-MM-dd")


def money(total: Column) -> Column:
    """A decimal total as a double; exact sums first keep results independent of row order."""
    return total.cast("double")


def revenue_total(price: Column | str = "unit_price") -> Column:
    """Exact total of prices, nulls ignored, 0 when there are none."""
    return F.coalesce(F.sum(as_column(price)), F.lit(0).cast("decimal(28,4)"))


def safe_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """numerator / denominator as doubles, NULL on a zero or NULL divisor."""
    return F.try_divide(as_column(numerator).cast("double"), as_column(denominator).cast("double"))


def growth_rate(current: Column | str, prior: Column | str) -> Column:
    """current / prior - 1, NULL when prior is zero."""
    return safe_ratio(current, prior) - F.lit(1.0)


def change_on_previous(current: Column | str, previous: Column | str) -> Column:
    """Change of a value on the previous row: current / previous - 1.

    0 when there is no previous row and when both are 0; NULL when only the
    previous value is 0, so a rise from nothing never reads as flat.
    """
    current, previous = as_column(current), as_column(previous)
    return (
        F.when(previous.isNull(), F.lit(0.0))
        .when((previous == 0) & (current == 0), F.lit(0.0))
        .otherwise(growth_rate(current, previous))
    )


def goal_factor(day: Column | str, measure: str | Column, seed: int = DEFAULT_SEED) -> Column:
    """Reproducible goal multiplier in [0.85, 1.1) for a day and a measure.

    The first eight hex digits of MD5('seed|measure|yyyy-MM-dd') read as an
    unsigned 32-bit integer h give 0.85 + 0.25 * h / 2^32. Keyed on its
    inputs alone, it does not change with partitioning or task retries.
    """
    measure_col = F.lit(measure) if isinstance(measure, str) else measure
    digest = F.md5(F.concat_ws("|", F.lit(str(seed)), measure_col, format_day(day)))
    h = F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")
    return F.lit(GOAL_LOW) + F.lit(GOAL_WIDTH) * h.cast("double") / F.lit(4294967296.0)
