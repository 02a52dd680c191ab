"""Declared schemas of the tables the reports read and write.

Every reader checks the stored schema against these declarations at the input
boundary, so a changed upstream table fails loudly instead of silently
producing a different report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

# The six period flags, in the order every report lays them out.
FLAG_COLUMNS = [
    "is_current_year",
    "is_last_year",
    "is_yesterday",
    "is_today",
    "is_current_month",
    "is_current_quarter",
]

# Reporting periods compared year over year, each with the flag that marks it.
PERIODS = [
    ("today", "is_today"),
    ("yesterday", "is_yesterday"),
    ("month", "is_current_month"),
    ("quarter", "is_current_quarter"),
    ("year", "is_current_year"),
]

PRICE = DecimalType(18, 4)


def _struct(*fields: tuple[str, DataType]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


def _flags() -> list[tuple[str, DataType]]:
    return [(name, IntegerType()) for name in FLAG_COLUMNS]


SALES = _struct(
    ("sales_order_key", LongType()),
    ("create_date", DateType()),
    ("customer_key", LongType()),
    ("english_product_name", StringType()),
    ("cpzl_zw", StringType()),
    ("cplb_zw", StringType()),
    ("unit_price", PRICE),
    ("loaded_at", TimestampNTZType()),
)

# The seven columns the report jobs take from a sales line.
SALES_REPORT_COLUMNS = [f.name for f in SALES.fields if f.name != "loaded_at"]

CUSTOMERS = _struct(
    ("customer_key", LongType()),
    ("register_date", DateType()),
    ("chinese_territory", StringType()),
    ("chinese_province", StringType()),
    ("chinese_city", StringType()),
)

# Places of customers over time: each holds from its first day until the next one's.
CUSTOMER_PLACES = _struct(
    ("listing_id", LongType()),
    ("customer_key", LongType()),
    ("valid_from", DateType()),
    ("chinese_territory", StringType()),
    ("chinese_province", StringType()),
    ("chinese_city", StringType()),
)

# Numbered changes to order lines, each holding the whole line in one version.
LINE_CHANGES = _struct(
    ("change_id", LongType()),
    ("sales_order_key", LongType()),
    ("line_number", IntegerType()),
    ("version", IntegerType()),
    ("is_cancelled", IntegerType()),
    *((f.name, f.dataType) for f in SALES.fields if f.name != "sales_order_key"),
)

PLACE_COLUMNS = ["chinese_territory", "chinese_province", "chinese_city"]

# The calendar as stored: its day is yyyy-MM-dd text.
CALENDAR_STORED = _struct(("create_date", StringType()), *_flags())

CALENDAR = _struct(("create_date", DateType()), *_flags())

_DAILY_MEASURES = [
    ("sum_amount", DoubleType()),
    ("sum_order", LongType()),
    ("amount_div_order", DoubleType()),
    ("sum_amount_goal", DoubleType()),
    ("sum_order_goal", DoubleType()),
]

# The daily report as earlier runs stored it, with its day as text.
DAILY_REPORT_STORED = _struct(
    ("create_date", StringType()), *_DAILY_MEASURES, *_flags(), ("amount_diff", DoubleType())
)

DAILY_REPORT = _struct(
    ("create_date", DateType()), *_DAILY_MEASURES, *_flags(), ("amount_diff", DoubleType())
)

DAILY_REPORT_COLUMNS = [f.name for f in DAILY_REPORT.fields]

# Keys of the product and place summary, in output order.
SUMMARY_KEYS = [
    "create_date",
    "product_name",
    "cpzl_zw",
    "cplb_zw",
    "chinese_territory",
    "chinese_province",
    "chinese_city",
]

SUMMARY_COLUMNS = SUMMARY_KEYS + ["order_num", "customer_num", "sum_amount"] + FLAG_COLUMNS

SUMMARY = _struct(
    ("create_date", DateType()),
    *[(key, StringType()) for key in SUMMARY_KEYS[1:]],
    ("order_num", LongType()),
    ("customer_num", LongType()),
    ("sum_amount", DoubleType()),
    *_flags(),
)

GROWTH_COLUMNS = [f"{name}_diff" for name, _ in PERIODS]

# Types a stored column may have in place of the declared one; the reader
# casts it. Timestamps written without a zone read back either way.
_COMPATIBLE = {
    (TimestampType(), TimestampNTZType()),
    (TimestampNTZType(), TimestampType()),
}


class SchemaMismatch(ValueError):
    """A stored table lacks a declared column or stores it with another type."""


def conform(df: DataFrame, schema: StructType, table: str = "table") -> DataFrame:
    """Select the declared columns, in declared order, with declared types.

    Raises SchemaMismatch when a declared column is missing or stored with an
    incompatible type. Extra stored columns are pruned, which also keeps them
    out of the parquet read schema.
    """
    stored = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in schema.fields:
        if field.name not in stored:
            problems.append(f"missing column {field.name}")
        elif stored[field.name] != field.dataType and (
            (stored[field.name], field.dataType) not in _COMPATIBLE
        ):
            problems.append(
                f"column {field.name} is {stored[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{table}: " + "; ".join(problems))
    return df.select(
        *[
            df[f.name] if stored[f.name] == f.dataType else df[f.name].cast(f.dataType).alias(f.name)
            for f in schema.fields
        ]
    )


__all__ = [
    "CALENDAR",
    "CALENDAR_STORED",
    "CUSTOMERS",
    "CUSTOMER_PLACES",
    "DAILY_REPORT",
    "DAILY_REPORT_COLUMNS",
    "DAILY_REPORT_STORED",
    "FLAG_COLUMNS",
    "GROWTH_COLUMNS",
    "LINE_CHANGES",
    "PERIODS",
    "PLACE_COLUMNS",
    "SALES",
    "SALES_REPORT_COLUMNS",
    "SUMMARY",
    "SUMMARY_COLUMNS",
    "SUMMARY_KEYS",
    "SchemaMismatch",
    "conform",
]
