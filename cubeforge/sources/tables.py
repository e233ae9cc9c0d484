"""Parquet sources with declared schemas.

Each source table is one Parquet dataset ``<folder>/<name>.parquet``.  Schemas
are fixed and checked when a table is loaded, so a changed extract fails the
job at the start instead of producing wrong totals later.  Only the columns a
job selects are read: Parquet column pruning and predicate pushdown apply to
everything loaded here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_STR = T.StringType()
_INT = T.IntegerType()
_LONG = T.LongType()
_DATE = T.DateType()
_TS = T.TimestampType()
_BOOL = T.BooleanType()
_MONEY = T.DecimalType(18, 2)

# Declared column types of every source table, in source order.
SCHEMAS: dict[str, list[tuple[str, T.DataType]]] = {
    "order_lines": [
        ("sales_order_number", _STR), ("line_number", _INT), ("channel", _STR),
        ("order_date", _DATE), ("due_date", _DATE), ("ship_date", _DATE),
        ("product_key", _LONG), ("customer_key", _LONG), ("reseller_key", _LONG),
        ("employee_key", _LONG), ("currency_code", _STR), ("order_quantity", _INT),
        ("unit_price", T.DecimalType(19, 4)), ("discount_pct", T.DoubleType()),
        ("sales_amount", _MONEY), ("tax_amount", _MONEY), ("freight", _MONEY),
        ("order_comment", _STR), ("load_ts", _TS),
    ],
    "products": [
        ("product_key", _LONG), ("product_code", _STR), ("product_name", _STR),
        ("subcategory", _STR), ("category", _STR), ("color", _STR),
        ("list_price", _MONEY), ("standard_cost", _MONEY),
        ("valid_from", _DATE), ("valid_to", _DATE),
    ],
    "employees": [
        ("employee_key", _LONG), ("parent_employee_key", _LONG), ("employee_code", _STR),
        ("full_name", _STR), ("title", _STR), ("department", _STR),
        ("hire_date", _DATE), ("end_date", _DATE),
    ],
    "calendar_days": [
        ("date_key", _INT), ("full_date", _DATE), ("calendar_year", _INT),
        ("calendar_semester", _INT), ("calendar_quarter", _INT), ("month_number", _INT),
        ("month_name", _STR), ("day_of_week", _INT), ("is_current", _INT),
    ],
    "role_grants": [
        ("role_name", _STR), ("grant_kind", _STR), ("order_year", _INT),
        ("ship_year", _INT), ("granted_at", _TS),
    ],
    "employee_grants": [("role_name", _STR), ("employee_key", _LONG), ("granted_at", _TS)],
    "agg_designs": [
        ("aggregation_name", _STR), ("measure_group", _STR),
        ("grain", T.ArrayType(_STR)), ("declared_at", _TS),
    ],
    "agg_builds": [
        ("build_id", _LONG), ("measure_group", _STR), ("partition_year", _INT),
        ("aggregation_name", _STR), ("build_status", _STR), ("built_at", _TS),
        ("rows_read", _LONG),
    ],
    "catalog_columns": [
        ("row_nr", _LONG), ("obj_name", _STR), ("col_name", _STR), ("data_type", _STR),
        ("obj_type", _STR), ("is_nullable", _BOOL),
    ],
    "fetch_requests": [
        ("request_id", _LONG), ("session_id", _LONG), ("step_no", _INT),
        ("fetch_kind", _STR), ("cnt", _LONG), ("requested_at", _TS),
    ],
    "catalog_edits": [
        ("edit_id", _LONG), ("session_id", _LONG), ("row_nr", _LONG), ("edit_kind", _STR),
        ("read_data_type", _STR), ("new_data_type", _STR), ("read_at", _TS),
        ("committed_at", _TS),
    ],
}


def validate_schema(df: DataFrame, name: str) -> DataFrame:
    """Check that ``df`` has every declared column of table ``name`` with its type.

    Extra columns are allowed and ignored; a missing column or a changed type
    raises ``ValueError``.  Returns ``df`` restricted to the declared columns.
    """
    declared = SCHEMAS[name]
    actual = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for column, dtype in declared:
        if column not in actual:
            problems.append(f"missing column {column}")
        elif actual[column] != dtype:
            problems.append(f"{column} is {actual[column].simpleString()}, expected {dtype.simpleString()}")
    if problems:
        raise ValueError(f"table {name}: " + "; ".join(problems))
    return df.select(*[c for c, _ in declared])


def load_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder`` and check its schema when declared."""
    df = spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
    if name in SCHEMAS:
        df = validate_schema(df, name)
    return df
