"""Declared schemas of the raw tables and readers that enforce them.

Each table is one Parquet dataset named ``<table>.parquet`` inside a folder.
Reading with the declared schema keeps types stable whatever the files say
and lets Catalyst prune columns before any row leaves the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

ORDER_LINES = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("unit_price", T.DecimalType(19, 4)),
        T.StructField("quantity", T.ShortType()),
        T.StructField("discount", T.DecimalType(5, 4)),
        T.StructField("line_total", T.DecimalType(38, 6)),
        T.StructField("modified_at", T.TimestampNTZType()),
    ]
)

ORDER_HEADERS = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("employee_id", T.LongType()),
        T.StructField("shipper_id", T.LongType()),
        T.StructField("order_date", T.TimestampNTZType()),
        T.StructField("required_date", T.TimestampNTZType()),
        T.StructField("shipped_date", T.TimestampNTZType()),
        T.StructField("freight", T.DecimalType(19, 4)),
        T.StructField("ship_city", T.StringType()),
        T.StructField("ship_country", T.StringType()),
        T.StructField("online_order", T.BooleanType()),
        T.StructField("comment", T.StringType()),
    ]
)

CUSTOMERS = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("company_name", T.StringType()),
        T.StructField("contact_name", T.StringType()),
        T.StructField("contact_title", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("phone", T.StringType()),
        T.StructField("created_at", T.TimestampNTZType()),
    ]
)

LOANS = T.StructType(
    [
        T.StructField("loan_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("amount", T.DecimalType(19, 4)),
        T.StructField("annual_rate_pct", T.DoubleType()),
        T.StructField("term_months", T.IntegerType()),
        T.StructField("start_date", T.DateType()),
        T.StructField("email", T.StringType()),
        T.StructField("applied_at", T.TimestampNTZType()),
    ]
)

PRODUCTS = T.StructType(
    [
        T.StructField("product_id", T.LongType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("list_price", T.DecimalType(19, 4)),
        T.StructField("discontinued", T.BooleanType()),
    ]
)

SHIPPERS = T.StructType(
    [
        T.StructField("shipper_id", T.LongType()),
        T.StructField("company_name", T.StringType()),
        T.StructField("phone", T.StringType()),
    ]
)

EMPLOYEES = T.StructType(
    [
        T.StructField("employee_id", T.LongType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("birth_date", T.DateType()),
        T.StructField("hire_date", T.DateType()),
        T.StructField("city", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("reports_to", T.LongType()),
    ]
)

EMPLOYEE_TERRITORIES = T.StructType(
    [
        T.StructField("employee_id", T.LongType()),
        T.StructField("territory_id", T.IntegerType()),
    ]
)

TERRITORIES = T.StructType(
    [
        T.StructField("territory_id", T.IntegerType()),
        T.StructField("territory_description", T.StringType()),
        T.StructField("region_id", T.IntegerType()),
    ]
)

REGIONS = T.StructType(
    [
        T.StructField("region_id", T.IntegerType()),
        T.StructField("region_description", T.StringType()),
    ]
)

LOAN_RESUBMISSIONS = T.StructType(
    [
        T.StructField("resubmission_id", T.LongType()),
        T.StructField("loan_id", T.LongType()),
        T.StructField("amount", T.DecimalType(19, 4)),
        T.StructField("annual_rate_pct", T.DoubleType()),
        T.StructField("term_months", T.IntegerType()),
        T.StructField("start_date", T.DateType()),
        T.StructField("applied_at", T.TimestampNTZType()),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "order_lines": ORDER_LINES,
    "order_headers": ORDER_HEADERS,
    "customers": CUSTOMERS,
    "loans": LOANS,
    "products": PRODUCTS,
    "shippers": SHIPPERS,
    "employees": EMPLOYEES,
    "employee_territories": EMPLOYEE_TERRITORIES,
    "territories": TERRITORIES,
    "regions": REGIONS,
    "loan_resubmissions": LOAN_RESUBMISSIONS,
}


class SchemaMismatch(ValueError):
    """The stored files do not carry the declared columns and types."""


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one raw table from ``folder`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def read_checked(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table after checking the files' own schema against the declared one.

    The check reads Parquet footers only. Column names, order and types must
    match exactly; nullability is not compared because Parquet writers differ
    in what they declare.
    """
    declared = SCHEMAS[name]
    found = spark.read.parquet(table_path(folder, name)).schema
    want = [(f.name, f.dataType) for f in declared.fields]
    got = [(f.name, f.dataType) for f in found.fields]
    if want != got:
        raise SchemaMismatch(
            f"{name}: expected {declared.simpleString()}, found {found.simpleString()}"
        )
    return read_table(spark, folder, name)


class Tables:
    """Lazy access to the raw tables of one folder, by attribute name."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        return read_table(self.spark, self.folder, name)
