"""Constants and schemas shared across the warehouse."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STAGING = "staging"
CORE = "core"
SERVING = "serving"
LAYERS = (STAGING, CORE, SERVING)

STAGED_SALES = "staging.sales"
FACT_SALES = "core.fact_sales"
SALES_SUMMARY = "serving.sales_summary"

# JOB_USER on the project scope lets a principal run queries; READER and WRITER are scoped to a layer.
JOB_USER = "JOB_USER"
READER = "READER"
WRITER = "WRITER"
PROJECT_SCOPE = "*"

ALLOWED = "allowed"
DENIED = "denied"
ERROR = "error"
ANALYST, ENGINEER = "analyst", "engineer"

MONEY = DecimalType(18, 2)
MONEY_SUM = DecimalType(28, 2)

# Columns whose cardinality stays low as sales volume grows.
COARSE_COLUMNS = ("sale_date", "region", "category")

SUMMARY_KEY = ("region", "category", "seller")
GRANT_KEY = ("principal", "scope", "role")
POLICY_KEY = ("table_name", "policy_id")

_TEXT = StringType()
_LONG = LongType()
_TIME = TimestampType()
_SALE_FIELDS = {
    "sale_id": _LONG,
    "sale_date": DateType(),
    "region": _TEXT,
    "category": _TEXT,
    "product": _TEXT,
    "quantity": _LONG,
    "unit_price": DoubleType(),
    "discount_pct": _LONG,
    "seller": _TEXT,
}
_GRANT_FIELDS = {"principal": _TEXT, "scope": _TEXT, "role": _TEXT}
_POLICY_FIELDS = {
    "table_name": _TEXT,
    "policy_id": _TEXT,
    "grantees": ArrayType(_TEXT),
    "filter_predicate": _TEXT,
}


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SALE_COLUMNS = tuple(_SALE_FIELDS)
FACT_COLUMNS = (*SALE_COLUMNS, "total")
POLICY_COLUMNS = tuple(_POLICY_FIELDS)

SALE_SCHEMA = _schema(**_SALE_FIELDS)
FACT_SCHEMA = _schema(**(_SALE_FIELDS | {"unit_price": MONEY, "total": MONEY}))
LINE_SCHEMA = _schema(file_id=_LONG, line_no=_LONG, line_text=_TEXT)
CORRECTION_SCHEMA = _schema(
    change_id=_LONG, changed_at=_TIME, change_type=_TEXT, **_SALE_FIELDS
)
ACCOUNT_SCHEMA = _schema(
    principal=_TEXT, display_name=_TEXT, profile=_TEXT, home_region=_TEXT
)
GRANT_SCHEMA = _schema(**_GRANT_FIELDS)
GRANT_REQUEST_SCHEMA = _schema(
    grant_request_id=_LONG, requested_at=_TIME, **_GRANT_FIELDS
)
OBJECT_SCHEMA = _schema(
    object_name=_TEXT, layer=_TEXT, kind=_TEXT, depends_on=ArrayType(_TEXT)
)
READ_SCHEMA = _schema(
    request_id=_LONG,
    requested_at=_TIME,
    principal=_TEXT,
    object_name=_TEXT,
    expected=_TEXT,
)
POLICY_SCHEMA = _schema(**_POLICY_FIELDS)
POLICY_CHANGE_SCHEMA = _schema(change_id=_LONG, changed_at=_TIME, **_POLICY_FIELDS)
SUBMITTED_QUERY_SCHEMA = _schema(query_id=_LONG, principal=_TEXT, sql_text=_TEXT)


def get_layer(object_name: str) -> str:
    """Return the layer part of a ``layer.name`` object name."""
    return object_name.partition(".")[0]
