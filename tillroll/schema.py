"""Invoice line schemas for each pipeline stage, from raw export to the clean store."""

# Field names in CSV headers, workbook headers and JSON messages, in file order.
HEADER = (
    "InvoiceNo",
    "StockCode",
    "Description",
    "Quantity",
    "InvoiceDate",
    "UnitPrice",
    "CustomerID",
    "Country",
)

PRICE_TYPE = "decimal(14,4)"
# Enough precision for the maximum 32-bit quantity multiplied by the maximum price.
AMOUNT_TYPE = "decimal(22,2)"
REVENUE_TYPE = "decimal(32,2)"

# Raw invoice line schema: the date is an unparsed string and the customer ID is a double.
RAW_TYPES = {
    "invoice_no": "string",
    "stock_code": "string",
    "description": "string",
    "quantity": "int",
    "invoice_date": "string",
    "unit_price": "double",
    "customer_id": "double",
    "country": "string",
}

# Typed invoice line schema. Timestamps are wall-clock times without a time zone.
LINE_TYPES = {
    "invoice_no": "string",
    "stock_code": "string",
    "description": "string",
    "quantity": "int",
    "invoice_ts": "timestamp_ntz",
    "unit_price": PRICE_TYPE,
    "customer_id": "bigint",
    "country": "string",
}

CLEAN_TYPES = {**LINE_TYPES, "line_total": AMOUNT_TYPE, "month": "int", "year": "int"}

FEED_TYPES = {"batch_id": "bigint", "received_at": "timestamp_ntz", **RAW_TYPES}

MESSAGE_TYPES = {
    "msg_offset": "bigint",
    "msg_partition": "bigint",
    "received_at": "timestamp_ntz",
    "msg_key": "binary",
    "msg_value": "binary",
}

RAW_COLUMNS = tuple(RAW_TYPES)
LINE_COLUMNS = tuple(LINE_TYPES)
CLEAN_COLUMNS = tuple(CLEAN_TYPES)
# Maps each header field to its raw column name.
HEADER_TO_RAW_COLUMN = dict(zip(HEADER, RAW_COLUMNS))

MONTH_KEYS = ("year", "month")
# Rankings also group by description, so a stock code is ranked once per distinct description.
PRODUCT_KEYS = ("stock_code", "description")
# Composite key for a customer-product pair.
CUSTOMER_PRODUCT_KEYS = ("customer_id", "stock_code")


def to_ddl(column_types: dict[str, str]) -> str:
    """Convert a mapping of column names to data types into a Spark DDL schema string."""
    return ", ".join(f"{name} {data_type}" for name, data_type in column_types.items())
