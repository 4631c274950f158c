"""Declared schemas of the raw tables and readers for them.

The raw tables arrive as one Parquet file (or folder) per table below a root
folder.  Batch jobs read them with ``read_table``; streaming jobs need the
declared schema up front and use ``table_schema``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_STR = T.StringType()
_LONG = T.LongType()
_INT = T.IntegerType()
_DBL = T.DoubleType()
_TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "stores": _schema(
        ("store_id", _LONG), ("store_name", _STR), ("city", _STR), ("state", _STR),
        ("store_format", _STR), ("opened_on", T.DateType()),
    ),
    "products": _schema(
        ("product_id", _LONG), ("title", _STR), ("url", _STR), ("brand", _STR), ("price", _LONG),
        ("frame_size", _STR), ("frame_width", _STR), ("model_no", _STR), ("product_keys", _STR),
        ("warranty", _STR), ("cost_of_product", _LONG),
    ),
    "transactions": _schema(
        ("transaction_id", _LONG), ("store_id", _LONG), ("product_id", _LONG), ("quantity", _LONG),
        ("order_date", _STR), ("payment_method", _STR), ("loaded_at", _TS),
    ),
    "chat_messages": _schema(
        ("message_id", _STR), ("channel_id", _STR), ("user_id", _STR), ("text", _STR),
        ("parent_id", _STR), ("mentioned_users", T.ArrayType(_STR)),
        ("attachment_urls", T.ArrayType(_STR)), ("created_at", _TS), ("received_at", _TS),
    ),
    "chat_channels": _schema(
        ("channel_id", _STR), ("version", _INT), ("channel_type", _STR), ("name", _STR),
        ("members", T.ArrayType(_STR)), ("updated_at", _TS),
    ),
    "dataset_files": _schema(("file_id", _LONG), ("path", _STR), ("modified_at", _TS), ("content", _STR)),
    "catalog_pages": _schema(
        ("page_id", _LONG), ("endpoint", _STR), ("page", _INT), ("fetched_at", _TS), ("body", _STR),
    ),
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def table_schema(name: str) -> T.StructType:
    return SCHEMAS[name]


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw table; declared schemas are applied where they exist."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(root, name))
