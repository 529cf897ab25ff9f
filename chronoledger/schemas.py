"""Declared schemas of the warehouse tables and shared constants."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import types as T

# Upper bound of an open version (timestamps) and of an open validity interval (dates).
OPEN_TS = dt.datetime(2999, 12, 31, 23, 59, 59)
OPEN_DATE = dt.date(2999, 12, 31)

# Stand-in for NULL inside row fingerprints.
NULL_MARKER = "#$%^&"

# The six columns of a change-log row, in fingerprint order.
LOG_COLS = ["order_id", "status_nm", "create_dttm", "update_dttm", "operation_cd", "updated_dttm"]
ORDER_COLS = ["order_id", "status_nm", "create_dttm", "update_dttm"]
HIST_COLS = LOG_COLS + ["hash", "valid_from_dttm", "valid_to_dttm", "deleted_flg", "deleted_dttm"]

NTZ = T.TimestampNTZType()

ORDER_DATA = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("status_nm", T.StringType()),
        T.StructField("create_dttm", NTZ),
        T.StructField("update_dttm", NTZ),
    ]
)

ORDER_DATA_CHANGES = T.StructType(
    ORDER_DATA.fields
    + [
        T.StructField("operation_cd", T.StringType()),
        T.StructField("updated_dttm", NTZ),
    ]
)

ORDER_DATA_STAGE = T.StructType(ORDER_DATA_CHANGES.fields + [T.StructField("hash", T.BinaryType())])

ORDER_DATA_HIST = T.StructType(
    ORDER_DATA_STAGE.fields
    + [
        T.StructField("valid_from_dttm", NTZ),
        T.StructField("valid_to_dttm", NTZ),
        T.StructField("deleted_flg", T.StringType()),
        T.StructField("deleted_dttm", NTZ),
    ]
)

COUNTERPARTY = T.StructType(
    [
        T.StructField("counterparty_rk", T.LongType()),
        T.StructField("counterparty_type_cd", T.IntegerType()),
        T.StructField("src_cd", T.StringType()),
        T.StructField("effective_from_date", T.DateType()),
        T.StructField("effective_to_date", T.DateType()),
    ]
)

COUNTERPARTY_TYPE_DICT = T.StructType(
    [
        T.StructField("counterparty_type_cd", T.IntegerType()),
        T.StructField("counterparty_type_desc", T.StringType()),
        T.StructField("effective_from_date", T.DateType()),
        T.StructField("effective_to_date", T.DateType()),
    ]
)

COUNTERPARTY_LINKS = T.StructType(
    [
        T.StructField("counterparty_rk", T.LongType()),
        T.StructField("uniq_counterparty_rk", T.LongType()),
        T.StructField("src_cd", T.StringType()),
    ]
)

COUNTERPARTY_CONTACT = T.StructType(
    [
        T.StructField("contact_id", T.LongType()),
        T.StructField("counterparty_rk", T.LongType()),
        T.StructField("contact_desc", T.StringType()),
        T.StructField("contact_type_cd", T.StringType()),
        T.StructField("contact_quality_code", T.StringType()),
        T.StructField("trust_system_flg", T.BooleanType()),
        T.StructField("src_cd", T.StringType()),
        T.StructField("effective_from_date", T.DateType()),
        T.StructField("effective_to_date", T.DateType()),
    ]
)

PHONE_MART = T.StructType(
    [
        T.StructField("mdm_customer_rk", T.LongType()),
        T.StructField("phone_type_cd", T.StringType()),
        T.StructField("business_start_dt", T.DateType()),
        T.StructField("business_end_dt", T.DateType()),
        T.StructField("phone_num", T.StringType()),
        T.StructField("notification_flg", T.BooleanType()),
        T.StructField("atm_flg", T.BooleanType()),
        T.StructField("trust_system_flg", T.BooleanType()),
        T.StructField("duplication_flg", T.BooleanType()),
        T.StructField("main_dup_flg", T.BooleanType()),
        T.StructField("main_phone_flg", T.BooleanType()),
    ]
)

DIM_DATE = T.StructType(
    [
        T.StructField("date_key", T.IntegerType(), False),
        T.StructField("date_actual", T.DateType(), False),
        T.StructField("year", T.IntegerType(), False),
        T.StructField("quarter", T.IntegerType(), False),
        T.StructField("month", T.IntegerType(), False),
        T.StructField("week", T.IntegerType(), False),
        T.StructField("day_of_month", T.IntegerType(), False),
        T.StructField("day_of_week", T.IntegerType(), False),
        T.StructField("is_weekday", T.BooleanType(), False),
        T.StructField("is_holiday", T.BooleanType(), False),
        T.StructField("fiscal_year", T.IntegerType(), False),
    ]
)

# Table name -> declared schema, for reading a folder of one Parquet file per table.
TABLES = {
    "order_data": ORDER_DATA,
    "order_data_changes": ORDER_DATA_CHANGES,
    "order_data_hist": ORDER_DATA_HIST,
    "counterparty": COUNTERPARTY,
    "dict_counterparty_type_cd": COUNTERPARTY_TYPE_DICT,
    "counterparty_x_uniq_counterparty": COUNTERPARTY_LINKS,
    "counterparty_contact": COUNTERPARTY_CONTACT,
}
