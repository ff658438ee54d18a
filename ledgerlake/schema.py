"""Column names and types shared by every stage of the pipeline."""

from pyspark.sql import types as T

# The eight statement header names, in the order a bank exports them.
HEADER = (
    "Account Type",
    "Account Number",
    "Transaction Date",
    "Cheque Number",
    "Description 1",
    "Description 2",
    "CAD$",
    "USD$",
)

# Field-text column names used in landed and decoded records: lower case,
# blanks as underscores, "$" as "_text".
FIELD_COLUMNS = (
    "account_type",
    "account_number",
    "transaction_date",
    "cheque_number",
    "description_1",
    "description_2",
    "cad_text",
    "usd_text",
)

HEADER_TO_FIELD = dict(zip(HEADER, FIELD_COLUMNS))

# Envelope of one topic record as a consumer sees it.
ENVELOPE = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

MESSAGE_KEY = ("topic", "partition", "offset")

AMOUNT = T.DecimalType(18, 2)

# Columns of the typed transaction table, in output order.
TYPED_COLUMNS = (
    "topic",
    "partition",
    "offset",
    "msg_ts",
    "account_type",
    "account_number",
    "txn_date",
    "cheque_number",
    "merchant",
    "memo",
    "amount_cad",
    "amount_usd",
)

# The field text that each typed column is read from.
TYPED_FROM = {
    "account_type": "account_type",
    "account_number": "account_number",
    "txn_date": "transaction_date",
    "cheque_number": "cheque_number",
    "merchant": "description_1",
    "memo": "description_2",
    "amount_cad": "cad_text",
    "amount_usd": "usd_text",
}

TYPED_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("msg_ts", T.TimestampType()),
        T.StructField("account_type", T.StringType()),
        T.StructField("account_number", T.StringType()),
        T.StructField("txn_date", T.DateType()),
        T.StructField("cheque_number", T.StringType()),
        T.StructField("merchant", T.StringType()),
        T.StructField("memo", T.StringType()),
        T.StructField("amount_cad", AMOUNT),
        T.StructField("amount_usd", AMOUNT),
    ]
)
