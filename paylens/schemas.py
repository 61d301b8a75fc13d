"""Declared schemas and column names of the two raw feeds and the report."""

from __future__ import annotations

from pyspark.sql import types as T

# Orders feed columns, in file order (semicolon CSV, bound by position).
ORDER_ID = "ID_PEDIDO"
PRODUCT = "PRODUTO"
UNIT_PRICE = "VALOR_UNITARIO"
QUANTITY = "QUANTIDADE"
CREATED_AT = "DATA_CRIACAO"
STATE = "UF"
CUSTOMER_ID = "ID_CLIENTE"
ORDER_FEED_COLUMNS = [ORDER_ID, PRODUCT, UNIT_PRICE, QUANTITY, CREATED_AT, STATE, CUSTOMER_ID]

# Payments feed fields (JSON Lines, bound by exact name).
FRAUD_ASSESSMENT = "avaliacao_fraude"
FRAUD_VERDICT = "fraude"
FRAUD_SCORE = "score"
PROCESSED_AT = "data_processamento"
PAYMENT_METHOD = "forma_pagamento"
PAYMENT_ORDER_ID = "id_pedido"
STATUS = "status"
PAYMENT_AMOUNT = "valor_pagamento"
# Only the feed's newer layout has the card issuer's response code.
RESPONSE_CODE = "codigo_resposta"
PAYMENT_FEED_COLUMNS = [FRAUD_ASSESSMENT, PROCESSED_AT, PAYMENT_METHOD, PAYMENT_ORDER_ID, STATUS, PAYMENT_AMOUNT]

# Landing tables carry the file each row came from.
SOURCE_FILE = "source_file"
LINE_NUMBER = "line_number"

ORDERS_FEED_SCHEMA = T.StructType([T.StructField(name, T.StringType(), True) for name in ORDER_FEED_COLUMNS])

FRAUD_ASSESSMENT_TYPE = T.StructType(
    [
        T.StructField(FRAUD_VERDICT, T.StringType(), True),
        T.StructField(FRAUD_SCORE, T.StringType(), True),
    ]
)

PAYMENTS_FEED_SCHEMA = T.StructType(
    [
        T.StructField(FRAUD_ASSESSMENT, FRAUD_ASSESSMENT_TYPE, True),
        T.StructField(PROCESSED_AT, T.StringType(), True),
        T.StructField(PAYMENT_METHOD, T.StringType(), True),
        T.StructField(PAYMENT_ORDER_ID, T.StringType(), True),
        T.StructField(STATUS, T.StringType(), True),
        T.StructField(PAYMENT_AMOUNT, T.StringType(), True),
    ]
)

# Conformed names shared by both sides of the report.
C_ORDER_ID = "order_id"
C_STATE = "state"
C_ORDER_DATE = "order_date"
C_ORDER_TOTAL = "order_total"
C_PAYMENT_METHOD = "payment_method"
C_PAYMENT_STATUS = "payment_status"
C_FRAUD_FLAG = "fraud_flag"
C_PROCESSING_DATE = "processing_date"

REPORT_COLUMNS = [C_ORDER_ID, C_STATE, C_PAYMENT_METHOD, C_ORDER_TOTAL, C_ORDER_DATE]

# Names the published report carries on disk, in report column order.
PUBLISHED_NAMES = {
    C_ORDER_ID: "id_pedido",
    C_STATE: "UF",
    C_PAYMENT_METHOD: "forma_pagamento",
    C_ORDER_TOTAL: "valor_total",
    C_ORDER_DATE: "data_pedido",
}

MONEY = T.DecimalType(12, 2)
MONEY_SUM = T.DecimalType(22, 2)

# The payment methods the shop offers, as the feed spells them.
KNOWN_METHODS = ["credit_card", "pix", "boleto", "debit_card"]
