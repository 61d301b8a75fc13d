"""Small raw feeds built in memory for the tests; all values are made up.

Orders default to a 2025 order in SP; payments default to a refused payment
judged legitimate.  Every value is text, as in the feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paylens import schemas as S

ORDER_DEFAULTS = {
    S.ORDER_ID: "1",
    S.PRODUCT: "luminária de mesa azul",
    S.UNIT_PRICE: "12.50",
    S.QUANTITY: "8",
    S.CREATED_AT: "2025-08-21T16:42:07",
    S.STATE: "SP",
    S.CUSTOMER_ID: "70415",
    S.SOURCE_FILE: "landing/orders/dt=2025-08-21/part-0.csv.gz",
}

PAYMENT_DEFAULTS = {
    "fraude": "false",
    "score": "34",
    S.PROCESSED_AT: "2025-08-22T07:15:33",
    S.PAYMENT_METHOD: "credit_card",
    S.PAYMENT_ORDER_ID: "1",
    S.STATUS: "false",
    S.PAYMENT_AMOUNT: "100.00",
    S.SOURCE_FILE: "landing/payments/dt=2025-08-22/part-0.json",
}

ORDERS_SCHEMA = ", ".join(f"{c} string" for c in S.ORDER_FEED_COLUMNS + [S.SOURCE_FILE])
PAYMENTS_SCHEMA = (
    "avaliacao_fraude struct<fraude:string,score:string>, data_processamento string, forma_pagamento string, "
    "id_pedido string, status string, valor_pagamento string, source_file string"
)

MISSING = object()


def orders(spark: SparkSession, *rows: dict) -> DataFrame:
    data = []
    for row in rows:
        values = {**ORDER_DEFAULTS, **row}
        data.append(tuple(values[c] for c in S.ORDER_FEED_COLUMNS + [S.SOURCE_FILE]))
    return spark.createDataFrame(data, ORDERS_SCHEMA)


def payments(spark: SparkSession, *rows: dict) -> DataFrame:
    """Payment rows; ``assessment=None`` gives a NULL fraud assessment."""
    data = []
    for row in rows:
        values = {**PAYMENT_DEFAULTS, **row}
        if "assessment" in row and row["assessment"] is None:
            assessment = None
        else:
            assessment = (values["fraude"], values["score"])
        data.append(
            (
                assessment,
                values[S.PROCESSED_AT],
                values[S.PAYMENT_METHOD],
                values[S.PAYMENT_ORDER_ID],
                values[S.STATUS],
                values[S.PAYMENT_AMOUNT],
                values[S.SOURCE_FILE],
            )
        )
    return spark.createDataFrame(data, PAYMENTS_SCHEMA)
