"""Column expressions: parsing, normalising and validating feed text.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation on the executors; none of them is a Python UDF.
"""

from paylens.functions.parsing import (
    WALL_CLOCK_PATTERN,
    amount_value,
    fraud_verdict,
    is_money_text,
    is_amount_text,
    is_quantity_text,
    is_score_text,
    is_wall_clock_text,
    is_blank_id,
    landing_day,
    money,
    normalize_text,
    order_total,
    product_key,
    quantity,
    score_value,
    status_flag,
    status_text,
    utc_date,
    utc_hour,
    utc_month,
    utc_year,
    verdict_boolean,
    verdict_boolean_strict,
    wall_clock_utc,
    wall_clock_utc_lenient,
)
