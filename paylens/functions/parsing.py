"""Typed readings of the feeds' text fields.

The feeds carry every value as text.  The readers here turn that text into
exact decimals, integers, instants and booleans.  The strict readers fail the
job on a non-NULL value that does not convert (a malformed value must never
turn silently into NULL); the lenient ones return NULL and serve the
profiling and validation jobs.  Strictness does not depend on the session's
ANSI setting: it is written into the expression with ``raise_error``.

Times are local wall-clock text ``yyyy-MM-ddTHH:mm:ss`` read as UTC, and the
calendar helpers derive days, hours and years from the instant in UTC, so
results do not depend on the session time zone either.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from paylens.schemas import FRAUD_VERDICT, MONEY, MONEY_SUM

WALL_CLOCK_PATTERN = "yyyy-MM-dd'T'HH:mm:ss"

# Texts a fraud verdict may use for true and for false (compared after
# removing outer white space and lower-casing).
VERDICT_TRUE_WORDS = ["t", "true", "y", "yes", "1"]
VERDICT_FALSE_WORDS = ["f", "false", "n", "no", "0"]

# White space removed around verdicts: space, tab, line breaks, form feed, vertical tab.
_OUTER_WS = " \t\n\r\f\u000b"
# A run of Unicode white space, including the ASCII separator controls.
_WS_RUN = r"(?U)[\s\x1c-\x1f]+"

_MONEY_TEXT = r"^-?[0-9]+(\.[0-9]+)?$"
_AMOUNT_TEXT = r"^-?[0-9]+\.[0-9]{2}$"
_GROUPED_AMOUNT_TEXT = r"^-?[0-9]{1,3}(\.[0-9]{3})*,[0-9]{2}$"
_QUANTITY_TEXT = r"^-?[0-9]+$"
_WALL_CLOCK_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}$"
_SCORE_TEXT = r"^[0-9]{1,3}$"


def _fail_unless(parsed: Column, raw: Column, what: str) -> Column:
    """``parsed``, NULL where ``raw`` is NULL, and a job failure where a set
    ``raw`` did not convert."""
    message = F.concat(F.lit(f"cannot read {what} from text '"), raw, F.lit("'"))
    return F.coalesce(parsed, F.when(raw.isNotNull(), F.raise_error(message)))


def money(c: Column) -> Column:
    """Text to decimal(12,2), rounding half away from zero (3.335 -> 3.34)."""
    return _fail_unless(c.try_cast(MONEY), c, "decimal(12,2)")


def quantity(c: Column) -> Column:
    """Text to a 32-bit integer; '2.0' or '1,5' fail."""
    return _fail_unless(c.try_cast("int"), c, "int")


def _utc_text(c: Column) -> Column:
    # The text carries no zone; pinning it to UTC makes the instant independent
    # of the session time zone while keeping the pattern exact.
    return F.concat(c, F.lit("+00:00"))


def wall_clock_utc_lenient(c: Column, pattern: str = WALL_CLOCK_PATTERN) -> Column:
    """Wall-clock text read as UTC, NULL when it does not match the pattern."""
    return F.try_to_timestamp(_utc_text(c), F.lit(pattern + "XXX"))


def wall_clock_utc(c: Column, pattern: str = WALL_CLOCK_PATTERN) -> Column:
    """Wall-clock text read exactly as ``pattern`` in UTC; a set value that
    does not match (a space for T, fractional seconds, a zone suffix, an
    impossible date) fails the job."""
    return _fail_unless(wall_clock_utc_lenient(c, pattern), c, "timestamp")


def _unix_seconds(ts: Column) -> Column:
    return F.unix_seconds(ts)


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC."""
    return F.date_from_unix_date(F.floor(_unix_seconds(ts) / F.lit(86400)).cast("int"))


def landing_day(source_file: Column) -> Column:
    """The day a landing file arrived, from the ``dt=`` folder in its path; NULL
    when the path has none."""
    return F.regexp_extract(source_file, r"dt=([0-9]{4}-[0-9]{2}-[0-9]{2})", 1).try_cast("date")


def utc_year(ts: Column) -> Column:
    """Calendar year of an instant in UTC."""
    return F.year(utc_date(ts))


def utc_month(ts: Column) -> Column:
    """First day of the UTC calendar month of an instant."""
    return F.trunc(utc_date(ts), "month")


def utc_hour(ts: Column) -> Column:
    """Hour of day, 0 to 23, of an instant in UTC."""
    return F.floor(F.pmod(_unix_seconds(ts), F.lit(86400)) / F.lit(3600)).cast("int")


def order_total(price: Column, qty: Column) -> Column:
    """Rounded unit price times quantity, narrowed to decimal(12,2).

    NULL when either side is NULL; a product beyond 9,999,999,999.99 in size
    fails the job rather than overflow quietly."""
    product = price * qty
    return _fail_unless(product.try_cast(MONEY), product.cast("string"), "decimal(12,2) order total")


def normalize_text(c: Column) -> Column:
    """Surrounding spaces removed, then lower-cased (tabs are kept)."""
    return F.lower(F.trim(c))


def status_text(c: Column) -> Column:
    """The payment status as the report compares it: spaces trimmed, lower case."""
    return normalize_text(c)


def status_flag(c: Column) -> Column:
    """Three-valued payment status: 'true' -> true, 'false' -> false, else NULL."""
    t = normalize_text(c)
    return F.when(t == "true", F.lit(True)).when(t == "false", F.lit(False))


def fraud_verdict(assessment: Column) -> Column:
    """The raw verdict text inside the fraud assessment; NULL for a NULL struct."""
    return assessment.getField(FRAUD_VERDICT)


def verdict_boolean(c: Column) -> Column:
    """Boolean reading of a verdict text, NULL when it has none."""
    t = F.lower(F.btrim(c, F.lit(_OUTER_WS)))
    return F.when(t.isin(VERDICT_TRUE_WORDS), F.lit(True)).when(t.isin(VERDICT_FALSE_WORDS), F.lit(False))


def verdict_boolean_strict(c: Column) -> Column:
    """Boolean reading of a verdict text; an unreadable set text fails the job."""
    return _fail_unless(verdict_boolean(c), c, "boolean fraud verdict")


def product_key(c: Column) -> Column:
    """Product text with outer white space removed, inner runs made one space,
    lower-cased (accents kept)."""
    return F.lower(F.trim(F.regexp_replace(c, _WS_RUN, " ")))


def is_blank_id(c: Column) -> Column:
    """True for a NULL id or one made only of white space."""
    return c.isNull() | F.regexp_like(c, F.lit(r"(?U)^[\s\x1c-\x1f]*$"))


def is_money_text(c: Column) -> Column:
    """Price text: optional '-', digits, optional '.' and digits, fitting decimal(12,2)."""
    return F.regexp_like(c, F.lit(_MONEY_TEXT)) & c.try_cast(MONEY).isNotNull()


def is_quantity_text(c: Column) -> Column:
    """Quantity text: optional '-' and digits within the int range."""
    return F.regexp_like(c, F.lit(_QUANTITY_TEXT)) & c.try_cast("int").isNotNull()


def is_wall_clock_text(c: Column) -> Column:
    """A real date and time written exactly yyyy-MM-ddTHH:mm:ss."""
    return F.regexp_like(c, F.lit(_WALL_CLOCK_TEXT)) & wall_clock_utc_lenient(c).isNotNull()


def is_amount_text(c: Column) -> Column:
    """Payment amount text: optional '-', digits, '.', two digits."""
    return F.regexp_like(c, F.lit(_AMOUNT_TEXT))


def amount_value(c: Column) -> Column:
    """Payment amount from text such as ``1234.56``, ``1.234,56`` or either after
    ``R$ ``; NULL for any other text."""
    text = F.regexp_replace(c, r"^R\$ ", "")
    grouped = F.regexp_like(text, F.lit(_GROUPED_AMOUNT_TEXT))
    plain = F.when(grouped, F.translate(F.translate(text, ".", ""), ",", ".")).when(is_amount_text(text), text)
    return plain.try_cast(MONEY_SUM)


def score_value(c: Column) -> Column:
    """Fraud score 0 to 100 from text of one to three digits (outer spaces
    removed); NULL otherwise."""
    t = F.trim(c)
    v = t.try_cast("int")
    return F.when(F.regexp_like(t, F.lit(_SCORE_TEXT)) & (v <= 100), v)


def is_score_text(c: Column) -> Column:
    return score_value(c).isNotNull()
