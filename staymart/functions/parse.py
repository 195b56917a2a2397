"""Typing the landed text.

Scraped files deliver every value as text. These expressions turn that text
into typed values without ever raising: text that does not match the expected
shape becomes NULL. They are plain Spark SQL expressions, so they stay inside
whole-stage code generation and work the same with ANSI mode on or off.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shapes accepted by the parsers, as regular expressions.
MONEY_PATTERN = r"^\$?([0-9]{1,3}(,[0-9]{3})+|[0-9]+)(\.[0-9]+)?\z"
MONEY_TWO_DECIMALS_PATTERN = r"^\$?([0-9]{1,3}(,[0-9]{3})+|[0-9]+)\.[0-9]{2}\z"
INTEGER_PATTERN = r"^-?[0-9]+(\.0+)?\z"
DECIMAL_PATTERN = r"^-?[0-9]+(\.[0-9]+)?\z"
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
JSON_STRING = r'"(?:[^"\\\x00-\x1F]++|\\(?:["\\/bfnrt]|u[0-9a-fA-F]{4}))*+"'
JSON_STRINGS_PATTERN = rf"^[ \t\n\r]*\[[ \t\n\r]*(?:{JSON_STRING}[ \t\n\r]*(?:,[ \t\n\r]*{JSON_STRING}[ \t\n\r]*)*+)?\][ \t\n\r]*\z"
DIGITS_PATTERN = r"^[0-9]+\z"

MONEY_TYPE = "decimal(12,2)"
SCORE_TYPE = "decimal(5,2)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def flag(c: Column | str) -> Column:
    """1 when the text is exactly 't', otherwise 0 (NULL and 'T' included)."""
    return F.when(_col(c) == F.lit("t"), F.lit(1)).otherwise(F.lit(0))


def money(c: Column | str) -> Column:
    """Money text such as '$1,234.50' to decimal(12,2); '$' and commas optional."""
    c = _col(c)
    cleaned = F.regexp_replace(c, r"[$,]", "")
    return F.when(c.rlike(MONEY_PATTERN), cleaned.try_cast(MONEY_TYPE))


def integer(c: Column | str) -> Column:
    """Integer text, also with a zero fraction such as '2.0', to int."""
    c = _col(c)
    whole = F.regexp_replace(c, r"\.0+$", "")
    return F.when(c.rlike(INTEGER_PATTERN), whole.try_cast("int"))


def big_integer(c: Column | str) -> Column:
    """Identifier text of decimal digits to bigint."""
    c = _col(c)
    return F.when(c.rlike(INTEGER_PATTERN), F.regexp_replace(c, r"\.0+$", "").try_cast("bigint"))


def decimal(c: Column | str, type_name: str = SCORE_TYPE) -> Column:
    """Plain decimal text such as '4.85' or '5.0' to the given decimal type."""
    c = _col(c)
    return F.when(c.rlike(DECIMAL_PATTERN), c.try_cast(type_name))


def double(c: Column | str) -> Column:
    """Plain decimal text, such as a coordinate, to double."""
    c = _col(c)
    return F.when(c.rlike(DECIMAL_PATTERN), c.try_cast("double"))


def strict_date(c: Column | str) -> Column:
    """Text in exactly yyyy-MM-dd form to a date; impossible dates give NULL.

    The pattern pins the shape, and a plain cast, which rejects impossible
    days such as 2025-02-29, does the rest; it is much cheaper per row than a
    formatter-based parse.
    """
    c = _col(c)
    return F.when(c.rlike(DATE_PATTERN), c.try_cast("date"))


def string_list(c: Column | str) -> Column:
    """A JSON array of strings to array<string>; any other text gives NULL.

    Spark's reader also takes single quotes, numbers and text after the array,
    so the pattern decides what is valid and the reader only decodes it.
    """
    c = _col(c)
    return F.when(c.rlike(JSON_STRINGS_PATTERN), F.from_json(c, "array<string>"))


def trimmed_set(c: Column | str) -> Column:
    """Distinct elements of a string list after trimming outer spaces."""
    return F.array_distinct(F.transform(_col(c), lambda x: F.trim(x)))


def effective_price(adjusted: Column | str, listed: Column | str) -> Column:
    """The day's price: the adjusted price when known, else the listed price."""
    return F.coalesce(_col(adjusted), _col(listed))
