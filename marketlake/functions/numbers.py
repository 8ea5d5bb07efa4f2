"""Number parsing for export cells and quote fields, exact in decimal arithmetic."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .codes import WHITESPACE, trim_whitespace

# Measures parsed without the table's bounds (same rounding), for constraint checks. A number beyond
# even this type is held at its limit, so that a check of the bounds still sees it.
UNBOUNDED = T.DecimalType(38, 4)
_LIMIT = Decimal("9" * 34)
_WHOLE = T.DecimalType(38, 0)


# A plain decimal number with an optional exponent; other text is not tried (a failed cast is costly).
_DIGITS = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
_NUMBER = rf"^{_DIGITS}\z"
_SPACED_NUMBER = rf"^[{WHITESPACE}]*{_DIGITS}[{WHITESPACE}]*\z"


def _to_decimal(text: Column, dtype: T.DecimalType) -> Column:
    # Straight string -> decimal: a double would accept NaN, inf and '1d'.
    return F.when(text.rlike(_NUMBER), text.try_cast(dtype))


def grouped_number_text(c: Column) -> Column:
    """The number in an export cell without thousands commas and outer white space, NULL for other text.

    Only cells that have such white space are trimmed, since trimming costs more than all the rest.
    """
    text = F.replace(c, F.lit(","), F.lit(""))
    return F.when(text.rlike(_NUMBER), text).when(text.rlike(_SPACED_NUMBER), trim_whitespace(text))


def unbounded_number(text: Column) -> Column:
    """A number's text as a decimal wide enough for any value: 1e35 stays out of range."""
    limit = F.lit(_LIMIT).cast(UNBOUNDED)
    return F.coalesce(text.try_cast(UNBOUNDED), F.when(text.startswith("-"), -limit).when(text.isNotNull(), limit))


def parse_grouped_number(c: Column, dtype: T.DecimalType) -> Column:
    """Export measure: drop thousands commas, trim, read as a decimal rounded half-up.

    ``1,234.5`` -> 1234.5, ``1e3`` -> 1000; ``-``, ``(0.05)``, ``1 000``, NaN, infinity or a value
    that does not fit the type -> NULL.
    """
    return grouped_number_text(c).try_cast(dtype)


def parse_unbounded_number(c: Column) -> Column:
    """Export measure like ``parse_grouped_number``, wide enough for any value."""
    return unbounded_number(grouped_number_text(c))


def parse_plain_number(c: Column, dtype: T.DecimalType) -> Column:
    """Quote field or history CSV cell: a plain number (exponent allowed, no commas), else NULL."""
    return _to_decimal(trim_whitespace(c), dtype)


def _significant(text: Column) -> tuple[Column, Column]:
    """A number's digits without zeros at either end or sign, and the power of ten they are multiplied by."""
    mantissa, exponent = F.regexp_extract(text, r"^[+-]?([\d.]*)", 1), F.regexp_extract(text, r"[eE](.*)$", 1)
    decimals = F.length(F.regexp_extract(mantissa, r"\.(\d*)$", 1))
    digits = F.replace(mantissa, F.lit("."), F.lit(""))
    whole = F.regexp_extract(digits, r"^0*(\d*?)0*$", 1)
    dropped = F.length(F.regexp_extract(digits, r"(0*)$", 1))
    power = F.when(exponent == "", F.lit(0)).otherwise(exponent.try_cast("int"))
    return F.when(whole == "", F.lit("0")).otherwise(whole), power.cast("long") - decimals + dropped


_LIMB = 16  # digits; the sum of a million products of two limbs still fits a decimal


def _limbs(digits: Column) -> Column:
    """Groups of digits as whole numbers, lowest first."""
    count = F.ceil(F.length(digits) / _LIMB).cast("int")
    padded = F.lpad(digits, count * _LIMB, F.lit("0"))
    return F.transform(F.sequence(F.lit(1), count), lambda i: F.substring(padded, (count - i) * _LIMB + 1, F.lit(_LIMB)).cast("decimal(16,0)"))


def _long_product(a: Column, b: Column) -> Column:
    """Digits of the product of two whole numbers of any length, multiplied limb by limb as on paper."""
    left, right = _limbs(a), _limbs(b)
    zero = F.lit(0).cast(_WHOLE)

    def column(k: Column) -> Column:
        terms = lambda total, i: (total + F.coalesce(F.get(left, i) * F.get(right, k - i), zero)).cast(_WHOLE)
        return F.aggregate(F.sequence(F.lit(0), k), zero, terms)

    def carried(done: Column, total: Column) -> Column:
        total = total + done["carry"]
        limb = (total % F.lit(10**_LIMB)).cast("decimal(16,0)").cast("string")
        rest = F.floor(total / F.lit(10**_LIMB).cast("decimal(17,0)")).cast(_WHOLE)
        return F.struct(rest.alias("carry"), F.concat(F.lpad(limb, _LIMB, "0"), done["digits"]).alias("digits"))

    columns = F.transform(F.sequence(F.lit(0), F.size(left) + F.size(right)), column)
    return F.aggregate(columns, F.struct(zero.alias("carry"), F.lit("").alias("digits")), carried)["digits"]


def traded_value(price: Column, volume: Column, dtype: T.DecimalType) -> Column:
    """price x volume of two plain-number texts, multiplied exactly and rounded half-up once.

    NULL if either is no number or has an exponent beyond 32 bits, or if the product does not fit the type.
    """
    texts = [trim_whitespace(c) for c in (price, volume)]
    (a, a_power), (b, b_power) = map(_significant, texts)
    short = F.length(a) + F.length(b) <= 38
    digits = F.when(short, (a.try_cast(_WHOLE) * b.try_cast(_WHOLE)).cast(_WHOLE).cast("string")).otherwise(_long_product(a, b))
    sign = F.when(texts[0].startswith("-") != texts[1].startswith("-"), F.lit("-")).otherwise(F.lit(""))
    product = F.concat(sign, digits, F.lit("E"), (a_power + b_power).cast("string"))
    return F.when(texts[0].rlike(_NUMBER) & texts[1].rlike(_NUMBER), product.try_cast(dtype))
