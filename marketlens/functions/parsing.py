"""Lenient parsers for the text columns of scraped listings and reviews.

All parsers use ``try_*`` expressions and explicit pattern checks, so junk
turns into NULL instead of failing the job, and the result never depends on
``spark.sql.ansi.enabled``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A whole number as text: optional sign, digits, optional fraction, or a bare fraction.
_NUMBER = r"^([+-]?)([0-9]*)(\.[0-9]+)?\z"
_HAS_DIGITS = r"^[+-]?([0-9]+(\.[0-9]+)?|\.[0-9]+)\z"
# A decimal number, possibly with an exponent as scraped scores have it.
_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# English month names, as written in the store's "January 7, 2018" dates.
MONTH_NAMES = (
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
)
_DATE_TEXT = r"^(" + "|".join(MONTH_NAMES) + r") [0-9]{1,2}, [0-9]{4}\z"


def whole_number(c: Column) -> Column:
    """Integer part of a decimal written as text, as bigint.

    Outer spaces are removed; ``'8.7'`` gives 8, ``'.5'`` gives 0, ``' 12 '``
    gives 12. Anything else (``'3.0M'``, ``'1e3'``, ``'1,234'``, empty) and
    values beyond the bigint range give NULL.
    """
    t = F.trim(c)
    sign = F.regexp_extract(t, _NUMBER, 1)
    digits = F.regexp_extract(t, _NUMBER, 2)
    integral = F.concat(sign, F.when(digits == "", F.lit("0")).otherwise(digits))
    return F.when(t.rlike(_HAS_DIGITS), integral.try_cast("bigint")).cast("bigint")


def review_count(c: Column) -> Column:
    """Review counts: the whole-number rule."""
    return whole_number(c)


def size_bytes(c: Column, exact: bool = False) -> Column:
    """App size in bytes from ``8.7M``, ``512k``, ``900`` or ``Varies with device``.

    Suffixes are case-sensitive: ``M`` is a million and ``k`` a thousand. By
    default the number is cut to its integer part before multiplying, so
    ``8.7M`` is 8,000,000; ``exact=True`` keeps the fraction (8,700,000).
    Overflow gives NULL.
    """

    def scaled(unit: str, factor: int) -> Column:
        rest = F.regexp_replace(c, unit, "")
        if exact:
            value = F.trim(rest).try_cast("decimal(38,10)")
            value = F.when(F.trim(rest).rlike(_HAS_DIGITS), value)
            return F.floor(value * F.lit(factor)).try_cast("bigint")
        return F.try_multiply(whole_number(rest), F.lit(factor).cast("bigint"))

    return (
        F.when(c == "Varies with device", F.lit(None).cast("bigint"))
        .when(c.endswith("M"), scaled("M", 1_000_000))
        .when(c.endswith("k"), scaled("k", 1_000))
        .otherwise(whole_number(c))
    )


def install_count(c: Column) -> Column:
    """Install bucket ``10,000+`` to 10000: drop commas, then one trailing ``+``."""
    no_commas = F.regexp_replace(c, ",", "")
    return whole_number(F.regexp_replace(no_commas, r"\+\z", ""))


def update_date(c: Column) -> Column:
    """``January 7, 2018`` to a date; any other shape or an impossible day gives NULL."""
    return F.when(c.rlike(_DATE_TEXT), F.try_to_date(c, "MMMM d, yyyy"))


def price_numeric(c: Column) -> Column:
    """Keep only ASCII digits and dots and read the rest as double (``$2.99`` -> 2.99)."""
    kept = F.regexp_replace(c, r"[^0-9.]", "")
    return F.when(kept.rlike(r"^([0-9]+(\.[0-9]*)?|\.[0-9]+)$"), kept.try_cast("double"))


def rating_value(c: Column, nan_as_null: bool = True) -> Column:
    """Rating text as double; junk and NULL give NULL, and so does ``NaN`` unless ``nan_as_null=False``.

    Keeping NaN reproduces a listing table whose ratings were never cleaned:
    one NaN then turns its group's mean into NaN.
    """
    number = F.when(F.trim(c).rlike(_DECIMAL), c.try_cast("double"))
    return number if nan_as_null else F.when(F.lower(F.trim(c)) == "nan", F.lit(float("nan"))).otherwise(number)


def sentiment_score(c: Column, places: int | None = 2) -> Column:
    """A sentiment score as double, rounded half away from zero on its written value.

    ``'nan'`` in any case gives NaN, unreadable text NULL. Rounding happens in
    decimal so ``0.285`` gives 0.29 and ``-0.001`` gives 0.0. ``places=None``
    skips the rounding.
    """
    t = F.trim(c)
    fine = t.try_cast("decimal(38,24)")
    wide = t.try_cast("double")
    if places is None:
        value = wide
    else:
        value = F.coalesce(F.round(fine, places).cast("double"), F.round(wide, places))
    return F.when(F.lower(t) == "nan", F.lit(float("nan"))).when(t.rlike(_DECIMAL), value)
