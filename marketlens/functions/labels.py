"""Display labels used by the dashboard panels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def trimmed_number(c: Column) -> Column:
    """A double as its shortest decimal text with trailing fractional zeros removed.

    9.0 gives ``9``, 1.5 gives ``1.5``, 0.33 gives ``0.33``.
    """
    text = c.cast("decimal(38,18)").cast("string")
    no_zeros = F.regexp_replace(text, r"0+$", "")
    return F.regexp_replace(no_zeros, r"\.$", "")


def install_label(c: Column) -> Column:
    """Short install label: ``5M+`` from 5,000,000, ``1k+`` from 1,500, ``500`` below 1,000."""

    def unit(divisor: int, suffix: str) -> Column:
        return F.concat(F.call_function("div", c, F.lit(divisor)).cast("string"), F.lit(suffix))

    return (
        F.when(c >= 1_000_000_000, unit(1_000_000_000, "B+"))
        .when(c >= 1_000_000, unit(1_000_000, "M+"))
        .when(c >= 1_000, unit(1_000, "k+"))
        .otherwise(c.cast("string"))
    )


def _one_decimal(c: Column, divisor: int) -> Column:
    return F.round(c.cast("decimal(38,18)") / F.lit(divisor), 1).cast("decimal(38,1)").cast("string")


def size_label(c: Column) -> Column:
    """Short size label: ``4.3Mb``, ``12.0Kb`` or ``900b``; NULL stays NULL."""
    return (
        F.when(c >= 1_000_000, F.concat(_one_decimal(c, 1_000_000), F.lit("Mb")))
        .when(c >= 1_000, F.concat(_one_decimal(c, 1_000), F.lit("Kb")))
        .when(c.isNotNull(), F.concat(trimmed_number(c), F.lit("b")))
    )


def dollar_fixed(c: Column) -> Column:
    """``$`` and a number with exactly two decimals (``$1.50``); ``$`` alone for NULL."""
    return F.concat(F.lit("$"), F.coalesce(c.cast("decimal(38,2)").cast("string"), F.lit("")))


def dollar_trimmed(c: Column) -> Column:
    """``$`` and a number without trailing fractional zeros (``$9``, ``$1.5``); ``$`` for NULL."""
    return F.concat(F.lit("$"), F.coalesce(trimmed_number(c), F.lit("")))
