"""Column expressions: text normalisation, lenient parsers, rounding and labels.

Every function takes and returns a ``pyspark.sql.Column`` and uses only
built-in expressions, so it stays inside whole-stage code generation and
gives the same answer whether ANSI mode is on or off.
"""

from marketlens.functions.text import normalize_name, strip_spaces, alnum_key
from marketlens.functions.parsing import (
    whole_number,
    review_count,
    size_bytes,
    install_count,
    update_date,
    price_numeric,
    rating_value,
    sentiment_score,
)
from marketlens.functions.numeric import rounded_mean, round_half_up, decimal_of
from marketlens.functions.labels import (
    install_label,
    size_label,
    dollar_fixed,
    dollar_trimmed,
    trimmed_number,
)

__all__ = [
    "normalize_name",
    "strip_spaces",
    "alnum_key",
    "whole_number",
    "review_count",
    "size_bytes",
    "install_count",
    "update_date",
    "price_numeric",
    "rating_value",
    "sentiment_score",
    "rounded_mean",
    "round_half_up",
    "decimal_of",
    "install_label",
    "size_label",
    "dollar_fixed",
    "dollar_trimmed",
    "trimmed_number",
]
