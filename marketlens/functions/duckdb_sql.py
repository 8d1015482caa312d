"""DuckDB expressions equal to the Spark column functions, for cross-checking queries.

Each returns SQL text over a DuckDB expression. The query modules compose
them into reference SQL that states a result independently of Spark, and the
tests compare the two engines on the same tables.
"""

from __future__ import annotations

from marketlens.functions.parsing import MONTH_NAMES

_DATE_RE = "(" + "|".join(MONTH_NAMES) + ") [0-9]{1,2}, [0-9]{4}"


def strip(x: str) -> str:
    """Remove leading and trailing U+0020 spaces."""
    return f"trim({x}, ' ')"


def norm_name(x: str) -> str:
    """Lower-case, then strip outer spaces: the app-name join key."""
    return f"trim(lower({x}), ' ')"


def whole_number(x: str) -> str:
    """Integer part of a decimal written as text; junk gives NULL."""
    t = strip(x)
    sign = f"regexp_extract({t}, '^([+-]?)', 1)"
    digits = f"regexp_extract({t}, '^[+-]?([0-9]*)', 1)"
    return (
        f"(CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+(\\.[0-9]+)?|\\.[0-9]+)') "
        f"THEN TRY_CAST({sign} || CASE WHEN {digits} = '' THEN '0' ELSE {digits} END AS BIGINT) END)"
    )


def size_bytes(x: str) -> str:
    """Size text to bytes, as the Spark size parser."""
    return (
        f"(CASE WHEN {x} = 'Varies with device' THEN NULL "
        f"WHEN suffix({x}, 'M') THEN {whole_number(f"replace({x}, 'M', '')")} * 1000000 "
        f"WHEN suffix({x}, 'k') THEN {whole_number(f"replace({x}, 'k', '')")} * 1000 "
        f"ELSE {whole_number(x)} END)"
    )


def install_count(x: str) -> str:
    """Install bucket to a whole number, as the Spark install parser."""
    no_commas = f"replace({x}, ',', '')"
    return whole_number(f"regexp_replace({no_commas}, '\\+$', '')")


def update_date(x: str) -> str:
    """``January 7, 2018`` text to a date; anything else gives NULL."""
    return f"(CASE WHEN regexp_full_match({x}, '{_DATE_RE}') THEN TRY_CAST(try_strptime({x}, '%B %d, %Y') AS DATE) END)"


def price_numeric(x: str) -> str:
    """Price with only digits and dots kept, as double."""
    kept = f"regexp_replace({x}, '[^0-9.]', '', 'g')"
    return f"(CASE WHEN regexp_full_match({kept}, '([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') THEN TRY_CAST({kept} AS DOUBLE) END)"


def rating_value(x: str) -> str:
    """Rating text as double; NaN and junk give NULL."""
    d = f"TRY_CAST({x} AS DOUBLE)"
    return f"(CASE WHEN NOT isnan({d}) THEN {d} END)"


def sentiment_score(x: str) -> str:
    """Score text rounded half away from zero to 2 places on its decimal value."""
    t = strip(x)
    return (
        f"(CASE WHEN lower({t}) = 'nan' THEN 'NaN'::DOUBLE "
        f"ELSE coalesce(round(TRY_CAST({t} AS DECIMAL(38,24)), 2)::DOUBLE, round(TRY_CAST({t} AS DOUBLE), 2)) END)"
    )


def rounded_mean(x: str, scale: int = 6) -> str:
    """Aggregate: exact mean rounded half away from zero to 2 places, in integer arithmetic."""
    unit = 10 ** scale
    ints = f"(CASE WHEN NOT isnan({x}::DOUBLE) THEN round(({x})::DECIMAL(38,{scale}) * {unit})::HUGEINT END)"
    t = f"sum({ints})"
    n = f"count({ints})"
    return (
        f"(CASE WHEN {n} = 0 THEN NULL ELSE "
        f"(sign({t}) * ((2 * abs({t}) * 100 + {n} * {unit}) // (2 * {n} * {unit})))::DOUBLE / 100 END)"
    )


def missing_text(x: str) -> str:
    """NULL, empty or a ``nan`` placeholder."""
    return f"({x} IS NULL OR {x} = '' OR lower({strip(x)}) = 'nan')"


def score_value(x: str) -> str:
    """A score as double without rounding; 'nan' in any case gives NaN."""
    t = strip(x)
    return f"(CASE WHEN lower({t}) = 'nan' THEN 'NaN'::DOUBLE ELSE TRY_CAST({t} AS DOUBLE) END)"


def reasons(rules: list[tuple[str, str]]) -> str:
    """Sorted list of the names whose condition holds (NULL counts as not holding)."""
    tags = ", ".join(f"CASE WHEN {cond} THEN '{name}' END" for name, cond in rules)
    return f"list_sort(list_filter([{tags}], lambda x: x IS NOT NULL))"
