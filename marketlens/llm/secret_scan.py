"""Secrets in whole texts: keyword automaton, anchored patterns, checksums.

An Aho-Corasick automaton finds the few keywords that can begin a secret in one
pass over the lower-cased text. Patterns run only at those places, anchored.
Runs of hexadecimal digits have no keyword and are found by one plain pattern.
GitHub and npm tokens end in a CRC-32 of their body, written in base 62; only
tokens whose checksum fits are reported, so random text of that form is not.

Spans count code points, with the end exclusive. Matches of one kind never
overlap: the leftmost wins, and a match too short to be a secret still uses up
its characters. A null or empty text has no spans; rows are independent.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Kinds in the order in which spans with equal start are listed.
KINDS = ["assign", "access", "hex", "checked"]

MIN_ASSIGNED, MIN_ACCESS, MIN_HEX = 6, 20, 24

_ASSIGNMENT = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([a-z0-9+/_.=-]+)""")
_ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(rf"[0-9a-f]{{{MIN_HEX},}}")
_CHECKED = re.compile(r"(?:gh[pousr]|npm)_([A-Za-z0-9]{30})([A-Za-z0-9]{6})(?![A-Za-z0-9])")
_KEYWORDS = {
    **dict.fromkeys(["password", "passwd", "secret", "token", "apikey", "api_key"], "assign"),
    "akia": "access",
    **dict.fromkeys(["ghp_", "gho_", "ghu_", "ghs_", "ghr_", "npm_"], "checked"),
}
_BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"

_automaton = ahocorasick.Automaton()
for _word, _kind in _KEYWORDS.items():
    _automaton.add_word(_word, (_kind, len(_word)))
_automaton.make_automaton()


def checksum(body: str) -> str:
    """The six base-62 digits of the CRC-32 of a token's body."""
    value, digits = zlib.crc32(body.encode("ascii")), ""
    for _ in range(6):
        value, digit = divmod(value, 62)
        digits = _BASE62[digit] + digits
    return digits


def find(text: str) -> list[tuple[str, int, int]]:
    """Spans of one text as (kind, start, end), by start and then kind."""
    lowered = text.encode("utf-8").lower().decode("utf-8")  # A-Z only, so positions stay
    spans = [*_near_keywords(text, lowered), *(("hex", *m.span()) for m in _HEX.finditer(text))]
    return sorted(spans, key=lambda span: (span[1], KINDS.index(span[0])))


def _near_keywords(text: str, lowered: str) -> Iterator[tuple[str, int, int]]:
    free = dict.fromkeys(KINDS, 0)  # where the next match of a kind may start
    for end, (kind, length) in _automaton.iter(lowered):
        start = end + 1 - length
        if start < free[kind]:
            continue
        if kind == "assign":
            match = _ASSIGNMENT.match(lowered, start)
            good = match and len(match[1]) >= MIN_ASSIGNED
        elif kind == "access":
            match = _ACCESS_KEY.match(text, start)
            good = match and len(match[0]) >= MIN_ACCESS
        else:
            match = _CHECKED.match(text, start)
            good = match and checksum(match[1]) == match[2]
        if match:
            free[kind] = match.end()
        if good:
            yield kind, start, match.end()


def secret_spans(text: Column) -> Column:
    """Array of ``(kind, start, end)`` for each secret in a text column."""

    @F.pandas_udf("array<struct<kind:string,start:int,end:int>>")
    def spans(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: [{"kind": kind, "start": start, "end": end} for kind, start, end in find(text)])

    return spans(F.coalesce(text, F.lit("")))
