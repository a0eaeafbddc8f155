"""Text expressions: title case, SQL quoting, phone numbers and fields of
response bodies. All are built-in column expressions, so they run inside
whole-stage code generation with no Python worker.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Runs of Unicode letters and digits, and the runs between them.
_RUNS = r"([\p{L}\p{N}]+|[^\p{L}\p{N}]+)"
_WORD_START = r"^[\p{L}\p{N}]"


def title_case(col: Column) -> Column:
    """Upper-case the first character of each run of letters and digits and
    lower-case the rest of the run; other characters are kept.

    ``anne-marie o'neil 500MG/tab`` becomes ``Anne-Marie O'Neil 500mg/Tab``.
    Spark's ``initcap`` only starts words after white space, so the runs are
    split out with a regular expression and re-joined.
    """
    runs = F.regexp_extract_all(col, F.lit(_RUNS), 1)
    cased = F.transform(
        runs,
        lambda r: F.when(
            r.rlike(_WORD_START),
            F.concat(F.upper(F.substring(r, 1, 1)), F.lower(F.substring(r, 2, 1 << 30))),
        ).otherwise(r),
    )
    return F.when(col.isNotNull(), F.array_join(cased, ""))


def quote_literal(col: Column) -> Column:
    """Wrap in single quotes, doubling inner quotes; NULL stays NULL."""
    return F.concat(F.lit("'"), F.replace(col, F.lit("'"), F.lit("''")), F.lit("'"))


def normalize_phone(phone: Column, clean_first: bool = False) -> Column:
    """International form of an Indonesian phone number.

    ``c`` is the number without spaces. A ``08`` prefix becomes ``628`` and a
    ``+62`` prefix ``62``; anything else is ``c``. By default the digits after
    the prefix are cut from the raw text (characters 3-22, or 4-23), so a
    leading space shifts the cut and inner spaces survive. ``clean_first``
    takes all of ``c`` after the prefix instead.
    """
    c = F.replace(phone, F.lit(" "), F.lit(""))
    src, length = (c, 1 << 30) if clean_first else (phone, 20)
    return (
        F.when(c.startswith("08"), F.concat(F.lit("628"), F.substring(src, 3, length)))
        .when(c.startswith("+62"), F.concat(F.lit("62"), F.substring(src, 4, length)))
        .otherwise(c)
    )


def valid_phone_length(phone: Column, low: int = 10, high: int = 15) -> Column:
    """Raw length between ``low`` and ``high`` characters inclusive."""
    return F.length(phone).between(low, high)


def field_text(body: Column, field: str, space_before_quote: bool = False) -> Column:
    """Text of a JSON string field, found textually.

    The characters after the first ``"field":"`` (optionally with white space
    before the opening quote) up to the next double quote, or to the end of
    a truncated body. NULL when the body is NULL or has no such text. Being
    textual, it also reads truncated JSON and HTML error pages.
    """
    gap = r"\s*" if space_before_quote else ""
    pattern = '"' + re.escape(field) + '":' + gap + '"([^"]*)'
    return F.when(body.rlike(pattern), F.regexp_extract(body, pattern, 1))


def json_text(body: Column, field: str) -> Column:
    """Text of a JSON string field with its escapes resolved, also in a truncated body."""
    value = F.regexp_extract(body, '"' + re.escape(field) + r'":\s*"((?:[^"\\]|\\.)*+)"', 1)
    return F.when(body.contains(f'"{field}":'), F.from_json(F.concat(F.lit('["'), value, F.lit('"]')), "array<string>")[0])
