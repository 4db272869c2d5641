"""Column expressions for names, kinds and statements.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation and never call into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ddlharvest.schemas import KIND_LABELS


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: Column | str) -> Column:
    """Strip leading and trailing U+0020 only; tabs and other white space stay."""
    return F.trim(_col(c))


def blank(c: Column | str) -> Column:
    """True when a value is NULL or holds nothing but spaces."""
    c = _col(c)
    return c.isNull() | (trim_spaces(c) == F.lit(""))


def fold(c: Column | str) -> Column:
    """Case-folded, trimmed name, used wherever names match ignoring case."""
    return F.lower(trim_spaces(c))


def _kind_map(mapping: dict[str, str]) -> Column:
    args: list[Column] = []
    for k, v in mapping.items():
        args += [F.lit(k), F.lit(v)]
    return F.create_map(*args)


def kind_label(code: Column | str, mapping: dict[str, str] | None = None) -> Column:
    """Type label of a one-letter kind code, NULL for kinds never fetched."""
    return F.try_element_at(_kind_map(mapping or KIND_LABELS), _col(code))


def kind_code(label: Column | str, mapping: dict[str, str] | None = None) -> Column:
    """One-letter kind code of a type label, NULL for unknown labels."""
    inverse = {v: k for k, v in (mapping or KIND_LABELS).items()}
    return F.try_element_at(_kind_map(inverse), _col(label))


def normalize_newlines(c: Column | str) -> Column:
    """Replace every CR with LF, so CRLF becomes two LFs; length is unchanged."""
    return F.translate(_col(c), "\r", "\n")


def show_statement(
    db: Column | str,
    obj: Column | str,
    object_type: Column | str,
    keywords: dict[str, str] | None = None,
) -> Column:
    """`SHOW <keyword> <db>."<object>"` with double quotes in the name doubled.

    The keyword is the type label itself unless `keywords` maps labels to the
    words a particular source expects.
    """
    kw = _col(object_type)
    if keywords:
        kw = F.coalesce(F.try_element_at(_kind_map(keywords), kw), kw)
    quoted = F.replace(_col(obj), F.lit('"'), F.lit('""'))
    return F.concat(F.lit("SHOW "), kw, F.lit(" "), _col(db), F.lit('."'), quoted, F.lit('"'))


def char_length(c: Column | str) -> Column:
    """Length in Unicode code points as a bigint; NULL counts 0."""
    return F.coalesce(F.length(_col(c)), F.lit(0)).cast("bigint")


def line_count(c: Column | str) -> Column:
    """Number of LF characters plus one, and 0 for the empty string."""
    c = _col(c)
    lf = char_length(c) - char_length(F.replace(c, F.lit("\n"), F.lit("")))
    return F.when(char_length(c) == 0, F.lit(0).cast("bigint")).otherwise(lf + 1)


def error_reason(message: Column | str) -> Column:
    """Group an error message into a reason.

    White space runs collapse to one space and the ends are trimmed; a message
    that then starts with `[` and contains `]` keeps only the bracketed code.
    """
    collapsed = F.trim(F.regexp_replace(_col(message), r"\s+", " "))
    close = F.instr(collapsed, "]")
    return F.when(
        collapsed.startswith("[") & (close > 0), F.substring(collapsed, F.lit(1), close)
    ).otherwise(collapsed)
