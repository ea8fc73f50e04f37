"""Column expressions for splitting and validating raw delimited text.

The feeds are parsed with Spark's own ``split`` and regular expressions so that
parsing runs inside whole-stage code generation, one pass, no Python per row.

Two rules follow the JVM's ``String.split``:
trailing empty fields are dropped (Spark's ``split`` keeps them, so trailing
delimiters are removed first) and a survey field may contain commas inside
double quotes, which stay part of the value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Stands for a comma that separates fields while a quoted line is split; a line
# holds no line feed.
FIELD_MARK = "\n"

# Whole numbers as the JVM's integer parsers accept them (ASCII digits, optional sign).
WHOLE_NUMBER = r"^[+-]?[0-9]+\z"

# Decimal numbers as a float parser accepts them: sign, digits with an optional
# point and exponent, or NaN / Infinity.
DECIMAL_NUMBER = r"^[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)\z"


def drop_trailing_delimiters(line: Column, delimiter: str) -> Column:
    """Remove a run of delimiters at the end of the line (trailing empty fields)."""
    return F.rtrim(line, F.lit(delimiter))


def split_fields(line: Column, delimiter: str, keep_trailing_empty: bool = False) -> Column:
    """Split at every occurrence of a single-character delimiter, no quoting."""
    text = line if keep_trailing_empty else drop_trailing_delimiters(line, delimiter)
    return F.split(text, _escape(delimiter), -1)


def split_quoted_csv(line: Column) -> Column:
    """Split at commas outside double quotes; quotes stay in the values.

    A comma separates fields when an even number of double quotes follows it.
    The line is cut at its quotes, commas are marked in every second stretch
    counted from the end, and the rejoined line is split at the marks, so the
    cost grows with the line's length whatever it holds.
    """
    text = drop_trailing_delimiters(line, ",")

    def marked(stretches: Column) -> Column:
        def mark(stretch: Column, k: Column) -> Column:
            outside = (F.size(stretches) - k) % 2 == 1
            return F.when(outside, F.replace(stretch, F.lit(","), F.lit(FIELD_MARK))).otherwise(stretch)

        return F.split(F.array_join(F.transform(stretches, mark), '"'), FIELD_MARK, -1)

    return F.when(F.instr(text, '"') == 0, F.split(text, ",", -1)).otherwise(
        bind(F.split(text, '"', -1), marked)
    )


def field(fields: Column, index: int) -> Column:
    """0-based field access that yields NULL past the end instead of failing."""
    return F.get(fields, index)


def is_whole_number(text: Column) -> Column:
    return F.coalesce(text.rlike(WHOLE_NUMBER), F.lit(False))


def is_decimal_number(text: Column) -> Column:
    return F.coalesce(text.rlike(DECIMAL_NUMBER), F.lit(False))


def to_long(text: Column) -> Column:
    """Whole-number text as BIGINT; NULL when not a whole number or out of range."""
    return F.when(is_whole_number(text), text.try_cast("bigint"))


def to_int(text: Column) -> Column:
    """Whole-number text as INT; NULL when not a whole number or out of range."""
    return F.when(is_whole_number(text), text.try_cast("int"))


def to_double(text: Column) -> Column:
    """Decimal-number text as DOUBLE; NULL when the text is not a number."""
    return F.when(is_decimal_number(text), text.try_cast("double"))


def bind(value: Column, body) -> Column:
    """Evaluate ``body(v)`` with ``v`` computed once per row from ``value``.

    The value is bound to a lambda variable, so a filter or projection that
    Catalyst moves or inlines copies one evaluation of ``value`` instead of one
    per reference (splitting a line forty times when a filter on its validity
    is pushed below the parse).
    """
    return F.get(F.transform(F.array(value), body), 0)


def non_empty(text: Column) -> Column:
    return F.coalesce(F.length(text) > 0, F.lit(False))


# Characters with a meaning in a regular expression; any other single
# character is split on by the JVM's fast path without a regex engine.
_REGEX_SPECIAL = set(".$|()[{^?*+\\")


def _escape(delimiter: str) -> str:
    if len(delimiter) != 1:
        raise ValueError("delimiter must be a single character")
    return "\\" + delimiter if delimiter in _REGEX_SPECIAL else delimiter
