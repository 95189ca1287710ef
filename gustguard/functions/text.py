"""Parsing of raw CSV text into typed values with built-in Column expressions.

Everything here is a pure Column expression, so parsing stays inside
whole-stage code generation and never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A comma separates cells only when an even number of double quotes follows it
# up to the end of the line, i.e. when it is not inside a quoted cell (RFC 4180).
_CELL_SEPARATOR = r',(?=(?:[^"]*"[^"]*")*[^"]*$)'
_QUOTED = r'^"(.*)"$'

# ISO-8601 local date-time: date, 'T' or one space, HH:MM, optional :SS and an
# optional decimal fraction of the second; no zone.
_ISO_LOCAL = r"^(\d{4})-(\d{2})-(\d{2})[T ](\d{2}):(\d{2})(?::(\d{2})(\.\d+)?)?$"

# A plain decimal number with an optional sign, fraction and exponent.
_DECIMAL = r"^[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?$"


def unquote(cell: Column) -> Column:
    """Strip RFC 4180 quotes from one cell and undouble inner quotes."""
    inner = F.regexp_extract(cell, _QUOTED, 1)
    return F.when(cell.startswith('"') & cell.rlike(_QUOTED), F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(cell)


def split_cells(line: Column) -> Column:
    """Split a CSV line into its raw cells, quotes included (array<string>).

    Lines without a quote, nearly all of them, take a plain single-character split.
    """
    return F.when(line.contains('"'), F.split(line, _CELL_SEPARATOR, -1)).otherwise(F.split(line, ",", -1))


def csv_cells(line: Column) -> Column:
    """Split a CSV line into unquoted cell values (array<string>)."""
    return F.when(line.contains('"'), F.transform(split_cells(line), unquote)).otherwise(F.split(line, ",", -1))


def cell_at(cells: Column, index: Column) -> Column:
    """The cell at a 0-based index; an index beyond the line gives ''."""
    return F.coalesce(F.get(cells, index), F.lit(""))


def parse_local_time(text: Column) -> Column:
    """Parse ISO local date-time text to timestamp_ntz; anything else is null.

    One pattern check, then Spark's own cast, or fixed-position fields where the
    second has more than the six decimals that the cast reads. Impossible dates
    and times (February 30, 24:00, second 60) give null.
    """

    def part(pos: int, n: int) -> Column:
        return F.substring(text, pos, n).try_cast("int")

    has_seconds = F.length(text) >= 19
    seconds = F.when(has_seconds, F.substring(text, 18, 1 << 20)).otherwise(F.lit("0"))
    hour, minute = part(12, 2), part(15, 2)
    second = F.when(has_seconds, part(18, 2)).otherwise(F.lit(0))
    valid = text.rlike(_ISO_LOCAL)
    return F.when(valid & (F.length(text) <= 26), text.try_cast("timestamp_ntz")).when(
        valid & (hour < 24) & (minute < 60) & (second < 60),
        F.try_make_timestamp_ntz(
            part(1, 4), part(6, 2), part(9, 2), hour, minute, seconds.try_cast("decimal(18,6)")
        ),
    )


def parse_decimal(text: Column) -> Column:
    """Parse a decimal number; empty, NaN, #N/A or other text gives null."""
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(_DECIMAL), trimmed.try_cast("double"))


def parse_two_digit_key(key: Column) -> Column:
    """Parse a ``ddMMyyHHmm`` forecast key; years 00-68 are 20yy, 69-99 are 19yy."""
    rx = r"^(\d{2})(\d{2})(\d{2})(\d{2})(\d{2})$"

    def part(i: int) -> Column:
        return F.regexp_extract(key, rx, i).try_cast("int")

    yy = part(3)
    year = F.when(yy <= 68, yy + 2000).otherwise(yy + 1900)
    valid = key.rlike(rx) & (part(4) < 24) & (part(5) < 60)
    return F.when(valid, F.try_make_timestamp_ntz(year, part(2), part(1), part(4), part(5), F.lit(0)))
