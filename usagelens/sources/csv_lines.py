"""Parse raw CSV export lines held in a table, one line per row.

Each line is parsed on its own with Spark SQL expressions (regular
expressions, ``try_cast``, ``try_make_timestamp``), so the work is a narrow,
codegen'd projection: no shuffle, no Python, and any number of files in
parallel. Line 1 of every file is its header and is skipped whatever it says;
empty lines are skipped. Cells are split on commas outside double quotes,
a doubled quote inside quotes being a literal quote, and bound by position to
the eight export columns.

Two readings share the same cell rules:

* :func:`parse_lenient` keeps every line; a missing, empty or invalid cell is NULL.
* :func:`parse_strict` keeps a line only when it has exactly eight cells and
  every non-empty cell is valid; :func:`quarantined` returns the rejected
  lines with a reason and :func:`line_counts` the line counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from usagelens.schemas import ACTIVITY_SCHEMA

# One cell of a line prefixed with a comma: the comma before it, then a
# quoted run (with "" for a quote) or an unquoted run without commas, ending
# at the next comma or the end. Every match consumes its comma, so no match
# is empty and leading empty cells are counted. Possessive quantifiers keep the
# matcher from descending once per character, so a quoted cell may have any length.
CELL_PATTERN = r',("[^"]*+(?:""[^"]*+)*+"|[^,]*)(?=,|$)'

INT_PATTERN = r"^-?[0-9]+\z"
# 'yyyy-MM-dd HH:mm:ss' (UTC) or 'yyyy-MM-ddTHH:mm:ss' with 'Z' or a +hh:mm/-hh:mm offset.
UTC_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
ISO_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(Z|[+-][0-9]{2}:[0-9]{2})\z"

N_COLUMNS = len(ACTIVITY_SCHEMA.fields)


def _content(line: Column) -> Column:
    """The line without a final carriage return."""
    return F.regexp_replace(line, r"\r\z", "")


def _cells(content: Column) -> Column:
    return F.regexp_extract_all(F.concat(F.lit(","), content), F.lit(CELL_PATTERN), 1)


def _unquote(cell: Column) -> Column:
    quoted = cell.startswith('"') & cell.endswith('"') & (F.length(cell) >= 2)
    inner = F.substring(cell, F.lit(2), F.length(cell) - 2)
    return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(cell)


def _parse_int(cell: Column) -> Column:
    return F.when(cell.rlike(INT_PATTERN), cell.try_cast("int"))


def _parse_timestamp(cell: Column) -> Column:
    """Both accepted shapes parsed with an explicit offset, so the session
    time zone never applies; impossible dates give NULL."""
    utc = F.try_to_timestamp(F.concat(cell, F.lit("+00:00")),
                             F.lit("yyyy-MM-dd HH:mm:ssXXX"))
    iso = F.try_to_timestamp(cell, F.lit("yyyy-MM-dd'T'HH:mm:ssXXX"))
    return (F.when(cell.rlike(UTC_TIME_PATTERN), utc)
            .when(cell.rlike(ISO_TIME_PATTERN), iso))


def _typed(cell: Column, data_type: T.DataType) -> Column:
    if isinstance(data_type, T.IntegerType):
        return _parse_int(cell)
    if isinstance(data_type, T.TimestampType):
        return _parse_timestamp(cell)
    return cell


def _split(lines: DataFrame) -> DataFrame:
    """Every line with its cells and whether it is skipped (header or empty)."""
    content = _content(F.col("line"))
    return lines.select(
        "line_id", "file_name", "line_no", "line",
        ((F.col("line_no") == 1) | (content == "")).alias("_skipped"),
        _cells(content).alias("_cells"))


def _cell_columns(split: DataFrame) -> DataFrame:
    """Cells as columns ``_c0``.. ``_c7`` (unquoted, empty as NULL) plus ``_n``."""
    values = F.transform(F.col("_cells"), lambda c: F.nullif(_unquote(c), F.lit("")))
    keep = [c for c in split.columns if c != "_cells"]
    unquoted = split.select(*keep, F.size("_cells").alias("_n"), values.alias("_values"))
    return unquoted.select(*keep, "_n", *[F.get(F.col("_values"), i).alias(f"_c{i}")
                                         for i in range(N_COLUMNS)])


def _typed_columns(cells: DataFrame) -> DataFrame:
    """Adds the eight typed export columns next to the raw cells."""
    typed = [_typed(F.col(f"_c{i}"), f.dataType).alias(f.name)
             for i, f in enumerate(ACTIVITY_SCHEMA.fields)]
    return cells.select("*", *typed)


def _data_lines(lines: DataFrame) -> DataFrame:
    """Lines that are neither headers nor empty, split and typed."""
    return _typed_columns(_cell_columns(_split(lines).where(~F.col("_skipped"))))


def parse_lenient(lines: DataFrame) -> DataFrame:
    """One row per data line: ``line_id`` then the eight export columns.

    Missing trailing cells are NULL, cells past the eighth are dropped, and an
    empty or invalid cell is NULL without affecting the others.
    """
    return _data_lines(lines).select("line_id", *[f.name for f in ACTIVITY_SCHEMA.fields])


def parse_export_lines(lines: DataFrame) -> DataFrame:
    """The eight export columns of data lines (``line``) read from files, as
    lenient as :func:`parse_lenient`."""
    numbered = lines.select(F.lit(None).cast("long").alias("line_id"),
                            F.lit(None).cast("string").alias("file_name"),
                            F.lit(0).alias("line_no"), "line")
    return parse_lenient(numbered).drop("line_id")


def _reason() -> Column:
    """Why a typed line is bad, or NULL: a wrong cell count, else the first
    cell that is present but does not parse as its column's type."""
    bad = [F.when(F.col(f"_c{i}").isNotNull() & F.col(f.name).isNull(),
                  F.lit(f"invalid {f.name}"))
           for i, f in enumerate(ACTIVITY_SCHEMA.fields)]
    n = F.col("_n")
    return F.coalesce(
        F.when(n != N_COLUMNS, F.concat(F.lit("expected 8 cells, found "), n.cast("string"))),
        *bad)


def checked_lines(lines: DataFrame) -> DataFrame:
    """Every line with its typed values and verdict: ``_skipped`` for headers
    and empty lines, else ``reason`` (NULL for a good line).

    The typed values and the reason are produced by a one-row ``explode``, so
    a later filter on the verdict stays above it instead of being pushed
    down and re-evaluating every cell's parse inside the condition.
    """
    names = [f.name for f in ACTIVITY_SCHEMA.fields]
    reason = F.when(~F.col("_skipped"), _reason())
    checked = F.struct(*[F.col(n) for n in names], reason.alias("reason"))
    typed = _typed_columns(_cell_columns(_split(lines)))
    return (typed.select("line_id", "file_name", "line_no", "line", "_skipped",
                         F.explode(F.array(checked)).alias("_checked"))
            .select("line_id", "file_name", "line_no", "line", "_skipped", "_checked.*"))


def good_rows(checked: DataFrame) -> DataFrame:
    return (checked.where(~F.col("_skipped") & F.col("reason").isNull())
            .select("line_id", *[f.name for f in ACTIVITY_SCHEMA.fields]))


def bad_lines(checked: DataFrame) -> DataFrame:
    return (checked.where(~F.col("_skipped") & F.col("reason").isNotNull())
            .select("line_id", "file_name", "line_no", "line", "reason"))


def counts_of(checked: DataFrame) -> DataFrame:
    """One row: lines read, good, bad and skipped (headers and empty lines)."""
    verdict = (F.when(F.col("_skipped"), F.lit("skipped"))
               .when(F.col("reason").isNull(), F.lit("good")).otherwise(F.lit("bad")))
    flags = checked.select(verdict.alias("v"))

    def n(kind: str) -> Column:
        return F.count(F.when(F.col("v") == kind, 1)).alias(kind)

    return flags.agg(F.count(F.lit(1)).alias("read"), n("good"), n("bad"), n("skipped"))


def parse_strict(lines: DataFrame) -> DataFrame:
    """Good lines only: exactly eight cells, every non-empty cell valid."""
    return good_rows(checked_lines(lines))


def quarantined(lines: DataFrame) -> DataFrame:
    """Bad lines with ``line_id``, ``file_name``, ``line_no``, the raw text and a reason."""
    return bad_lines(checked_lines(lines))


def line_counts(lines: DataFrame) -> DataFrame:
    """One row: lines read, good, bad and skipped (headers and empty lines)."""
    return counts_of(checked_lines(lines))
