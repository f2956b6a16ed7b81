"""Column expressions shared by the jobs.

All are built-in Spark expressions, so they stay inside whole-stage code
generation; none of them calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN_REF = "unknown"  # text given to a missing driver, team or circuit ref

# A plain decimal number with optional sign, fraction and exponent. Text that
# is not of this shape (empty, "N/A", "nan", "inf", hex) is not a number.
DECIMAL_NUMBER_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"


WHITE_SPACE = " \t\n\x0b\f\r"


def trimmed(c: str | Column) -> Column:
    """Text without white space at either end, tabs and line ends included."""
    return F.btrim(col_or_expr(c).cast("string"), F.lit(WHITE_SPACE))


def col_or_expr(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lenient_number(c: str | Column, default: float | None = 0.0) -> Column:
    """Parse text as a finite decimal number after trimming white space.

    Empty, unparsable, NaN or infinite text gives ``default``. Signs are kept.
    """
    text = trimmed(c)
    value = F.when(text.rlike(DECIMAL_NUMBER_PATTERN), text.try_cast("double"))
    value = F.when(~F.isnan(value) & (F.abs(value) != F.lit(float("inf"))), value)
    return F.coalesce(value, F.lit(default).cast("double")) if default is not None else value


def is_finite_number_text(c: str | Column) -> Column:
    """True when the trimmed text is a finite decimal number (null text is not)."""
    text = trimmed(c)
    number = F.when(text.rlike(DECIMAL_NUMBER_PATTERN), text.try_cast("double"))
    return F.coalesce(F.abs(number) < F.lit(float("inf")), F.lit(False))


def lenient_int(c: str | Column, default: int = 0) -> Column:
    """Parse text as a whole number; missing, empty or unparsable gives ``default``."""
    text = trimmed(c)
    return F.coalesce(_try_int(text), F.lit(default))


def _try_int(text: Column) -> Column:
    return F.when(text.rlike(r"^[+-]?[0-9]+$"), text.try_cast("int"))


def nan_to_zero(c: str | Column) -> Column:
    """Treat NaN and NULL as 0.0 (NaN is not NULL in Spark: ``coalesce`` keeps it)."""
    x = col_or_expr(c).cast("double")
    return F.coalesce(F.nanvl(x, F.lit(0.0)), F.lit(0.0))


def floor_avg_finish(avg: str | Column, grid: str | Column) -> Column:
    """An average finish at most 0 becomes the larger of grid and 1."""
    a = col_or_expr(avg)
    g = col_or_expr(grid)
    return F.when(a > 0, a).otherwise(F.greatest(g.cast("double"), F.lit(1.0)))


def ref_or_unknown(c: str | Column) -> Column:
    return F.coalesce(col_or_expr(c), F.lit(UNKNOWN_REF))
