"""Completion of partial album release dates."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Raw forms the feed uses for partial dates.
YEAR_MONTH_PATTERN = r"^[0-9]*-[0-9]*\z"
YEAR_PATTERN = r"^[0-9]{4}\z"
# What a completed date must look like: four-digit year, 1-2 digit month and day.
COMPLETED_PATTERN = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})\z"


def _col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def completed_release_text(col: Column | str) -> Column:
    """Year-month text gets ``-01``; a bare four-digit year gets ``-01-01``."""
    col = _col(col)
    return (F.when(col.rlike(YEAR_MONTH_PATTERN), F.concat(col, F.lit("-01")))
            .when(col.rlike(YEAR_PATTERN), F.concat(col, F.lit("-01-01")))
            .otherwise(col))


def complete_release_date(col: Column | str) -> Column:
    """The DATE a raw release date completes to, or NULL when it is not a real date.

    Year 0000, a missing part, a month 13 or a February 30 give NULL; a bare
    cast would be too lax (it accepts ``20200`` and trailing junk).
    """
    text = completed_release_text(col)
    year = F.regexp_extract(text, COMPLETED_PATTERN, 1)
    month = F.regexp_extract(text, COMPLETED_PATTERN, 2)
    day = F.regexp_extract(text, COMPLETED_PATTERN, 3)
    padded = F.concat_ws("-", year, F.lpad(month, 2, "0"), F.lpad(day, 2, "0"))
    return F.when(text.rlike(COMPLETED_PATTERN) & (year != "0000"),
                  padded.try_cast("date"))


def release_date_precision(col: Column | str) -> Column:
    """'missing', 'invalid', 'month', 'year' or 'day' for a raw release date."""
    col = _col(col)
    return (F.when(col.isNull(), F.lit("missing"))
            .when(complete_release_date(col).isNull(), F.lit("invalid"))
            .when(col.rlike(YEAR_MONTH_PATTERN), F.lit("month"))
            .when(col.rlike(YEAR_PATTERN), F.lit("year"))
            .otherwise(F.lit("day")))
