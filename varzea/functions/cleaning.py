"""Cleaning expressions used when raw or cleaned feeds are refreshed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Status text of a completed match.
FINISHED_STATUS = "Match Finished"


def blank_to_null(c: Column) -> Column:
    """Trim blanks; empty text becomes NULL."""
    trimmed = F.trim(c)
    return F.when(trimmed == "", F.lit(None).cast("string")).otherwise(trimmed)


def trim_text_columns(df: DataFrame) -> DataFrame:
    """Apply :func:`blank_to_null` to every string column, keeping names and order."""
    return df.select(
        *[
            blank_to_null(F.col(f.name)).alias(f.name) if isinstance(f.dataType, StringType) else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def is_plain_digits(c: Column) -> Column:
    """True when the text consists of ASCII digits only (no sign, blank or newline)."""
    return c.rlike(r"^[0-9]+\z")


def leading_int(c: Column) -> Column:
    """The leading integer of a measure such as ``'180 cm'``; NULL when there is none."""
    digits = F.regexp_extract(F.trim(c), r"^([0-9]+)", 1)
    return F.when(digits == "", F.lit(None).cast("int")).otherwise(digits.try_cast("int"))


def parse_flag(c: Column) -> Column:
    """``true``/``false`` in any case to a boolean, anything else NULL."""
    low = F.lower(F.trim(c))
    return F.when(low == "true", F.lit(True)).when(low == "false", F.lit(False)).otherwise(F.lit(None).cast("boolean"))


def finished_flag(status: Column) -> Column:
    """True exactly when the trimmed status says the match finished."""
    return F.coalesce(F.trim(status) == F.lit(FINISHED_STATUS), F.lit(False))


def national_flag(country: Column) -> Column:
    """True for clubs from Brazil, False for all others and where the country is unknown."""
    return F.coalesce(F.trim(country) == F.lit("Brazil"), F.lit(False))


def normalized_type(c: Column) -> Column:
    """Event type compared trimmed and case-blind."""
    return F.lower(F.trim(c))
