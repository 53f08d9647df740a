"""Keeps the columns that an operator doesn't use out of its way, whatever their names are."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

_ASIDE = "_other_columns"


def set_aside(documents: DataFrame, *used: str) -> DataFrame:
    """Only the ``used`` columns, with all others in one more column."""
    others = [F.col(f"`{name}`") for name in documents.columns if name not in used]
    return documents.select(*used, F.struct(*others or [F.lit(None).cast("int").alias("none")]).alias(_ASIDE))


def put_back(changed: DataFrame, columns: list[str], used: tuple[str, ...], *added: str) -> DataFrame:
    """The original ``columns`` in their order, then the ``added`` ones, which replace others of the same name."""
    return changed.select(*(F.col(name) if name in used else F.col(_ASIDE)[name].alias(name) for name in columns if name not in added), *added)
