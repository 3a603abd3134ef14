"""Keeps the columns of a table apart from those that a job adds for itself."""

from __future__ import annotations

from pyspark.sql import DataFrame


def _apart(docs: DataFrame, needed: tuple[str, ...]) -> list[str]:
    return [c if c in needed else f"_column_{i}" for i, c in enumerate(docs.columns)]


def set_aside(docs: DataFrame, *needed: str) -> DataFrame:
    """Rename all columns but the needed ones, so that none has the name of a column added later."""
    return docs.toDF(*_apart(docs, needed))


def put_back(result: DataFrame, docs: DataFrame, *needed: str) -> DataFrame:
    """The columns of `docs`, under their names and in their order, from a table made of set_aside(docs, *needed)."""
    return result.select(*_apart(docs, needed)).toDF(*docs.columns)
