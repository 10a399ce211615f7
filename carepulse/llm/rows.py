"""Helpers shared by the text operators: row keys, keeping chosen rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def text_digest(text: Column) -> Column:
    """SHA-256 of the text in UTF-8 as 32 bytes; a null text counts as empty."""
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")).cast("binary"), 256))


def row_key(id_: Column, digest: Column) -> Column:
    """One value for each (id, text): rows that agree in both are the same document."""
    return F.sha2(F.concat_ws("\n", F.hex(digest), id_.cast("string")), 256)


def keep_rows(docs: DataFrame, keys: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose :func:`row_key` is in ``keys.key``, one for each key, all columns as they were.

    Rows travel as one struct, so no column name of ``docs`` can clash with a helper column. Repeated rows
    are thinned out before the shuffle by key, which the join shares.
    """
    wrapped = docs.select(
        row_key(F.col(id_col), text_digest(F.col(text_col))).alias("key"),
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    return wrapped.dropDuplicates(["key"]).join(keys.select("key"), "key", "left_semi").select("row.*")
