"""Bounded samples of labelled documents for models that are fitted in memory."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Longer texts are scored like any other, but not learnt from.
MOST_CHARS = 50_000


def labelled_sample(docs: DataFrame, labels: DataFrame, label_col: str, rows: int, id_col: str = "doc_id",
                    text_col: str = "text", most_chars: int = MOST_CHARS) -> pd.DataFrame:
    """About ``rows`` rows of ``docs`` that have a non-null label, with the label as ``label``.

    Texts of more than ``most_chars`` characters are left out, which bounds the sample in memory.

    Labels are drawn by a hash of their id, so the sample is the same on every run. At most twice
    ``rows`` ids are broadcast, which finds their documents without moving any text.
    """
    given = labels.filter(F.col(label_col).isNotNull() & F.col(id_col).isNotNull()).select(
        F.col(id_col), F.col(label_col).alias("label"))
    share = min(1.0, rows / max(given.count(), 1))
    drawn = given.filter(F.pmod(F.xxhash64(id_col), F.lit(1_000_000)) < int(share * 1_000_000) + 1).limit(2 * rows)
    short = F.coalesce(F.length(text_col), F.lit(0)) <= most_chars
    sample = docs.filter(short).join(F.broadcast(drawn), id_col).toPandas()
    return sample.sort_values(id_col, kind="stable").reset_index(drop=True)
