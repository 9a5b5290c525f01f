"""Text folding for product names.

Spark has no Unicode normalization function, so folding runs in a vectorized
pandas UDF. Callers apply it to distinct names only, after Spark has
aggregated the item rows, so its input is the product vocabulary, not the
event volume.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def fold_name_text(name: str | None) -> str | None:
    """NFC form, trimmed, inner white-space runs made one space, lower-cased."""
    if name is None:
        return None
    return " ".join(unicodedata.normalize("NFC", name).split()).lower()


@F.pandas_udf(T.StringType())
def _fold_names(names: pd.Series) -> pd.Series:
    return names.map(fold_name_text, na_action="ignore")


def fold_name(c: str | Column) -> Column:
    """Folded form of a product name (see ``fold_name_text``)."""
    return _fold_names(F.col(c) if isinstance(c, str) else c)
