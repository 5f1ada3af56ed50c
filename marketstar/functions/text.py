"""Text normal forms used to compare spellings."""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


# Ship this module's functions to executors by value, so executors need no install of
# this package to run the vectorized UDF below.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _strip_accents(text: str | None) -> str | None:
    if text is None:
        return None
    decomposed = unicodedata.normalize("NFD", text)
    return "".join(ch for ch in decomposed if not unicodedata.combining(ch))


@F.pandas_udf(StringType())
def strip_accents(s: pd.Series) -> pd.Series:
    """Canonical decomposition with combining marks dropped (vectorized over Arrow batches)."""
    return s.map(_strip_accents, na_action="ignore")


def normal_city(city: Column) -> Column:
    """Accent-free, lower-case, trimmed, with inner blank runs collapsed to one blank."""
    return F.regexp_replace(F.trim(F.lower(strip_accents(city))), r"\s+", " ")
