"""Name keys and label lists.

``name_key`` needs Unicode NFKC normalisation and full case folding, which have
no native Spark expression, so it is an Arrow-batched pandas UDF over the name
column only.  Everything else here is native.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType


def _key(name):
    if name is None:
        return None
    return " ".join(unicodedata.normalize("NFKC", name).casefold().split())


@pandas_udf(StringType())
def name_key(names: pd.Series) -> pd.Series:
    """NFKC form, case-folded, white-space runs collapsed to one space, trimmed."""
    return names.map(_key, na_action="ignore")


def name_tokens(key: Column) -> Column:
    """Distinct space-separated words of a name key."""
    return F.array_distinct(F.split(key, " "))


# A Python string literal in either quote style, and one label record
# ``{'alt': ..., 'title': ...}`` of a Python-style label list.
# Possessive repeats keep the search from piling up on long labels.
_PY_STR = r"""(?:'([^'\\]*+(?:\\.[^'\\]*+)*+)'|"([^"\\]*+(?:\\.[^"\\]*+)*+)")"""
LABEL_RECORD = rf"\{{'alt': {_PY_STR}, 'title': {_PY_STR}\}}"
LABEL_LIST = rf"^\[({LABEL_RECORD}(?:, {LABEL_RECORD})*+)?\]$"


def _unescape(col: Column) -> Column:
    """The text that the body of a Python string literal stands for, read as JSON."""
    body = F.regexp_replace(col, r"\\\\", r"\\u005c")
    body = F.regexp_replace(body, r"\\x([0-9a-fA-F]{2})", r"\\u00$1")
    body = F.regexp_replace(F.regexp_replace(body, r"\\(['\"])", "$1"), '"', r'\\"')
    text = F.get(F.from_json(F.concat(F.lit('["'), body, F.lit('"]')), "array<string>"), F.lit(0))
    return F.when(col.contains("\\"), F.coalesce(text, col)).otherwise(col)


def parse_label_list(text: Column) -> Column:
    """Python-list text of label records to ``array<struct<alt, title>>``;
    null when the text is not such a list.  Backslash escapes are undone."""
    groups = [F.regexp_extract_all(text, F.lit(LABEL_RECORD), i) for i in (1, 2, 3, 4)]
    pairs = F.arrays_zip(*groups)
    records = F.transform(
        pairs,
        lambda p: F.struct(
            _unescape(F.concat(p["0"], p["1"])).alias("alt"),
            _unescape(F.concat(p["2"], p["3"])).alias("title"),
        ),
    )
    return F.when(text.rlike(LABEL_LIST), records)


def labels_json(labels: Column) -> Column:
    """Label records as JSON text for CSV sinks."""
    return F.to_json(labels)
