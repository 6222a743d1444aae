"""Text columns: punctuation removal, lower-casing, white-space split, stemming."""

from __future__ import annotations

import string
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from dwelltide.functions import porter
from dwelltide.functions.porter import stem

# The 32 ASCII punctuation characters; they are deleted, not replaced by blanks.
ASCII_PUNCTUATION = string.punctuation
# Unicode white space as Python's str.split sees it (Java's set plus \x1c-\x1f).
TOKEN_PATTERN = r"(?U)[^\s\x1c-\x1f]+"


def strip_punctuation(text: Column) -> Column:
    """Delete the 32 ASCII punctuation marks ('co-op' -> 'coop'); others stay."""
    return F.translate(text, ASCII_PUNCTUATION, "")


def tokenize(text: Column) -> Column:
    """Lower-case and split on Unicode white space; no empty tokens."""
    return F.regexp_extract_all(F.lower(text), F.lit(TOKEN_PATTERN), 0)


def light_tokens(text: Column) -> Column:
    """Punctuation deleted, lower-cased, split. A null text gives null."""
    return tokenize(strip_punctuation(text))


_CACHE: dict[str, str] = {}
_CACHE_LIMIT = 1_000_000


def _stem_cached(word: str) -> str:
    out = _CACHE.get(word)
    if out is None:
        out = stem(word)
        if len(_CACHE) < _CACHE_LIMIT:
            _CACHE[word] = out
    return out


@pandas_udf(T.ArrayType(T.StringType()))
def stem_tokens(tokens: pd.Series) -> pd.Series:
    """Porter stem of every token, batch by batch through Arrow.

    Each Python worker caches the stems it has computed, so a word is stemmed
    once per worker however often it occurs.
    """
    return tokens.map(lambda ts: None if ts is None else [_stem_cached(t) for t in ts])


# Ship the stemmer with the UDF itself, so Python workers need no installed package.
cloudpickle.register_pickle_by_value(porter)
cloudpickle.register_pickle_by_value(sys.modules[__name__])
