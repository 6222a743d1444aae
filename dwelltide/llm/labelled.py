"""Bounded samples of labelled documents to fit models on."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Size of the bit table that keeps texts of other ids out of a join (2 MB).
FILTER_BITS = 24


def id_remainder(column: str, modulus: int) -> Column:
    """Remainder of the CRC-32 of an id's decimal text: a repeatable split of the rows."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % modulus


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, values: tuple[int, ...],
                    rows_per_value: int) -> DataFrame:
    """``doc_id``, ``text`` and ``label`` of at most ``rows_per_value`` documents for
    each of ``values``, the first in order of a hash of ``doc_id``.

    Only the chosen ids are broadcast, ``len(values) * rows_per_value`` at most.
    """
    known = labels.select("doc_id", F.col(label).alias("label")).where("doc_id is not null").distinct()
    chosen = [known.where(F.col("label") == v).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows_per_value)
              for v in values]
    ids = chosen[0]
    for more in chosen[1:]:
        ids = ids.union(more)
    return docs.select("doc_id", "text").join(F.broadcast(ids), "doc_id")


def documents_with(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Rows of ``docs`` whose ``doc_id`` is in ``ids``, for any number of ids.

    A bit table of fixed size, made from all ids, is asked first, so that hardly any
    other texts are moved for the join. It only ever lets too much pass.
    """
    bit = F.shiftrightunsigned(F.xxhash64("doc_id"), 64 - FILTER_BITS)
    table = np.zeros(1 << (FILTER_BITS - 6), np.int64)
    for row in ids.select(F.shiftright(bit, 6).alias("cell"), F.call_function(
            "shiftleft", F.lit(1).cast("long"), bit.bitwiseAND(63).cast("int")).alias("bit")) \
            .groupBy("cell").agg(F.bit_or("bit").alias("bits")).collect():
        table[row.cell] = row.bits
    shared = docs.sparkSession.sparkContext.broadcast(table)

    @F.pandas_udf("boolean")
    def may_be_known(bits: pd.Series) -> pd.Series:
        at = bits.to_numpy()
        return pd.Series(shared.value[at >> 6] >> (at & 63) & 1 == 1)

    return docs.where(may_be_known(bit)).join(ids.hint("merge"), "doc_id", "left_semi")
