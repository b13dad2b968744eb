"""A filter of fixed size that tells most rows whose id is not in a set, so that they need no join."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_WORDS = 1 << 20


def maybe_in(ids: DataFrame, column: str) -> Column:
    """A condition on the BIGINT ``column``: true for every value that ``ids`` holds there and for few others.

    Each value sets one of 67 million bits, whatever the size of ``ids``. Null is in no set.
    """
    place = F.xxhash64(column)
    bits = ids.where(F.col(column).isNotNull()).select(
        F.pmod(F.shiftright(place, 6), F.lit(_WORDS)).alias("word"), F.expr(f"shiftleft(1L, cast(xxhash64({column}) & 63 AS INT))").alias("bit")
    )
    found = bits.groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow()
    table = np.zeros(_WORDS, np.int64)
    table[found["word"].to_numpy()] = found["bits"].to_numpy()
    shared = ids.sparkSession.sparkContext.broadcast(table)

    @F.pandas_udf("boolean")
    def is_set(places: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for place in places:
            at = place.to_numpy(np.int64)
            yield pd.Series((shared.value[(at >> 6) % _WORDS] >> (at & 63)) & 1 == 1)

    return F.col(column).isNotNull() & is_set(place)
