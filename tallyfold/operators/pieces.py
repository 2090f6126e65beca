"""User functions that read a key's rows in order, piece by piece, however many there are."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

# Result rows that a task hands over at once.
ROWS_PER_BATCH = 10_000
# How much a price must turn, and how close to that counts as reaching it.
TURN = 0.005
CLOSE_ENOUGH = 1e-9


def _runs(frames: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[tuple[tuple, pd.DataFrame]]:
    """Consecutive rows with equal keys, null being equal to null, as they come in."""
    for frame in frames:
        if len(frame):
            own, before = frame[keys], frame[keys].shift()
            same = (own == before) | (own.isna() & before.isna())
            starts = np.flatnonzero(~same.all(axis=1).to_numpy() | (np.arange(len(frame)) == 0))
            for start, end in zip(starts, [*starts[1:], len(frame)]):
                yield tuple(None if pd.isna(k) else k for k in own.iloc[start]), frame.iloc[start:end]


def reduce_in_pieces(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str],
    reducer: Callable[[tuple, Iterator[pd.DataFrame]], Iterable[tuple]], schema: str,
) -> DataFrame:
    """Rows that ``reducer(key, pieces)`` returns for each key.

    ``pieces`` are the key's rows in ascending ``order``, as pandas frames of
    bounded size that are read one after the other. So a key with most of all
    rows takes no more memory than others. The reducer needn't read them all,
    and may yield any number of rows, with any key.
    """
    names, keys = StructType.fromDDL(schema).names, list(keys)

    def reduce(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for key, group in groupby(_runs(frames, keys), key=lambda run: run[0]):
            results = iter(reducer(key, (piece for _, piece in group)))
            while found := list(islice(results, ROWS_PER_BATCH)):
                yield pd.DataFrame(found, columns=names)

    return rows.repartition(*keys).sortWithinPartitions(*keys, *order).mapInPandas(reduce, schema)


def _turns(key: tuple, pieces: Iterator[pd.DataFrame]) -> Iterator[tuple]:
    """The turns of one instrument's closes; both extremes are followed until the first."""
    high = low = None
    for piece in pieces:
        for at, close in zip(piece["bar_time"].tolist(), piece["close"].tolist()):
            if high is not None and close <= high[0] * (1 - TURN) + CLOSE_ENOUGH:
                yield *key, at, "down", close, *high
                high, low = None, (close, at)
            elif low is not None and close >= low[0] * (1 + TURN) - CLOSE_ENOUGH:
                yield *key, at, "up", close, *low
                high, low = (close, at), None
            elif high is None and low is None:
                high = low = (close, at)
            else:
                high = (close, at) if high is not None and close > high[0] else high
                low = (close, at) if low is not None and close < low[0] else low


def directional_changes(bars: DataFrame) -> DataFrame:
    """Where each instrument's closes turn by half a percent from the last extreme, and that extreme.

    ``direction`` is that of the phase which begins with the bar at
    ``confirmed_at``; ``extreme_close`` was reached first at ``extreme_time``.
    """
    schema = ("symbol string, confirmed_at timestamp_ntz, direction string, confirmed_close double, "
              "extreme_close double, extreme_time timestamp_ntz")
    series = bars.where("close > 0").select("symbol", "bar_time", "close")
    return reduce_in_pieces(series, ["symbol"], ["bar_time"], _turns, schema)
