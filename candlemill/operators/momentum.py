"""RSI and MACD, which depend on the full history of a series.

Exponential smoothing is linear, so a long series can be split into chunks that are first smoothed from a zero state.
A short sequential pass over those results gives each chunk's true initial state, and all chunks are then smoothed
in parallel. The result is exact, with no warm-up approximation.
"""

from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlemill.operators.series import SeriesSplit, plan_series_split
from candlemill.operators.skew import broadcast_if_small, get_shuffle_partitions
from candlemill.schemas import (
    BAR_KEY,
    SERIES_KEY,
    TEXT,
    TIME,
    double_fields,
    build_schema,
)

MOMENTUM_COLUMNS = ("rsi_14", "macd", "macd_signal")

_NEGLIGIBLE = 1e-6
_CHUNK_KEY = [*SERIES_KEY, "part"]
_CHUNK_KEY_SCHEMA = "symbol string, timeframe string, part long"


class _ExponentialSmoother(NamedTuple):
    length: int
    weight: float

    def apply(self, inputs: np.ndarray, state: float | None) -> np.ndarray:
        """Smooth from ``state``, or seed with the mean of the first ``length`` values. Output before the seed is NaN."""
        result = np.full(len(inputs) + 1, np.nan)
        seed_index = 0
        if state is None:
            seed_index = np.isnan(inputs).sum() + self.length
            if seed_index > len(inputs):
                return result[1:]
            state = inputs[seed_index - self.length : seed_index].mean()
        result[seed_index:] = (
            pd.Series(np.append(state, inputs[seed_index:]))
            .ewm(alpha=self.weight, adjust=False)
            .mean()
        )
        return result[1:]


_FAST, _SLOW, _SIGNAL = (
    _ExponentialSmoother(period, 2 / (period + 1)) for period in (12, 26, 9)
)
_RSI_SMOOTHER = _ExponentialSmoother(14, 1 / 14)
# State vector layout: fast EMA, slow EMA, signal line, smoothed gains, smoothed losses.
_DECAY_FACTORS = 1 - np.array(
    [
        smoother.weight
        for smoother in (_FAST, _SLOW, _SIGNAL, _RSI_SMOOTHER, _RSI_SMOOTHER)
    ]
)


def momentum_indicators(bars: DataFrame, split: SeriesSplit | None = None) -> DataFrame:
    """Return each bar's key and ``close`` with the 14-bar RSI, the 12/26 MACD and its 9-bar signal line.

    Keys must be non-null and unique. Bars with a null close get null indicators and are excluded from smoothing.
    The RSI is null until the price first changes, and values with a magnitude below 1e-6 are reported as zero.
    """
    bars = bars.select(*BAR_KEY, "close")
    closes = bars.where("close IS NOT NULL")
    split = split or plan_series_split(closes, SERIES_KEY)
    if split.needed:
        chunks = _split_into_chunks(closes, split)
        chunks = chunks.join(
            broadcast_if_small(_compute_initial_states(chunks.where("is_cut"))),
            _CHUNK_KEY,
            "left",
        )
    else:
        chunks = closes.selectExpr(
            "*",
            "0L AS part",
            "double(NULL) AS carried",
            "CAST(NULL AS array<double>) AS state",
        )

    schema = build_schema(
        symbol=TEXT,
        timeframe=TEXT,
        ts=TIME,
        **double_fields("close", *MOMENTUM_COLUMNS),
    )
    indicators = (
        chunks.repartition(get_shuffle_partitions(chunks), *_CHUNK_KEY)
        .groupBy(_CHUNK_KEY)
        .applyInArrow(_compute_chunk_indicators, schema)
    )
    return indicators.unionByName(bars.where("close IS NULL"), allowMissingColumns=True)


def _split_into_chunks(closes: DataFrame, split: SeriesSplit) -> DataFrame:
    """Add each bar's chunk index (``part``) and the last close before its time slice (``carried``)."""
    slice_window = Window.partitionBy(*SERIES_KEY).orderBy("_slice")
    start_offset = F.sum("_size").over(slice_window) - F.col("_size")
    # The first chunk must be long enough to seed every smoother.
    chunk_size = max(split.part_rows, _SLOW.length + _SIGNAL.length)
    slices = split.slices(closes, F.max_by("close", "ts").alias("last")).select(
        *SERIES_KEY,
        "_slice",
        F.floor(start_offset / chunk_size).alias("part"),
        F.lag("last").over(slice_window).alias("carried"),
    )
    return split.attach(closes, slices).selectExpr(
        *closes.columns,
        "coalesce(part, 0) AS part",
        "carried",
        "part IS NOT NULL AS is_cut",
    )


def _compute_initial_states(chunks: DataFrame) -> DataFrame:
    summaries = chunks.groupBy(_CHUNK_KEY).applyInArrow(
        _summarize_chunk, f"{_CHUNK_KEY_SCHEMA}, steps long, own array<double>"
    )
    return summaries.groupBy(*SERIES_KEY).applyInArrow(
        _propagate_chunk_states, f"{_CHUNK_KEY_SCHEMA}, state array<double>"
    )


def _compute_smoothed_states(part: pa.Table, state: list[float] | None) -> np.ndarray:
    """Return the state after each bar of a time-ordered chunk, as an array of shape ``(5, num_bars)``."""
    closes = part["close"].to_numpy()
    state = state or [None] * len(_DECAY_FACTORS)
    deltas = np.diff(closes, prepend=part["carried"].to_numpy()[0])
    fast = _FAST.apply(closes, state[0])
    slow = _SLOW.apply(closes, state[1])
    gains = _RSI_SMOOTHER.apply(np.maximum(deltas, 0), state[3])
    losses = _RSI_SMOOTHER.apply(np.maximum(-deltas, 0), state[4])
    return np.array([fast, slow, _SIGNAL.apply(fast - slow, state[2]), gains, losses])


def _summarize_chunk(part: pa.Table) -> pa.Table:
    initial_state = [0.0] * len(_DECAY_FACTORS) if part["part"][0].as_py() else None
    contribution = _compute_smoothed_states(part.sort_by("ts"), initial_state)[:, -1]
    return (
        part.select(_CHUNK_KEY)[:1]
        .append_column("steps", [[part.num_rows]])
        .append_column("own", [[contribution.tolist()]])
    )


def _propagate_chunk_states(ends: pa.Table) -> pa.Table:
    """Initialize each chunk after the first from the previous chunk's contribution plus its decayed initial state."""
    ends = ends.sort_by("part")
    states = [np.zeros(len(_DECAY_FACTORS))]
    for steps, contribution in zip(ends["steps"].to_pylist(), ends["own"].to_pylist()):
        decay = _DECAY_FACTORS**steps
        decayed_state = states[-1] * decay
        # The fast and slow EMAs keep contributing to the signal line as they decay, each as a geometric series.
        geometric_sums = (
            states[-1][:2]
            * _DECAY_FACTORS[:2]
            * (decay[:2] - decay[2])
            / (_DECAY_FACTORS[:2] - _DECAY_FACTORS[2])
        )
        decayed_state[2] += _SIGNAL.weight * (geometric_sums[0] - geometric_sums[1])
        states.append(decayed_state + contribution)
    return ends.select(_CHUNK_KEY)[1:].append_column(
        "state", pa.array(states[1:-1], pa.list_(pa.float64()))
    )


def _compute_chunk_indicators(part: pa.Table) -> pa.Table:
    part = part.sort_by("ts")
    fast, slow, signal, gains, losses = _compute_smoothed_states(
        part, part["state"][0].as_py()
    )
    result = part.select([*BAR_KEY, "close"])
    avg_abs_change = gains + losses
    for name, values in zip(
        MOMENTUM_COLUMNS,
        (
            100 * gains / np.where(avg_abs_change > 0, avg_abs_change, np.nan),
            fast - slow,
            signal,
        ),
    ):
        thresholded_values = np.where(abs(values) < _NEGLIGIBLE, 0.0, values)
        result = result.append_column(
            name, pa.array(thresholded_values, mask=np.isnan(thresholded_values))
        )
    return result
