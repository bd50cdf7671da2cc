"""Lagged correlations of many pairs of daily series at once, for use inside a task."""

import numpy as np
import pyarrow as pa

# Correlations are compared at this many decimals, so that rounding noise decides nothing.
CORRELATION_DECIMALS = 9


def find_best_lags(
    pairs: pa.RecordBatch, max_lag: int, min_days: int
) -> dict[str, np.ndarray]:
    """For each pair, the `lag_days` of side b that correlate best, the `correlation` and `n_days`.

    The pairs have the arrays `days_a`, `values_a`, `days_b` and `values_b`, in order of days. The
    correlation is NaN if no lag has `min_days` matches on which both sides vary.
    """
    a, b = _align_series_by_day(pairs, max_lag)
    # Of equal correlations the first is taken, so lags are tried in the order of preference.
    lags = np.array(sorted(range(-max_lag, max_lag + 1), key=abs))
    n_days, correlations = map(
        np.array, zip(*(_pearson(a, np.roll(b, -lag, 1)) for lag in lags))
    )
    correlations[n_days < min_days] = np.nan
    best = np.nan_to_num(correlations.round(CORRELATION_DECIMALS), nan=-2).argmax(
        axis=0
    )
    chosen = best, np.arange(len(pairs))
    return {
        "lag_days": lags[best].astype(np.int32),
        "correlation": correlations[chosen].clip(-1, 1),
        "n_days": n_days[chosen],
    }


def _pearson(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row, the columns in which neither side is NaN, and the correlation over them."""
    is_common = ~(np.isnan(a) | np.isnan(b))
    n_days = is_common.sum(axis=1)
    first = is_common.argmax(axis=1)[:, None]

    def standardized(values: np.ndarray) -> np.ndarray:
        # Measured from one of its own values, a constant side is exactly zero and ends as NaN.
        values = np.where(is_common, values - np.take_along_axis(values, first, 1), 0)
        values /= np.abs(values).max(axis=1, keepdims=True)
        values -= is_common * (values.sum(axis=1) / n_days)[:, None]
        return values / np.linalg.norm(values, axis=1, keepdims=True)

    with np.errstate(all="ignore"):
        return n_days, np.einsum("ij,ij->i", standardized(a), standardized(b))


def _align_series_by_day(pairs: pa.RecordBatch, margin: int) -> np.ndarray:
    """Both sides as matrices of pairs by days, with NaN where a day has no value.

    Each pair has a calendar of its own, in which a gap that no lag can bridge is shortened. So a
    stray date in a far year costs nothing. The last `margin` columns are empty.
    """
    sides = pairs["days_a"], pairs["days_b"]
    days = np.concatenate([side.flatten() for side in sides])
    values = np.concatenate(
        [pairs[name].flatten() for name in ("values_a", "values_b")]
    )
    lengths = np.concatenate([side.value_lengths() for side in sides])
    side, pair = np.divmod(np.repeat(np.arange(len(lengths)), lengths), len(pairs))
    order = np.lexsort((days, pair))
    side, pair = side[order], pair[order]
    slots = np.diff(days[order], prepend=0).clip(0, margin + 1).cumsum()
    slots -= slots[np.searchsorted(pair, pair)]
    calendars = np.full((2, len(pairs), slots.max() + 1 + margin), np.nan)
    calendars[side, pair, slots] = values[order]
    return calendars
