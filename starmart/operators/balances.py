"""Compute a running balance that resets to zero whenever it reaches a limit.

Each period boundary depends on the previous one, so this cannot be expressed as a window function.
To avoid processing a skewed key in a single task, rows are range-partitioned into slices. A slice
has only a few possible outcomes: one for each row at which its first period might close. These
outcomes are enumerated in parallel, a short sequential scan over them resolves each slice's actual
opening balance, and the periods of all slices are then computed in parallel.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from starmart.operators.ordered import SLICE, partition_into_slices

# The functions below run in Python workers, which may not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# An entry adds `amount` to the balance of `key` at sort position `place`. It represents `entries`
# rows and `closed` previously closed periods, so an opening balance can use the same schema.
ENTRY_SCHEMA = "key bigint, place bigint, entry_id bigint, amount double, entries bigint, closed bigint"
OPENING_POSITION = -(2**63)

_STATE_COLUMNS = ["amount", "entries", "closed"]
_OUTCOME_SCHEMA = f"key bigint, {SLICE} int, needs double, amount double, entries bigint, closed bigint"


def split_into_periods(entries: DataFrame, limit: float) -> DataFrame:
    """Aggregate each key's entries into periods that close when the balance reaches ``limit``.

    ``entries`` must match `ENTRY_SCHEMA` and have non-negative amounts. Each period is returned as
    an entry with the ``place`` and ``entry_id`` of its last row. If ``is_closed`` is true,
    ``closed`` is the period number. Otherwise the row holds the open balance up to that position,
    and is only relevant if it is the key's last row.
    """
    sliced_df, slice_count = partition_into_slices(entries, ["key", "place"])
    if slice_count > 1:
        opening_balances = (
            sliced_df.groupBy(SLICE)
            .applyInPandas(lambda pdf: _slice_outcomes(pdf, limit), _OUTCOME_SCHEMA)
            .groupBy("key")
            .applyInPandas(_opening_balances, _OUTCOME_SCHEMA)
            .withColumns(
                {"place": lit(OPENING_POSITION), "entry_id": lit(OPENING_POSITION)}
            )
        )
        sliced_df = sliced_df.unionByName(opening_balances.drop("needs"))
    return sliced_df.groupBy(SLICE).applyInPandas(
        lambda pdf: _compute_slice_periods(pdf, limit),
        f"{ENTRY_SCHEMA}, is_closed boolean",
    )


def _period_ends(amounts: np.ndarray, limit: float) -> list[int]:
    """Return the end index of a period starting at each row, or ``len(amounts)`` if left open."""
    # Any amount above the limit closes a period, so cap it to preserve floating-point precision.
    capped = np.minimum(amounts, np.ceil(limit))
    running_totals = np.cumsum(capped)
    return np.searchsorted(running_totals, running_totals - capped + limit).tolist()


def _enumerate_outcomes(
    pdf: pd.DataFrame, limit: float
) -> Iterator[tuple[float, float, int, int]]:
    """Yield one key's possible end states in a slice, each with its minimum opening balance.

    The first outcome is the case where no period closes; its values are added to the opening state.
    """
    amounts = pdf["amount"].to_numpy()
    row_count = len(pdf)
    suffix_amounts = np.append(np.cumsum(amounts[::-1])[::-1], 0)
    suffix_entries = np.append(np.cumsum(pdf["entries"].to_numpy()[::-1])[::-1], 0)
    closed_before = pdf["closed"].sum()
    yield -np.inf, suffix_amounts[0], suffix_entries[0], closed_before

    # Backward pass: for each start row, count the closed periods and find where the open one starts.
    closed_counts = [0] * (row_count + 1)
    open_starts = list(range(row_count + 1))
    for start, end in reversed(list(enumerate(_period_ends(amounts, limit)))):
        if end < row_count:
            closed_counts[start], open_starts[start] = (
                closed_counts[end + 1] + 1,
                open_starts[end + 1],
            )
    running_total = 0.0
    for idx in np.flatnonzero(amounts):
        running_total += amounts[idx]
        open_start = open_starts[idx + 1]
        closed_count = closed_before + 1 + closed_counts[idx + 1]
        yield limit - running_total, suffix_amounts[open_start], suffix_entries[
            open_start
        ], closed_count
        if running_total >= limit:
            break


def _slice_outcomes(pdf: pd.DataFrame, limit: float) -> pd.DataFrame:
    """Return the outcomes for a slice's first and last keys, the only ones that can span slices."""
    outcomes = [
        (key, pdf[SLICE].iat[0], *outcome)
        for key in {pdf["key"].min(), pdf["key"].max()}
        for outcome in _enumerate_outcomes(
            pdf[pdf["key"] == key].sort_values("place"), limit
        )
    ]
    return pd.DataFrame(outcomes, columns=["key", SLICE, "needs", *_STATE_COLUMNS])


def _opening_balances(outcomes: pd.DataFrame) -> pd.DataFrame:
    """Scan one key's slices in order and return the opening state of each slice after the first."""
    balance, entry_count, closed_count = 0.0, 0, 0
    opening_states = []
    for (key, slice_id), candidates in outcomes.sort_values("needs").groupby(
        ["key", SLICE]
    ):
        opening_states.append((key, slice_id, 0.0, balance, entry_count, closed_count))
        *earlier_outcomes, outcome = candidates[
            candidates["needs"] <= balance
        ].itertuples()
        if earlier_outcomes:
            balance, entry_count = 0.0, 0
        balance += outcome.amount
        entry_count += outcome.entries
        closed_count += outcome.closed
    return pd.DataFrame(opening_states, columns=outcomes.columns).iloc[1:]


def _compute_slice_periods(pdf: pd.DataFrame, limit: float) -> pd.DataFrame:
    """Compute the periods for all keys in a slice. The input must include any opening balances."""
    pdf = pdf.sort_values(["key", "place"], ignore_index=True)
    candidate_ends = _period_ends(pdf["amount"].to_numpy(), limit)
    key_ends = (np.searchsorted(pdf["key"], pdf["key"], side="right") - 1).tolist()
    starts, ends, start = [], [], 0
    while start < len(pdf):
        starts.append(start)
        ends.append(min(candidate_ends[start], key_ends[start]))
        start = ends[-1] + 1
    periods = pdf.loc[ends, ["key", "place", "entry_id"]]
    for name in _STATE_COLUMNS:
        periods[name] = np.add.reduceat(pdf[name].to_numpy(), starts)
    periods["is_closed"] = np.take(candidate_ends, starts) == ends
    periods["closed"] = (
        (periods["closed"] + periods["is_closed"]).groupby(periods["key"]).cumsum()
    )
    return periods
