"""The `mapInArrow` functions that `stock_claims` runs on executors over sorted Arrow batches."""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Batches = Iterator[pa.RecordBatch]

_CLAIM_COLUMNS = ("seq", "request", "product_id", "need", "units", "opening", "vetoed")
_INT64_MIN = -(2**63)


def walk_claims(group_columns: Sequence[str], batches: Batches) -> Batches:
    """Process each group's claims sequentially and add `level`, the stock available to each.

    A request's claims at one `seq` are applied atomically, and only if it has not been rejected.
    """
    current_group = current_seq = current_request = None
    stock_levels = {}
    rejected_requests = set()
    pending_updates = []
    for batch in batches:
        claim_levels = []
        for claim_group, claim in zip(
            _iter_int_rows(batch, group_columns), _iter_int_rows(batch, _CLAIM_COLUMNS)
        ):
            seq, request, product_id, need, units, opening, vetoed = claim
            if claim_group != current_group:
                current_group = claim_group
                stock_levels = {}
                rejected_requests = set()
                pending_updates = []
            elif seq != current_seq or request != current_request:
                if current_request not in rejected_requests:
                    stock_levels.update(pending_updates)
                pending_updates = []
            current_seq, current_request = seq, request
            level = stock_levels.get(product_id, opening)
            if vetoed or level < need:
                rejected_requests.add(request)
            pending_updates.append((product_id, level - units))
            claim_levels.append(level)
        yield batch.append_column("level", pa.array(claim_levels, pa.int64()))


def carry_openings(batches: Batches) -> Batches:
    """Add `next_opening`, each slice's opening stock re-estimated from the preceding slices."""
    current_key = next_opening = None
    for batch in batches:
        openings = []
        for summary in batch.to_pylist():
            if (summary["store_id"], summary["product_id"]) != current_key:
                current_key = (summary["store_id"], summary["product_id"])
                next_opening = summary["opening"]
            openings.append(next_opening)
            next_opening = summary["closing"] + _propagate_stock_shift(
                next_opening - summary["opening"], summary
            )
        yield batch.append_column("next_opening", pa.array(openings, pa.int64()))


def _propagate_stock_shift(delta: int, summary: dict) -> int:
    """Estimate the change in a slice's closing stock when its opening stock changes by `delta`.

    This is exact as long as no claim's outcome changes. Otherwise it assumes that missing stock
    causes rejections and that extra stock is consumed by unmet demand.
    """
    if delta < 0 and summary["spare"] is not None:
        return max(delta, -summary["spare"])
    if summary["shortfall"] is not None and delta >= summary["shortfall"]:
        return max(delta - summary["unmet"], 0)
    return delta


def _iter_int_rows(
    batch: pa.RecordBatch, column_names: Sequence[str]
) -> Iterator[tuple[int, ...]]:
    """Iterate over the given columns as one integer tuple per row, with nulls as `_INT64_MIN`."""
    int_columns = (
        batch.column(name).cast(pa.int64()).fill_null(_INT64_MIN)
        for name in column_names
    )
    return zip(*(column.to_numpy().tolist() for column in int_columns))
