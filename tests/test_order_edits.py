"""Batched updates to any order columns must match applying the updates sequentially."""

import random

from tests.support.one_by_one import ReferenceShop
from tests.support.small_shop import SMALL_SHOP, with_seq_numbers
from tests.support.tables import assert_same_rows, create_df, to_tuples
from tillhouse.changes.jobs import update_orders
from tillhouse.schema import ORDER_DATE_COLUMNS, ORDER_EDIT_JOURNAL, ORDER_EDITS, ORDERS

CANDIDATE_VALUES = {
    "order_id": [1, 2, 3, 3, 3, 3, 4, 77, None],
    "customer_id": [1, 88, None],
    "order_status": [1, 3, 3, 4, None],
    "staff_id": [1, 2, 3, 99, None],
    "store_id": [1, 2, 2, 99, None],
    **dict.fromkeys(ORDER_DATE_COLUMNS, ["2017-1-5", "2017-02-06", "soon", None]),
}


def test_random_edits_in_overlapping_batches(spark, warehouse, small_slices):
    rng = random.Random(1)
    edits = with_seq_numbers(
        {name: rng.choice(values) for name, values in CANDIDATE_VALUES.items()}
        | {
            "assigned": rng.choice(
                [None, [], rng.sample(list(CANDIDATE_VALUES), 2), ["shipped_date"]]
            )
        }
        for _ in range(160)
    )
    reference = ReferenceShop(SMALL_SHOP)
    journal = [reference.edit_order(edit) for edit in edits]

    update_orders(warehouse, create_df(spark, ORDER_EDITS, edits[:20]))
    db = update_orders(warehouse, create_df(spark, ORDER_EDITS, edits + edits[-5:]))

    assert len({entry["outcome"] for entry in journal}) == 5
    assert_same_rows(
        db[ORDER_EDIT_JOURNAL.name], to_tuples(journal, ORDER_EDIT_JOURNAL.columns)
    )
    assert_same_rows(db.orders, to_tuples(reference.table("orders"), ORDERS.columns))
