"""Greedy allocation of surplus to deficits within independent pools.

Allocation inside one pool (a license family) is sequential by definition: each move
changes the surplus the next deficit sees, and sources are re-ranked after every move.
Pools are independent, so Spark runs one pool per group of ``applyInPandas``; only rows
with a surplus or a deficit are shipped, projected to the six columns the rule needs.

Rule, per pool:

* deficits are served by tier ascending, then account, then license name;
* a source is a row of another account with tier at least the deficit's and surplus left;
* sources of the deficit's own tier come first, then all higher tiers as one group; within
  each, larger current surplus first, then account, then license name;
* a move takes min(remaining need, source surplus); partial fills stand.

Per tier a max-heap keyed by (surplus desc, account, name) gives the best source in
O(log n); every move exhausts either a source or a deficit, so a pool of n rows makes at
most n moves.
"""

from __future__ import annotations

import heapq

import pandas as pd
from pyspark.sql import DataFrame

MOVE_SCHEMA = (
    "pool string, pool_seq int, from_account_id string, to_account_id string, "
    "source_license_name string, satisfies_license_name string, quantity int, is_cross_tier boolean"
)
MOVE_COLUMNS = [
    "pool", "pool_seq", "from_account_id", "to_account_id",
    "source_license_name", "satisfies_license_name", "quantity", "is_cross_tier",
]


def _top_excluding(heap: list, account: str, parked: list) -> tuple | None:
    """Best entry of ``heap`` whose account differs from ``account``; own entries are parked."""
    while heap and heap[0][1] == account:
        parked.append((heap, heapq.heappop(heap)))
    return heap[0] if heap else None


def allocate_pool(rows: pd.DataFrame, pool: str) -> pd.DataFrame:
    """Moves for one pool. ``rows`` holds account_id, license_name, tier_level, surplus, deficit."""
    heaps: dict[int, list] = {}
    sources = rows.loc[rows["surplus"] > 0, ["account_id", "license_name", "tier_level", "surplus"]]
    for account, name, tier, surplus in sources.itertuples(index=False, name=None):
        heaps.setdefault(int(tier), []).append((-int(surplus), account, name))
    for heap in heaps.values():
        heapq.heapify(heap)
    tiers = sorted(heaps)

    needs = rows.loc[rows["deficit"] > 0, ["tier_level", "account_id", "license_name", "deficit"]]
    needs = needs.sort_values(["tier_level", "account_id", "license_name"], kind="mergesort")
    moves = []
    for tier, account, name, deficit in needs.itertuples(index=False, name=None):
        tier, remaining = int(tier), int(deficit)
        parked: list = []
        while remaining > 0:
            best, best_heap = None, None
            same = heaps.get(tier)
            if same is not None:
                best = _top_excluding(same, account, parked)
                best_heap = same if best is not None else None
            if best is None:
                for t in tiers:
                    if t <= tier:
                        continue
                    top = _top_excluding(heaps[t], account, parked)
                    if top is not None and (best is None or top < best):
                        best, best_heap = top, heaps[t]
            if best is None:
                break
            heapq.heappop(best_heap)
            neg_surplus, source_account, source_name = best
            qty = min(remaining, -neg_surplus)
            remaining -= qty
            if -neg_surplus > qty:
                heapq.heappush(best_heap, (neg_surplus + qty, source_account, source_name))
            moves.append((pool, len(moves) + 1, source_account, account, source_name, name, qty, source_name != name))
        for heap, entry in parked:
            heapq.heappush(heap, entry)
    return pd.DataFrame(moves, columns=MOVE_COLUMNS)


def _allocate_groups(pdf: pd.DataFrame) -> pd.DataFrame:
    if pdf.empty:
        return pd.DataFrame(columns=MOVE_COLUMNS)
    return allocate_pool(pdf, str(pdf["pool"].iloc[0]))


def greedy_allocation(balances: DataFrame, pool_col: str = "license_family") -> DataFrame:
    """Moves for every pool of ``balances`` (account_id, license_name, tier_level, surplus, deficit, pool_col).

    ``pool_seq`` numbers the moves of one pool from 1 in the order they were made.
    """
    active = balances.where("surplus > 0 OR deficit > 0").select(
        balances[pool_col].alias("pool"), "account_id", "license_name", "tier_level", "surplus", "deficit"
    )
    return active.groupBy("pool").applyInPandas(_allocate_groups, MOVE_SCHEMA)

