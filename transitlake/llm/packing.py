"""Best-fit packing of tokenised documents into sequences of fixed capacity.

Best-fit decreasing puts each document, longest first, into the open sequence
with the least room that still holds it. Which sequence that is depends on
lengths alone, and documents of equal length are alike. So the plan is made
from how many documents there are of each length, a whole run of equal ones at
a time, and stays small however many documents there are. A segment tree over
the remaining capacities finds the tightest open sequence in logarithmic time.
The tasks then look up each document's place by its length and its number
among those of that length.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlake.llm.frames import numbered, without


class OpenSequences:
    """Open sequences by remaining capacity, as runs (first sequence, how many)."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.tree = [0] * (2 * self.leaves)  # how many runs lie below each node
        self.runs: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]

    def _count(self, room: int, by: int) -> None:
        node = room + self.leaves
        while node:
            self.tree[node] += by
            node //= 2

    def add(self, room: int, first: int, many: int) -> None:
        if room and many:
            self.runs[room].append((first, many))
            self._count(room, 1)

    def take(self, room: int) -> tuple[int, int]:
        self._count(room, -1)
        return self.runs[room].pop()

    def tightest(self, length: int) -> int | None:
        """The least remaining capacity that holds ``length``, or None."""
        node = length + self.leaves
        while not self.tree[node]:
            while node & 1:  # a right child: go up until there is a right neighbour
                node //= 2
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.tree[2 * node] else 2 * node + 1
        return node - self.leaves


@dataclass
class Plan:
    """Runs of documents by (length, number of the first); ``each`` of them go into a sequence, from ``offset`` on."""

    key: np.ndarray
    rank: np.ndarray
    each: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray
    sequences: int

    @staticmethod
    def keys(length: np.ndarray, rank: np.ndarray) -> np.ndarray:
        return (length.astype(np.int64) << 44) + rank

    def find(self, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of documents."""
        at = np.searchsorted(self.key, self.keys(length, rank), "right") - 1
        nth = rank - self.rank[at]
        return self.sequence[at] + nth // self.each[at], self.offset[at] + nth % self.each[at] * length


def best_fit(counts: dict[int, int], capacity: int) -> Plan:
    """Best-fit decreasing for ``counts`` documents of each length, none longer than ``capacity``."""
    open_, total, rows = OpenSequences(capacity), 0, []
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            room = open_.tightest(length)
            if room is None:
                room, first = capacity, total
                many = -(-left // (capacity // length))
                total += many
            else:
                first, many = open_.take(room)
            each = room // length  # a sequence stays the tightest one until it is full
            placed = min(left, many * each)
            full, rest = divmod(placed, each)
            rows.append((length, rank, each, first, capacity - room))
            open_.add(room, first + full + (rest > 0), many - full - (rest > 0))
            open_.add(room - each * length, first, full)
            open_.add(room - rest * length, first + full, int(rest > 0))
            rank, left = rank + placed, left - placed
    table = np.array(sorted(rows), np.int64).reshape(-1, 5)
    return Plan(Plan.keys(table[:, 0], table[:, 1]), *table[:, 1:].T, total)


def pack(pieces: DataFrame, capacity: int, order: list[str]) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length`` from 1 to ``capacity``.

    Rows are stored ones with a column ``part``, as for ``numbered``; rows equal
    in ``order`` are placed in any order. An empty table stays empty. Columns of
    these names are replaced.
    """
    pieces = without(pieces, ["sequence_id", "offset"])
    plan = best_fit({r[0]: r[1] for r in pieces.groupBy("length").count().collect()}, capacity)  # a row for each length

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        sequence, offset = plan.find(length.to_numpy(), rank.to_numpy())
        return pd.DataFrame({"sequence_id": sequence, "offset": offset})

    ranked = numbered(pieces, "length", "part", order, "_rank").withColumn("_place", place("length", "_rank"))
    return ranked.select(*[f"`{c}`" for c in pieces.columns], "_place.*")
