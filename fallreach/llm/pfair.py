"""Pfair scheduling (Baruah et al., 1996) that can start at any slot.

For a source with weight w, subtask j (its j-th turn, from 0) is released at slot floor(j / w) and is due before
slot ceil((j + 1) / w). Each slot is assigned to the released subtask with the earliest deadline. After any
number of slots t, each source's subtask count differs from w * t by less than one.
"""

import heapq
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from itertools import pairwise

import numpy as np

SLOTS_PER_BATCH = 1 << 16


class Schedule:
    """A Pfair schedule for sources with positive integer `shares`. Ties go to the lower source index.

    If `capacities` is given, the number of slots is their sum. A source is exhausted once its cumulative share
    reaches its capacity, after which the remaining sources divide all slots in proportion to their shares.
    """

    def __init__(self, shares: list[int], capacities: list[int] | None = None):
        self._shares = shares
        self._supplies = capacities
        self._period = sum(shares)
        self._scale = max(shares, default=1) ** 2
        # A phase ends when a source is exhausted. Each is (slots used by exhausted sources, sum of remaining shares).
        self._phases = [(0, self._period)]
        self._ends = []
        self._end_slots = []
        for source, capacity in sorted(
            enumerate(capacities or []), key=lambda item: self._progress(*item)
        )[:-1]:
            consumed, period = self._phases[-1]
            self._ends.append(self._progress(source, capacity))
            self._end_slots.append(consumed + capacity * period // shares[source])
            self._phases.append((consumed + capacity, period - shares[source]))

    def _progress(self, source: int, num_subtasks: int) -> int:
        """Return num_subtasks / share as a fixed-point integer, with enough precision to distinguish all such ratios."""
        return num_subtasks * self._scale // self._shares[source]

    def release(self, source: int, subtask: int) -> int:
        consumed, period = self._phases[
            bisect_right(self._ends, self._progress(source, subtask))
        ]
        return consumed + subtask * period // self._shares[source]

    def deadline(self, source: int, subtask: int) -> int:
        consumed, period = self._phases[
            bisect_left(self._ends, self._progress(source, subtask + 1))
        ]
        return consumed - (-(subtask + 1) * period // self._shares[source])

    def weight(self, source: int, subtask: int) -> float:
        """Return the source's fraction of all slots at the time `subtask` is released."""
        _, period = self._phases[
            bisect_right(self._ends, self._progress(source, subtask))
        ]
        return self._shares[source] / period

    def _has(self, source: int, subtask: int) -> bool:
        return self._supplies is None or subtask < self._supplies[source]

    def _phase_at(self, slot: int) -> tuple[int, int]:
        return self._phases[bisect_left(self._end_slots, slot)]

    def _owed(self, slot: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the per-source counts of subtasks due before `slot` and of subtasks released before it."""
        consumed, period = self._phase_at(slot)
        fits_int64 = (slot + 1) * self._period < 1 << 63
        numerators = np.array(self._shares, np.int64 if fits_int64 else object) * (
            slot - consumed
        )
        limit = (
            slot
            if self._supplies is None
            else np.array(self._supplies, numerators.dtype)
        )
        return np.minimum(numerators // period, limit), np.minimum(
            -(-numerators // period), limit
        )

    def _spare_slots(self, due: np.ndarray, start: int, stop: int) -> Iterator[int]:
        """Yield the slots left free by each source's first `due` subtasks. Assumes no free slot precedes `start`."""
        # Each batch either falls within one phase or is the single slot at a phase boundary.
        boundaries = {
            slot
            for end in self._end_slots
            for slot in (end, end + 1)
            if start < slot < stop
        }
        num_free = 0
        for low, high in pairwise(
            sorted({*range(start, stop, SLOTS_PER_BATCH), *boundaries, stop})
        ):
            consumed, period = self._phase_at(low)
            first, last = (
                np.minimum(self._owed(slot)[1], due).astype(np.int64)
                for slot in (low, high)
            )
            counts = last - first
            subtasks = np.arange(counts.sum()) + np.repeat(
                last - counts.cumsum(), counts
            )
            shares = np.repeat(np.array(self._shares, due.dtype), counts)
            releases = np.minimum(
                consumed + subtasks.astype(due.dtype) * period // shares, high - 1
            )
            released = (
                first.sum()
                + np.bincount(
                    releases.astype(np.int64) - low, minlength=high - low
                ).cumsum()
            )
            cumulative_free = np.maximum.accumulate(
                np.maximum(np.arange(low, high) + 1 - released, num_free)
            )
            yield from (
                low + np.flatnonzero(np.diff(cumulative_free, prepend=num_free))
            ).tolist()
            num_free = cumulative_free[-1]

    def turns_before(self, slot: int) -> list[int]:
        """Count each source's subtasks scheduled before `slot`, without replaying the schedule.

        All subtasks due by then have been scheduled. Each source has at most one more released subtask.
        These have the latest deadlines, so they only get the slots that the due subtasks leave free.
        """
        due, released = self._owed(slot)
        counts, ready = due.tolist(), []
        waiting = [
            (self.release(source, counts[source]), source)
            for source in np.flatnonzero(released > due).tolist()
        ]
        heapq.heapify(waiting)
        for free_slot in self._spare_slots(
            due, waiting[0][0] if waiting else slot, slot
        ):
            while waiting and waiting[0][0] <= free_slot:
                _, source = heapq.heappop(waiting)
                heapq.heappush(ready, (self.deadline(source, counts[source]), source))
            counts[heapq.heappop(ready)[1]] += 1
        return counts

    def first_shortage(self, capacities: list[int]) -> int:
        """Return the first slot assigned to a source that has already reached its capacity."""

        def exceeds_capacity(slot: int) -> bool:
            return any(
                count > capacity
                for count, capacity in zip(self.turns_before(slot + 1), capacities)
            )

        earliest = min(
            (self.release(*item) for item in enumerate(capacities)), default=0
        )
        latest = min(
            (self.deadline(*item) for item in enumerate(capacities)), default=0
        )
        return bisect_left(range(latest), True, lo=earliest, key=exceeds_capacity)

    def play(self, start: int, stop: int) -> Iterator[tuple[int, int, int, int, int]]:
        """Yield (source, subtask, release, deadline, slot) for each slot in [start, stop)."""
        next_subtasks = self.turns_before(start)
        ready = []
        pending = (
            (source, subtask)
            for source, subtask in enumerate(next_subtasks)
            if self._has(source, subtask)
        )
        waiting = sorted(
            (self.release(source, subtask), source) for source, subtask in pending
        )
        for slot in range(start, stop):
            while waiting and waiting[0][0] <= slot:
                release, source = heapq.heappop(waiting)
                heapq.heappush(
                    ready,
                    (self.deadline(source, next_subtasks[source]), source, release),
                )
            deadline, source, release = heapq.heappop(ready)
            yield source, next_subtasks[source], release, deadline, slot
            next_subtasks[source] += 1
            if self._has(source, next_subtasks[source]):
                heapq.heappush(
                    waiting, (self.release(source, next_subtasks[source]), source)
                )
