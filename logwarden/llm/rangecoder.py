"""A range coder for token ids with a mixed model of order 0 to 2, run over many blocks in step.

Every block starts from a fresh model and can be decoded alone. The same step of
all blocks is coded at once with array operations, so speed comes from having many
blocks, not from code outside Python.

The model gives each next id a share of the range: one share to the id that last
followed the two ids before, one to the id that last followed the id before, and
the rest to all ids by how often their neighbourhood occurred. The shares follow
how often each of the three was right so far.
"""

from __future__ import annotations

import numpy as np

BLOCK = 4096
TOTAL_BITS = 31
SLOTS_BITS = 12
SLOT = 2**SLOTS_BITS - 1
EDGE_BITS = 13
BUCKETS, BUCKET_BITS = 64, 10  # ids up to 65,535
REFRESH = 16

U = np.uint64
HALF = U(32)


class Model:
    """Predictions for the next id of each of ``lanes`` blocks."""

    def __init__(self, lanes: int):
        self.lanes = lanes
        self.base = np.arange(lanes) << SLOTS_BITS
        self.row = np.arange(lanes) * BUCKETS
        self.edge = np.arange(lanes) * (BUCKETS + 1)
        self.follows = [np.zeros(lanes << SLOTS_BITS, np.uint16) for _ in range(2)]  # after one id, after two
        # How often each predictor was right, apart for places where both say the same.
        self.right = np.repeat([1.0, 1.0, 1.0, 1.0, 4.0, 4.0], lanes)
        self.lane = np.arange(lanes)
        self.counts = np.ones(lanes * BUCKETS, np.int64)
        self.last = self.before = np.zeros(lanes, np.int64)
        self.steps = 0

    def predict(self) -> None:
        if self.steps % REFRESH == 0:
            upto = np.cumsum(self.counts.reshape(-1, BUCKETS), 1)
            edges = np.zeros((self.lanes, BUCKETS + 1), np.int64)
            edges[:, 1:] = (upto << EDGE_BITS) // upto[:, -1:]
            self.flat = (edges + np.arange(BUCKETS + 1)).reshape(-1)  # no bucket is empty
        mixed = self.last * 40503
        self.slot1 = self.base + (mixed >> 4 & SLOT)
        self.slot2 = self.base + ((mixed ^ self.before * 30011) >> 3 & SLOT)
        self.id1, self.id2 = self.follows[0].take(self.slot1), self.follows[1].take(self.slot2)
        self.case = self.lane + (self.id1 == self.id2) * self.lanes
        two, one, none = (self.right.take(self.case + 2 * k * self.lanes) for k in range(3))
        unit = 2.0**TOTAL_BITS / (two + one + np.maximum(none, (two + one) / 100))
        self.two = (two * unit).astype(np.int64)
        self.both = self.two + (one * unit).astype(np.int64)
        self.unit = ((2.0**TOTAL_BITS - self.both) / ((2**EDGE_BITS + BUCKETS) << BUCKET_BITS)).astype(np.int64)

    def interval(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and width of each id's share."""
        edge = self.edge + (ids >> BUCKET_BITS)
        low = self.flat.take(edge)
        wide = self.flat.take(edge + 1) - low
        start = self.both + self.unit * ((low << BUCKET_BITS) + wide * (ids & (2**BUCKET_BITS - 1)))
        share = self.unit * wide
        self.which = np.full(self.lanes, 2)
        for k, said, begin, end in ((1, self.id1, self.two, self.both), (0, self.id2, 0, self.two)):
            hit = ids == said
            np.copyto(start, begin, where=hit)
            np.copyto(share, end - begin, where=hit)
            np.copyto(self.which, k, where=hit)
        return start, share

    def symbol(self, place: np.ndarray) -> np.ndarray:
        """The id whose share holds ``place``."""
        ids = np.where(place < self.two, self.id2, self.id1).astype(np.int64)
        rest = np.flatnonzero(place >= self.both)
        units = (place[rest] - self.both[rest]) // self.unit[rest]
        at, edge = units >> BUCKET_BITS, self.edge[rest]
        for step in (32, 16, 8, 4, 2, 1):
            edge = edge + step * (self.flat.take(edge + step) <= at)
        low = self.flat.take(edge)
        inside = (units - (low << BUCKET_BITS)) // (self.flat.take(edge + 1) - low)
        ids[rest] = ((edge - self.edge[rest]) << BUCKET_BITS) + np.minimum(inside, 2**BUCKET_BITS - 1)
        return ids

    def update(self, ids: np.ndarray) -> None:
        """Learn the ids that ``interval`` was last asked for."""
        self.right[self.case + 2 * self.lanes * self.which] += 2
        self.counts[self.row + (ids >> BUCKET_BITS)] += 8
        self.follows[0][self.slot1] = ids
        self.follows[1][self.slot2] = ids
        self.before, self.last = self.last, ids
        self.steps += 1


def _narrow(low, wide, start, share):
    """The part of each range that belongs to the coded share, and where 32 bits of it are settled."""
    unit = wide >> U(TOTAL_BITS)
    low = low + start.astype(U) * unit
    wide = share.astype(U) * unit
    settle = wide < U(2**32)
    # A range across a 32-bit border is cut at the border, so that no carry can follow.
    cross = settle & ((low >> HALF) != ((low + wide) >> HALF))
    wide = np.where(cross, (~low + U(1)) & U(2**32 - 1), wide)
    return low, wide, settle


def encode(blocks: np.ndarray) -> list[bytes]:
    """Code each row of ids on its own."""
    lanes, length = blocks.shape
    model, low, wide = Model(lanes), np.zeros(lanes, U), np.full(lanes, 2**63, U)
    out, used = np.zeros((lanes, length + 2), np.uint32), np.zeros(lanes, np.int64)
    for ids in np.ascontiguousarray(blocks.T).astype(np.int64):
        model.predict()
        low, wide, settle = _narrow(low, wide, *model.interval(ids))
        at = np.flatnonzero(settle)
        out[at, used[at]] = low[at] >> HALF
        used[at] += 1
        low[at] <<= HALF
        wide[at] <<= HALF
        model.update(ids)
    rows = np.arange(lanes)
    out[rows, used], out[rows, used + 1] = low >> HALF, low & U(2**32 - 1)
    return [out[k, : used[k] + 2].astype("<u4").tobytes() for k in range(lanes)]


def decode(coded: list[bytes], length: int = BLOCK) -> np.ndarray:
    """The rows of ids that ``encode`` was given."""
    lanes = len(coded)
    words = np.zeros((lanes, max(map(len, coded), default=0) // 4 + 2), U)
    for k, x in enumerate(coded):
        words[k, : len(x) // 4] = np.frombuffer(x, "<u4")
    model, low, wide = Model(lanes), np.zeros(lanes, U), np.full(lanes, 2**63, U)
    code, used = (words[:, 0] << HALF) | words[:, 1], np.full(lanes, 2)
    ids = np.zeros((length, lanes), np.int64)
    for step in range(length):
        model.predict()
        place = np.minimum((code - low) // (wide >> U(TOTAL_BITS)), U(2**TOTAL_BITS - 1)).astype(np.int64)
        ids[step] = found = model.symbol(place)
        low, wide, settle = _narrow(low, wide, *model.interval(found))
        at = np.flatnonzero(settle)
        code[at] = (code[at] << HALF) | words[at, used[at]]
        used[at] += 1
        low[at] <<= HALF
        wide[at] <<= HALF
        model.update(found)
    return ids.T
