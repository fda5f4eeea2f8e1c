"""Windows count as equal only if all bits of their hashes are."""

from __future__ import annotations

import numpy as np

from tidemark.llm import repeated_passages as rp


def test_hashes_that_differ_in_one_bit_are_told_apart():
    slots, places = 1, np.arange(50, dtype=np.int64)
    base = np.random.default_rng(3).integers(0, 2**63, 50).astype(np.uint64)
    for bit in (0, 20, 40, 63):
        rows = rp._Rows()
        rp._sent(rows, 0, places, base, slots, None)
        other = base ^ np.uint64(1 << bit)
        other[7] = base[7]
        rp._sent(rows, 1, places, other, slots, None)
        answers = rp._answers(False)(rows.table()).to_pylist()
        assert [(r["batch"], rp._unpacked(r["places"], True).tolist()) for r in answers] == [(0, [7]), (1, [7])]


def test_copies_in_one_batch_get_one_number():
    rows, hashes = rp._Rows(), np.array([5, 9, 5, 7, 9, 5], np.uint64)
    rp._sent(rows, 3, np.array([0, 1, 2, 10, 11, 12]), hashes, 1, None)
    table = rp._answers(False)(rows.table())
    batch, _, places, names = rp._gathered(table, 1)
    assert (batch, places.tolist()) == (3, [0, 1, 2, 11, 12]) and names[0] == names[2] == names[4] != names[1] == names[3]
