"""The largest shard is as small as groups of equal texts allow."""

from __future__ import annotations

import random
from itertools import accumulate

import pytest

from plantops.llm import sharding


def _least_capacity(sizes: list[int], n_shards: int) -> int:
    """By trying capacities, filling shards one group at a time."""
    low, high = max(max(sizes), -(-sum(sizes) // n_shards)), sum(sizes)
    while low < high:
        mid, shards, held = (low + high) // 2, 1, 0
        for size in sizes:
            if held + size > mid:
                shards, held = shards + 1, 0
            held += size
        low, high = (low, mid) if shards <= n_shards else (mid + 1, high)
    return low


@pytest.mark.parametrize("first_bits", [14, 3])
@pytest.mark.parametrize("n_shards", [1, 2, 24, 300])
def test_largest_shard_has_the_least_capacity(spark, monkeypatch, n_shards, first_bits):
    monkeypatch.setattr(sharding, "FIRST_BITS", first_bits)
    draw = random.Random(n_shards)
    groups = {draw.getrandbits(32): draw.choice([draw.randint(8, 900), draw.randint(8, 90)]) for _ in range(3000)}
    frame = spark.createDataFrame(list(groups.items()), "text_crc32 long, size long")
    ends = sharding.shard_ends(frame, n_shards)
    assert len(ends) == n_shards - 1 and ends == sorted(ends)
    hashes = sorted(groups)
    reached = dict(zip(hashes, accumulate(groups[h] for h in hashes))) | {-1: 0}
    cuts = [0, *[reached[h] for h in ends], sum(groups.values())]
    assert max(b - a for a, b in zip(cuts, cuts[1:])) == _least_capacity([groups[h] for h in hashes], n_shards)
