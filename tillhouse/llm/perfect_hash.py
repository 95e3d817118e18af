"""A minimal perfect hash table using hash-and-displace (Belazzougui, Botelho and Dietzfelbinger, 2009)."""

from __future__ import annotations

from collections.abc import Mapping
from itertools import count

from xxhash import xxh3_64_intdigest


class PerfectHashTable:
    """A static mapping of n byte-string keys in exactly n slots. A lookup reads one slot and compares one key.

    Keys are hashed to buckets. A multi-key bucket stores the first seed that hashes all its keys to distinct free
    slots. A single-key bucket stores the bitwise complement of a remaining free slot.
    """

    def __init__(self, entries: Mapping[bytes, int]):
        self.size = max(len(entries), 1)
        self.seeds = [0] * self.size
        self.keys: list[bytes | None] = [None] * self.size
        buckets: dict[int, list[bytes]] = {}
        for key in entries:
            buckets.setdefault(xxh3_64_intdigest(key) % self.size, []).append(key)
        free_slots = (slot for slot in range(self.size) if self.keys[slot] is None)
        for bucket, keys in sorted(buckets.items(), key=lambda item: -len(item[1])):
            self.seeds[bucket] = (
                self._free_seed(keys) if len(keys) > 1 else ~next(free_slots)
            )
            for key in keys:
                self.keys[self.slot(key)] = key
        self.values = [entries.get(key) for key in self.keys]

    def slot(self, key: bytes) -> int:
        seed = self.seeds[xxh3_64_intdigest(key) % self.size]
        return ~seed if seed < 0 else xxh3_64_intdigest(key, seed) % self.size

    def get(self, key: bytes) -> int | None:
        slot = self.slot(key)
        return self.values[slot] if self.keys[slot] == key else None

    def _free_seed(self, keys: list[bytes]) -> int:
        for seed in count(1):
            slots = {xxh3_64_intdigest(key, seed) % self.size for key in keys}
            if len(slots) == len(keys) and all(
                self.keys[slot] is None for slot in slots
            ):
                return seed
