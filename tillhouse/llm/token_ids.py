"""Token id storage: ids are packed into one binary value of little-endian unsigned 32-bit integers."""

from __future__ import annotations

import os
import struct
from collections.abc import Callable, Iterable, Sequence
from pathlib import Path

ID_BYTES = 4
MAX_CACHE_BYTES = 192 << 20
# Memory overhead of a dict entry and its key and value objects, excluding their content.
BYTES_PER_ENTRY = 130


class TokenIdCache(dict):
    """A cache of token ids by word that encodes on a miss and is cleared whenever it exceeds ``budget`` bytes."""

    def __init__(
        self, encode: Callable[[str | bytes], bytes], budget: int = MAX_CACHE_BYTES
    ):
        super().__init__()
        self._encode = encode
        self._budget = budget
        self._used = 0

    def __missing__(self, word: str | bytes) -> bytes:
        ids = self[word] = self._encode(word)
        self._used += BYTES_PER_ENTRY + len(word) + len(ids)
        if self._used > self._budget:
            self.clear()
            self._used = 0
        return ids

    def ids_of(self, words: Iterable[str | bytes]) -> bytes:
        return b"".join(map(self.__getitem__, words))


def pack_token_ids(ids: Sequence[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def resolve_tokenizer_file(filename: str, directory: str | None = None) -> Path:
    """Return the path of a tokenizer file in ``directory``, which defaults to the TOKENIZER_DIR environment variable."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise RuntimeError(f"set TOKENIZER_DIR to the folder that holds {filename}")
    return Path(directory, filename)
