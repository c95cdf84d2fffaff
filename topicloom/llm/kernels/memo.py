"""Memoization for string functions, backed by Arrow arrays so that cache hits avoid Python calls."""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MAX_CACHE_BYTES = 32 << 20


class MemoizedFunction:
    """Applies ``function`` to arrays of distinct strings, clearing the cache once it exceeds ``max_bytes``."""

    def __init__(
        self,
        function: Callable[[str], Any],
        result_type: pa.DataType,
        max_bytes: int = MAX_CACHE_BYTES,
    ) -> None:
        self._function = function
        self._max_bytes = max_bytes
        self._keys = pa.array([], pa.large_string())
        self._results = pa.array([], result_type)

    def __call__(self, keys: pa.LargeStringArray) -> pa.Array:
        if self._keys.nbytes + self._results.nbytes > self._max_bytes:
            self._keys, self._results = self._keys[:0], self._results[:0]
        # Build the hash table on the requested keys (the smaller side) and probe it with the cached keys.
        request_idx = pc.index_in(self._keys, keys).fill_null(-1).to_numpy()
        cache_idx = np.full(len(keys), -1)
        cache_idx[request_idx[request_idx >= 0]] = np.flatnonzero(request_idx >= 0)

        missing = keys.filter(cache_idx < 0)
        cache_idx[cache_idx < 0] = len(self._keys) + np.arange(len(missing))
        computed = pa.array(
            map(self._function, missing.to_numpy(zero_copy_only=False)),
            self._results.type,
        )
        self._keys = pa.concat_arrays([self._keys, missing])
        self._results = pa.concat_arrays([self._results, computed])
        return self._results.take(cache_idx)
