"""Load tokenizer files and cache per-word tokenization results."""

import os
from collections.abc import Callable, Iterable
from itertools import islice
from pathlib import Path

import pyarrow as pa

# A cache of this many segments of at most this length takes about 100 MB.
_MOST_SEGMENTS = 690_000
_MAX_SEGMENT_BYTES = 48


def read_tokenizer(path: str) -> bytes:
    """Read a tokenizer file, resolving a bare file name against `TOKENIZER_DIR`.

    The content is sent to the executors with the job, so only the driver needs the file.
    """
    base_dir = "" if os.path.dirname(path) else os.environ.get("TOKENIZER_DIR", "")
    return Path(base_dir, path).read_bytes()


class SegmentCache:
    """Memoizes a function of short byte strings.

    Most words in a corpus are repeats, so most lookups are cache hits. A full cache evicts
    the newer half of its entries, because frequent words tend to appear early.
    """

    def __init__(
        self, compute: Callable[[list[bytes]], Iterable], result_type: pa.DataType
    ):
        self._compute = compute
        self._result_type = result_type
        self._known: dict[bytes, object] = {}

    def __call__(self, segments: pa.Array) -> pa.Array:
        """Return the result for each segment, computing only the cache misses."""
        encoded = segments.dictionary_encode()
        distinct = encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        results = list(map(self._known.get, distinct))
        miss_indices = [index for index, result in enumerate(results) if result is None]
        if len(self._known) + len(miss_indices) > _MOST_SEGMENTS:
            self._known = dict(islice(self._known.items(), _MOST_SEGMENTS // 2))
        for index, result in zip(
            miss_indices, self._compute([distinct[index] for index in miss_indices])
        ):
            results[index] = result
            if len(distinct[index]) <= _MAX_SEGMENT_BYTES:
                self._known[distinct[index]] = result
        return pa.array(results, self._result_type).take(encoded.indices)
