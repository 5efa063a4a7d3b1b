"""Cache of computed results for frequently occurring text pieces."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_ENTRY_BYTES = 8


class PieceCache:
    """Maps pieces to lists of integers. Each distinct uncached piece is passed to ``compute`` once.

    When the cached pieces exceed ``size`` bytes, those with the fewest uses per byte are evicted.
    """

    def __init__(self, compute: Callable[[pa.Array], pa.Array], size: int = 2**22):
        self._compute, self._size = compute, size
        self._pieces = pa.array([], pa.large_binary())
        self._results = pa.array([], pa.list_(pa.int32()))
        self._uses = np.zeros(0)

    def get(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the results for ``pieces`` as flattened values and list offsets."""
        n_cached = len(self._pieces)
        encoded = pa.concat_arrays([self._pieces, pieces]).dictionary_encode()
        self._pieces, indices = encoded.dictionary, encoded.indices[n_cached:]
        self._results = pa.concat_arrays(
            [self._results, self._compute(self._pieces[n_cached:])]
        )
        use_counts = np.bincount(indices.to_numpy(), minlength=len(self._pieces))
        self._uses = use_counts + np.pad(self._uses, (0, len(use_counts) - n_cached))

        results = self._results.take(indices)
        if self._pieces.nbytes > self._size:
            self._forget_the_least_used()
        return results.flatten().to_numpy(), results.offsets.to_numpy()

    def _forget_the_least_used(self) -> None:
        sizes = pc.binary_length(self._pieces).to_numpy() + _ENTRY_BYTES
        order = np.argsort(sizes / self._uses)
        keep_indices = np.sort(order[np.cumsum(sizes[order]) <= self._size // 2])
        self._pieces, self._results = self._pieces.take(
            keep_indices
        ), self._results.take(keep_indices)
        self._uses = 0.9 * self._uses[keep_indices]
