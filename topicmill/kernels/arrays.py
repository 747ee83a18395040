"""Array helpers shared by the kernels, mostly conversions between Arrow lists and NumPy."""

import numpy as np
import pyarrow as pa

_BLOCK_VALUES = 1 << 16


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the total size."""
    return np.concatenate([[0], np.cumsum(sizes)])


def list_sizes(list_array: pa.ListArray) -> np.ndarray:
    """Return the size of each list, or 0 for a null."""
    return list_array.value_lengths().fill_null(0).to_numpy()


def list_values(list_array: pa.ListArray) -> np.ndarray:
    """Flatten the lists into a single NumPy array."""
    return list_array.flatten().to_numpy(zero_copy_only=False)


def to_matrix(list_array: pa.ListArray, width: int, description: str) -> np.ndarray:
    """Convert each list to a float64 matrix row. ``description`` names the input in the width mismatch error."""
    if (list_sizes(list_array) != width).any():
        raise ValueError(f"{description} must hold {width} numbers each")
    return (
        list_values(list_array)
        .astype(np.float64, copy=False)
        .reshape(len(list_array), width)
    )


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow array with one list per row."""
    n_rows, width = matrix.shape
    return pa.ListArray.from_arrays(np.arange(n_rows + 1) * width, matrix.ravel())


def affine(inputs: np.ndarray, weight: np.ndarray, bias: np.ndarray) -> np.ndarray:
    """Compute ``weight @ row + bias`` for every input row.

    Rows are multiplied one by one: a single matrix product rounds differently for
    different batch sizes, and identical texts must produce identical results.
    """
    return (inputs[:, None, :] @ weight.T)[:, 0] + bias


def joint_affine(
    inputs: np.ndarray, weight: np.ndarray, bias: np.ndarray
) -> np.ndarray:
    """Compute ``affine`` as one matrix product. Faster, and suitable when results are summed over rows anyway."""
    outputs = inputs @ weight.T
    outputs += bias
    return outputs


def weighted_segment_sums(
    table: np.ndarray, row_indices: np.ndarray, sizes: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Compute weighted sums of ``table[row_indices]`` over consecutive segments of the given sizes.

    This is a sparse matrix product. Segments of equal size form dense blocks small enough to fit in the CPU cache.
    If ``weights`` is 2-D, each segment gets one sum per row of weights.
    """
    weights_2d = np.atleast_2d(weights)
    offsets = sizes_to_offsets(sizes)
    size_order = np.argsort(sizes)
    sums = np.zeros((len(sizes), len(weights_2d), table.shape[1]))
    unique_sizes, group_starts = np.unique(sizes[size_order], return_index=True)
    for size, group in zip(
        unique_sizes.tolist(), np.split(size_order, group_starts[1:])
    ):
        segments_per_block = 1 + _BLOCK_VALUES // max(size * table.shape[1], 1)
        for start in range(0, len(group), segments_per_block):
            segment_ids = group[start : start + segments_per_block]
            positions = offsets[segment_ids, None] + np.arange(size)
            sums[segment_ids] = weights_2d.take(positions, axis=1).swapaxes(
                0, 1
            ) @ table.take(row_indices[positions], axis=0)
    return sums if weights.ndim > 1 else sums[:, 0]


def order_by_key(keys: np.ndarray, n_keys: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the stable sort order and counts of keys in ``[0, n_keys)``. Downcasting enables radix sort for small keys."""
    return np.argsort(
        keys.astype(np.min_scalar_type(n_keys)), kind="stable"
    ), np.bincount(keys, minlength=n_keys)
