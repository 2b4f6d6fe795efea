"""Vectorized image processing: images of the same shape are stacked and transformed together."""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa

from modelyard.operators.matrices import as_lists, as_matrix

# Maximum values per stack, to bound temporary array sizes. A larger image is processed alone.
STACK_VALUES = 2**20


def map_image_batches(
    images: pa.StructArray,
    transform: Callable[..., np.ndarray],
    alike: Sequence[str] = (),
) -> pa.ListArray:
    """Apply ``transform`` to stacks of valid images and return one result per image in row order.

    ``images`` has the fields ``pixels``, ``height`` and ``width``. ``transform`` receives an array
    of shape (N, H, W, C), plus every other field as a keyword argument of shape (N, 1, 1).
    Fields listed in ``alike`` are constant within a stack and are passed as scalars.
    """
    fields = dict(zip(images.type.names, images.flatten()))
    pixels = fields.pop("pixels")
    key_columns = [
        pixels.value_lengths(),
        *map(fields.pop, ["height", "width", *alike]),
    ]
    image_params = {
        name: values.to_numpy(zero_copy_only=False) for name, values in fields.items()
    }
    group_keys, group_ids = np.unique(
        np.column_stack(key_columns), axis=0, return_inverse=True
    )
    order = np.argsort(group_ids.ravel(), kind="stable")
    groups = np.split(order, np.bincount(group_ids.ravel()).cumsum()[:-1])

    results = [pa.array([], pa.list_(pa.int16()))]
    for (size, height, width, *shared_params), group in zip(
        group_keys.tolist(), groups
    ):
        batch_size = max(1, STACK_VALUES // size)
        for rows in np.split(group, range(batch_size, len(group), batch_size)):
            stack = as_matrix(pixels.take(rows), np.int16).reshape(
                len(rows), height, width, -1
            )
            params = {
                name: values[rows, None, None] for name, values in image_params.items()
            }
            transformed = transform(stack, **params, **dict(zip(alike, shared_params)))
            results.append(
                as_lists(transformed.reshape(len(rows), -1).astype(np.int16))
            )
    return pa.concat_arrays(results).take(np.argsort(order))


def pixel_grid(height: int, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return row and column indices that broadcast to shape (height, width)."""
    return np.arange(height)[:, None], np.arange(width)


def gather_pixels(stack: np.ndarray, y: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Gather pixels from a stack at per-image row indices ``y`` and column indices ``x``."""
    return stack[np.arange(len(stack))[:, None, None], y, x]
