"""Tests for batched image processing against per-image results."""

import numpy as np
import pyarrow as pa
import pytest

from modelyard.operators import pixels


def make_mixed_shape_images(count):
    """Generate images of mixed shapes in random order. Some shapes share an element count."""
    rng = np.random.default_rng(0)
    shapes = np.array([(2, 6, 1), (6, 2, 1), (2, 2, 3), (2, 6, 3), (9, 9, 3)])
    return [
        {
            "pixels": rng.integers(256, size=height * width * channels).tolist(),
            "height": height,
            "width": width,
            "top": i % 2,
            "columns": 1 + i % 3 // 2,
        }
        for i, (height, width, channels) in enumerate(
            rng.choice(shapes, count).tolist()
        )
    ]


def crop_strip(stack, top, columns):
    y, x = pixels.pixel_grid(1, columns)
    return pixels.gather_pixels(stack, top + y, x)


@pytest.mark.parametrize("stack_values", [1, 50, 2**20])
def test_batching_preserves_row_order(monkeypatch, stack_values):
    monkeypatch.setattr(pixels, "STACK_VALUES", stack_values)
    rows = make_mixed_shape_images(200)
    actual = pixels.map_image_batches(pa.array(rows)[7:], crop_strip, alike=["columns"])
    for row, strip in zip(rows[7:], actual.to_pylist(), strict=True):
        image = np.reshape(row["pixels"], (row["height"], row["width"], -1))
        assert strip == image[row["top"], : row["columns"]].ravel().tolist()


def test_transform_is_called_once_per_image_shape():
    batch_shapes = []
    pixels.map_image_batches(
        pa.array(make_mixed_shape_images(1000)),
        lambda stack, **_: batch_shapes.append(stack.shape) or stack,
    )
    assert len(batch_shapes) == 5 and sum(shape[0] for shape in batch_shapes) == 1000


def test_empty_input_returns_empty_result():
    assert (
        len(
            pixels.map_image_batches(
                pa.array(make_mixed_shape_images(1))[:0], crop_strip, ["columns"]
            )
        )
        == 0
    )
