"""Tests for random Fourier features against their mathematical definition."""

import numpy as np
import pytest

from modelyard.operators.training import gaussian_kernel_map


def test_kernel_map_matches_definition_without_calling_cos_or_sin(monkeypatch):
    points = (
        np.random.default_rng(1).normal(size=(700, 5))
        * np.logspace(-3, 1, 700)[:, None]
    )
    points[0] = 0
    phases = points @ np.random.default_rng(3).normal(0, 1, (5, 16))
    expected = np.hstack([np.cos(phases), np.sin(phases)]) / 4
    for name in ("cos", "sin"):
        monkeypatch.setattr(
            np, name, lambda *_: pytest.fail("A phase was evaluated twice")
        )
    feature_map = gaussian_kernel_map(5, gamma=0.5, frequencies=16, seed=3)
    np.testing.assert_allclose(feature_map(points), expected, rtol=0, atol=1e-13)
    assert feature_map(points[:0]).shape == (0, 32)
