"""A term is sampled as often as its weight says, in texts of any length."""

from __future__ import annotations

import numpy as np
import pytest

from tierflow.llm.fingerprints import samples


@pytest.mark.parametrize("terms, texts", [(1_000, 400), (100_000, 40)])
def test_heavier_terms_are_sampled_more(terms, texts):
    draw = np.random.default_rng(1)
    weight = np.repeat([1.0, 0.25], terms // 2)
    heavy = []
    for _ in range(texts):
        hashes = draw.integers(0, 1 << 64, terms, dtype=np.uint64)
        least = [samples(hashes[at : at + 10_000], weight[at : at + 10_000]) for at in range(0, terms, 10_000)]
        heavy.append(np.concatenate(least).argmin(axis=0) < terms // 2)
    assert abs(np.mean(heavy) - 0.8) < 0.025
