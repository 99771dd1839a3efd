"""The signature tree joins the same groups as a comparison of all pairs."""

import numpy as np
import pytest

from wordcell.llm.shingle_join import SignatureTree


def joined(groups: list[int], links: list[tuple[int, int]]) -> list[int]:
    """The smallest group that each set reaches over links."""
    own = list(groups)
    for a, b in links:
        low, high = sorted((own[a], own[b]))
        own = [low if group == high else group for group in own]
    return own


def edited_copies(rng: np.random.Generator, n: int, originals: int, edits: int) -> list[np.ndarray]:
    texts = rng.integers(0, 1 << 63, (originals, 120), dtype=np.uint64)
    sets = []
    for k in range(n):
        own = texts[k % originals].copy()
        own[: rng.integers(0, edits)] = rng.integers(0, 1 << 63, dtype=np.uint64)
        sets.append(np.unique(rng.permutation(own)))
    return sets


@pytest.mark.parametrize("seed", range(12))
@pytest.mark.parametrize("known", [False, True])
def test_tree_joins_what_all_pairs_join(seed: int, known: bool):
    rng = np.random.default_rng(seed)
    sets = edited_copies(rng, int(rng.integers(1, 90)), int(rng.integers(1, 5)), int(rng.integers(1, 50)))
    # Groups that earlier comparisons found, or each set by itself.
    groups = rng.integers(0, 20, len(sets)).tolist() if known else list(range(len(sets)))
    tree = SignatureTree(sets)
    every = [(a, b) for a in range(len(sets)) for b in range(a) if tree.linked(a, b)]
    assert joined(groups, tree.links(groups)) == joined(groups, every)
