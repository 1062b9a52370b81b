"""Tests for grouping the trees of a large forest to balance tasks across cores."""

from __future__ import annotations

import math

import pytest

from shelfscore.models.binned_forest import _choose_num_tree_groups


@pytest.mark.parametrize("shards", range(1, 20))
def test_tree_groups_keep_core_utilization_high(shards):
    n_tasks = shards * _choose_num_tree_groups(shards, cores=12, n_trees=200)
    assert n_tasks / (12 * math.ceil(n_tasks / 12)) > 0.85


def test_uses_fewest_tree_groups_needed_to_saturate_cores():
    assert [
        _choose_num_tree_groups(shards, cores=8, n_trees=200)
        for shards in (1, 2, 8, 800)
    ] == [8, 4, 1, 1]
    assert _choose_num_tree_groups(1, cores=8, n_trees=3) == 3
