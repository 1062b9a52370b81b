"""Tests for selecting the pairs that still need a rating."""

from __future__ import annotations

import re
from unittest import mock

import pytest

from shelfscore.plans import scoring


def test_unrated_pair_selection_uses_product_uid_as_leading_sort_key(
    spark, odd_shop, as_if_huge, capsys
):
    with mock.patch.object(
        scoring, "materialize", side_effect=InterruptedError
    ) as mock_materialize:
        with pytest.raises(InterruptedError):
            scoring.pick_pairs_to_rate(spark, odd_shop)
    mock_materialize.call_args.args[0].explain()
    assert set(re.findall(r"Sort \[(\w+)#", capsys.readouterr().out)) == {"product_uid"}
