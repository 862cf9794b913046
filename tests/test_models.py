"""Forests and nets on small, hand-made rows."""

from __future__ import annotations

import numpy as np
import pytest

from halftime.config import FOREST_GRID
from halftime.plans import  search

SETTING = {name: values[0] for name, values in FOREST_GRID.items()} | {"n_estimators": 60}


def test_candidates_are_distinct_and_repeatable():
    drawn = search.sample_candidates(FOREST_GRID, 20)
    assert drawn == search.sample_candidates(FOREST_GRID, 20)
    assert len({search.setting_text(c) for c in drawn}) == 20


def test_ranks_give_ties_to_the_first():
    assert search.ranks([0.5, 0.7, 0.7, 0.1]) == [3, 1, 2, 4]
