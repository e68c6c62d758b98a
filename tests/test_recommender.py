"""Tests for the recommender's candidate pruning, compared with brute-force scoring, and its join plans."""

import re
from datetime import date

import numpy as np
import pytest

from cartloom.learning import queries, recommender
from tests.support import make_df, sorted_rows


def test_finds_top_items_when_affinities_are_nearly_uniform(
    spark, warehouse, small_blocks
):
    rng = np.random.default_rng(4)
    affinities = rng.integers(8, 11, (20, 600)) * (rng.random((20, 600)) < 0.4) / 4096
    strengths = rng.integers(2, 9, (30, 20)) * (
        rng.random((30, 20)) < np.linspace(0.1, 0.9, 30)[:, None]
    )

    def get_nonzero_entries(matrix):
        return [
            (row, column, matrix[row, column].item())
            for row, column in np.argwhere(matrix).tolist()
        ]

    warehouse.replace(
        recommender.RELATED_ITEMS,
        make_df(
            spark, recommender.RELATED_ITEMS.schema, get_nonzero_entries(affinities)
        ),
    )
    warehouse.replace(
        recommender.POPULAR_ITEMS,
        make_df(spark, recommender.POPULAR_ITEMS.schema, [(0, 1)]),
    )
    history_df = make_df(
        spark,
        "user_id bigint, item_id bigint, strength bigint",
        get_nonzero_entries(strengths),
    )
    scores = np.where(np.pad(strengths, [(0, 0), (0, 580)]), -1, strengths @ affinities)
    assert sorted_rows(recommender.recommend(history_df, warehouse)) == [
        (user, rank_no, item, pytest.approx(scores[user, item]))
        for user in np.flatnonzero(strengths.any(axis=1))
        for rank_no, item in enumerate(
            np.argsort(-scores[user], kind="stable")[:4], start=1
        )
    ]
