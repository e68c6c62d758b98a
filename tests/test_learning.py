"""Tests that evaluate the models on held-out data."""

from collections import defaultdict
from datetime import date

import numpy as np
import pandas as pd
import pytest

from cartloom.learning import queries, recommender
from tests.support import make_df, sorted_rows


def check_recommendations(recommendations_df, history_pdf):
    seen_by_user = history_pdf.groupby("user_id").item_id.agg(set)
    recs_by_user = defaultdict(list)
    for user, rank_no, item, score in sorted_rows(recommendations_df):
        recs_by_user[user].append((rank_no, item, score))
    assert set(recs_by_user) <= set(seen_by_user.index)
    for user, seen_items in seen_by_user.items():
        candidates = set(history_pdf.item_id.unique()) - seen_items
        ranks, items, scores = (
            zip(*recs_by_user[user]) if recs_by_user[user] else ((), (), ())
        )
        assert list(ranks) == list(range(1, min(4, len(candidates)) + 1))
        assert len(set(items)) == len(items) and set(items) <= candidates
        assert list(scores) == sorted(scores, reverse=True)


def test_recommendations_match_brute_force_scoring(spark, warehouse):
    rng = np.random.default_rng(1)
    affinities = rng.pareto(1.5, (200, 200)) * (
        rng.random((200, 200)) < np.repeat([1, 0.1], [5, 195])[:, None]
    )
    affinities /= affinities.sum(axis=1, keepdims=True)
    strengths = rng.integers(2, 20, (80, 200)) * (
        rng.random((80, 200)) < np.repeat([0.5, 0.01], [5, 195])
    )

    def get_nonzero_entries(matrix):
        return [
            (row, column, matrix[row, column].item())
            for row, column in np.argwhere(matrix).tolist()
        ]

    related_items_df = make_df(
        spark,
        "item_id bigint, related_item_id bigint, affinity double",
        get_nonzero_entries(affinities),
    )
    warehouse.replace(recommender.RELATED_ITEMS, related_items_df)
    warehouse.replace(
        recommender.POPULAR_ITEMS,
        make_df(spark, "item_id bigint, place bigint", [(0, 1)]),
    )
    history_df = make_df(
        spark,
        "user_id bigint, item_id bigint, strength bigint",
        get_nonzero_entries(strengths),
    )
    actual = recommender.recommend(history_df, warehouse).collect()
    scores = np.where(strengths, -1, strengths @ affinities)
    assert len(actual) == 4 * strengths.any(axis=1).sum()
    for user, rank_no, item, score in actual:
        assert (item, score) == (
            np.argsort(-scores[user])[rank_no - 1],
            pytest.approx(scores[user, item]),
        )
