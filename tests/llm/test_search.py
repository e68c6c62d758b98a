import numpy as np
import pyarrow as pa
import pytest

from cartloom.llm import queries, search
from tests.llm.made_up import run_reference_query
from tests.support import assert_same_rows, make_df


def make_clustered_vectors(count, scale=1):
    """Generate tight clusters with varying norms; a third of the rows are duplicates of one vector."""
    rng = np.random.default_rng(count)
    vectors = rng.integers(-60, 60, (12, 5))[rng.integers(0, 12, count)] + rng.integers(
        -4, 5, (count, 5)
    )
    vectors[::3] = vectors[1]
    return vectors * scale + rng.integers(0, 2, vectors.shape) * (scale > 1)


def table(spark, vectors):
    return make_df(
        spark, "vec_id bigint, vector array<bigint>", list(enumerate(vectors.tolist()))
    )


def test_nearest_vectors_matches_reference_sql(spark, any_corpus):
    actual = queries.nearest_vectors(spark, any_corpus)
    expected = run_reference_query(any_corpus, "nearest_vectors")
    assert actual.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "bigint"),
    ]
    assert_same_rows(actual, expected)


@pytest.mark.parametrize(("scale", "exclude_own"), [(1, True), (5_000_001, False)])
def test_pruned_search_matches_brute_force_ranking(
    spark, many_tasks, monkeypatch, scale, exclude_own
):
    monkeypatch.setattr(search, "QUERIES_PER_TASK", 40)
    vectors = make_clustered_vectors(600, scale)
    expected = []
    for query_id in range(0, 600, 7):
        scores = (vectors @ vectors[query_id]).tolist()
        ranked = sorted(
            (vec_id for vec_id in range(600) if vec_id != query_id or not exclude_own),
            key=lambda i: -scores[i],
        )
        expected += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(ranked[:5], start=1)
        ]
    index = search.PivotIndex.build(
        table(spark, vectors), vectors_per_pivot=25, shell_size=40, annulus_size=6
    )
    assert (
        len(index.shell_counts) > search.WAVE_GROWTH and index.shell_counts.max() >= 5
    )
    assert_same_rows(
        index.search(table(spark, vectors).filter("vec_id % 7 = 0"), 5, exclude_own),
        expected,
    )


def test_upper_bounds_hold_and_prune_most_pivots_for_clustered_vectors(spark):
    vectors = make_clustered_vectors(900)
    index = search.PivotIndex.build(table(spark, vectors), vectors_per_pivot=20)
    pivot_ids = index.entries.orderBy("vec_id").toArrow()["pivot"].to_numpy()
    scores = vectors @ vectors.T
    upper_bounds = index.cells.ceilings(vectors)
    assert (scores <= upper_bounds[:, pivot_ids]).all()
    assert (upper_bounds < np.sort(scores)[:, [-5]]).mean() > 0.7


def test_search_skips_annuli_that_cannot_improve_top_k(monkeypatch):
    calls, original_best = [], search._best
    monkeypatch.setattr(
        search, "_best", lambda *args: calls.append(1) or original_best(*args)
    )
    shell = pa.table(
        {
            "vec_id": range(100),
            "vector": [[n] for n in range(100)],
            "radius": np.arange(100.0),
        }
    )
    probes = pa.table({"query_id": [-1], "vector": [[3]], "floor": [0]})
    (matches,) = search._search_shell(
        probes, shell, np.array([0]), annulus_size=10, k=2, exclude_own=True
    )
    assert matches.T.tolist() == [[-1, 99, 297], [-1, 98, 294]] and len(calls) == 1


def test_returns_all_candidates_when_fewer_than_k(spark):
    vectors_df = table(spark, np.array([[1, 0], [-2, 5], [3, 1]]))
    assert_same_rows(
        search.PivotIndex.build(vectors_df).search(vectors_df.filter("vec_id = 0"), 20),
        [(0, 1, 2, 3), (0, 2, 1, -2)],
    )
