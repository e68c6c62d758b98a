"""Count similar item pairs, even when there are too many to materialize.

A few dominant users who rated the whole catalog many times make most item pairs similar. Such a user's
contribution to a pair is a product of per-item values: ``factor`` for the score and ``reach`` for
``num_pairs``. Dominant-only pairs, which pass the thresholds on these users alone, are never stored or
shuffled. With one dominant user they are counted by sorting. With several, the products are summed, so
the pairs are counted as they are generated.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartloom.functions.numbers import SCORE_STEP, round_score, sum_if
from cartloom.operators.dominance import count_dominating_points
from cartloom.operators.joins import lookup
from cartloom.operators.pairs import GroupMembers, add_side_suffix, large_group
from cartloom.operators.ranking import with_row_number
from cartloom.operators.rows import explode_tuples
from cartloom.recommend.similarity import (
    Thresholds,
    select_candidate_items,
    find_similar_candidate_pairs,
)
from cartloom.storage.scratch import materialize

THRESHOLD_COLUMNS = ("min_score", "min_pairs")


class SimilarPairCounter:
    """Counts similar pairs for several threshold settings, identified in the results by ``THRESHOLD_COLUMNS``.

    ``pairs`` contains at least the top ``best`` partners of each item under the loosest thresholds.
    """

    def __init__(
        self,
        visits: DataFrame,
        ratings: DataFrame,
        thresholds: Sequence[Thresholds],
        best: int = 1,
    ):
        scores, counts = zip(
            *((threshold.min_score, threshold.min_pairs) for threshold in thresholds)
        )
        self._scores = scores
        self._counts = counts
        self._loosest = Thresholds(min(scores), min(counts))
        self._each_limit = explode_tuples(THRESHOLD_COLUMNS, zip(scores, counts))
        self._ample_reach = max(counts) + 1

        candidates = select_candidate_items(visits, ratings, self._loosest)
        dominant_users = candidates.dominant()
        self._reaches = [
            f"user{position}_reach" for position in range(len(dominant_users))
        ]
        self._lone_items = self._find_lone_items(candidates, dominant_users)
        self.pairs = materialize(
            find_similar_candidate_pairs(
                candidates, self._loosest, None if self._lone_items is None else best
            )
        )

    def listed(self) -> DataFrame:
        """Return each ``item_id`` that has a partner, with a ``partners`` count that excludes dominant-only pairs."""
        pairs, is_dominant_only = self.pairs, F.lit(False)
        if self._lone_items is not None:
            for side in (1, 2):
                pairs = lookup(
                    pairs,
                    add_side_suffix(
                        self._lone_items.select("item", *self._reaches), side, []
                    ),
                    f"item{side}",
                )
            is_dominant_only = F.zeroifnull(self._lone_pairs()) > F.col("min_pairs")
        return (
            pairs.select("*", self._each_limit)
            .filter("score > min_score AND num_pairs > min_pairs")
            .groupBy(*THRESHOLD_COLUMNS, F.col("item1").alias("item_id"))
            .agg(F.count_if(~is_dominant_only).alias("partners"))
        )

    def unlisted(self) -> DataFrame:
        """Return the ``partners`` count that ``listed`` excludes, summed over all items."""
        if self._lone_items is None:
            return self.listed().drop("item_id").limit(0)
        if len(self._reaches) > 1:
            return self._count_by_kind()
        # Id order is ignored here, so every pair is counted twice and an item may match itself.
        probes = self._probes(self._lone_items)
        match_counts = self._count_above(
            self._lone_items, probes.drop("item", "meets_itself")
        )
        self_matches = probes.filter("meets_itself").select(
            *THRESHOLD_COLUMNS, F.lit(-1).alias("count")
        )
        return (
            match_counts.unionByName(self_matches)
            .groupBy(*THRESHOLD_COLUMNS)
            .agg(F.expr("sum(count) div 2").alias("partners"))
        )

    def partner_counts(self) -> DataFrame:
        """For each item, count the similar items with a larger id."""
        counts = self.listed()
        if self._lone_items is not None:
            counts = counts.union(
                self._lone_partners().select(*THRESHOLD_COLUMNS, "item", "count")
            )
        return counts.groupBy(*THRESHOLD_COLUMNS, "item_id").agg(
            F.sum("partners").alias("partner_count")
        )

    def _find_lone_items(
        self, candidates: GroupMembers, dominant_users: Sequence[int]
    ) -> DataFrame | None:
        """Return the dominant users' items if they could form very many dominant-only pairs, otherwise ``None``."""
        if (
            not dominant_users
            or self._loosest.min_score <= 0
            or self._loosest.min_pairs < 0
        ):
            return None
        reach = F.least(
            F.col("audience").cast("double") * F.col("times"), F.lit(self._ample_reach)
        ).cast("bigint")
        items = materialize(
            candidates.members.filter(F.col("user_id").isin(dominant_users))
            .groupBy(
                "item",
                F.signum("factor").alias("sign"),
                F.abs("factor").alias("factor"),
            )
            .agg(
                *(
                    sum_if(F.col("user_id") == user, reach).alias(name)
                    for name, user in zip(self._reaches, dominant_users)
                )
            )
        )
        high_reach_items = items.filter(
            self._lone_pairs("", "") > self._loosest.min_pairs
        )
        return items if high_reach_items.count() > large_group(items) else None

    def _lone_pairs(self, left_suffix: str = "1", right_suffix: str = "2") -> Column:
        """Return the dominant users' contribution to ``num_pairs``, from the reach columns with these suffixes."""
        return sum(
            F.col(reach_col + left_suffix) * F.col(reach_col + right_suffix)
            for reach_col in self._reaches
        )

    def _passing(
        self,
        pairs: DataFrame,
        count_expr: str,
        *keys: str,
        sides: tuple[str, str] = ("1", "2"),
    ) -> DataFrame:
        """Sum ``count_expr`` over the dominant-only pairs for each threshold setting and key.

        Pairs are pre-aggregated into buckets between adjacent thresholds, so each is processed only once.
        """
        score = round_score(F.col(f"factor{sides[0]}") * F.col(f"factor{sides[1]}"))
        scored = pairs.withColumns(
            {"score": score, "num_pairs": self._lone_pairs(*sides)}
        )
        buckets = {
            "score": _round_up_to_threshold("score", self._scores),
            "num_pairs": _round_up_to_threshold("num_pairs", self._counts),
        }
        bucket_counts = (
            scored.withColumns(buckets)
            .groupBy(*keys, *buckets)
            .agg(F.sum(F.expr(count_expr)).alias("count"))
        )
        passing = bucket_counts.select("*", self._each_limit).filter(
            "score > min_score AND num_pairs > min_pairs"
        )
        return passing.select(*THRESHOLD_COLUMNS, *keys, "count")

    def _count_by_kind(self) -> DataFrame:
        """Count pairs by grouping items with equal sign, factor and reach, so only the groups are paired."""
        groups = self._lone_items.groupBy("sign", "factor", *self._reaches)
        groups = GroupMembers(
            groups.agg(F.min("item").alias("item"), F.count("*").alias("items")),
            ["sign"],
            "item",
        )
        between_groups = self._passing(groups.pairs(), "items1 * items2")
        within_groups = self._passing(
            groups.members, "items * (items - 1) div 2", sides=("", "")
        )
        return (
            between_groups.union(within_groups)
            .groupBy(*THRESHOLD_COLUMNS)
            .agg(F.sum("count").alias("partners"))
        )

    def _lone_partners(self) -> DataFrame:
        if len(self._reaches) > 1:
            pairs = GroupMembers(self._lone_items, ["sign"], "item").pairs()
            return self._passing(pairs, "1", "item1").withColumnRenamed("item1", "item")
        items = materialize(with_row_number(self._lone_items, ["item"], "place"))
        return self._count_above(
            items, self._probes(items).drop("meets_itself"), place=items.count()
        )

    def _probes(self, items: DataFrame) -> DataFrame:
        """Return the factor and reach a partner must exceed, per threshold and item. Requires one dominant user."""
        (reach_col,) = self._reaches
        min_factor = (F.col("min_score") + SCORE_STEP / 2) / F.col("factor")
        min_reach = F.expr(f"min_pairs div {reach_col}")
        is_self_match = (F.col("factor") > min_factor) & (F.col(reach_col) > min_reach)
        probe_cols = {
            "factor": min_factor,
            reach_col: min_reach,
            "meets_itself": is_self_match,
        }
        return items.select("*", self._each_limit).withColumns(probe_cols)

    def _count_above(
        self, items: DataFrame, probes: DataFrame, **extra_bounds: int
    ) -> DataFrame:
        return count_dominating_points(
            items,
            probes,
            "factor",
            {self._reaches[0]: self._ample_reach, **extra_bounds},
            ["sign"],
        )


def _round_up_to_threshold(col_name: str, thresholds: Sequence[float]) -> Column:
    """Round a column up to the nearest threshold, or map it above them all. It still exceeds the same thresholds."""
    return F.coalesce(
        *(
            F.when(F.col(col_name) <= threshold, threshold)
            for threshold in sorted(set(thresholds))
        ),
        F.lit(max(thresholds) + 1),
    )
