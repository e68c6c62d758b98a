"""Set similarity joins over ratings that avoid counting every overlapping pair.

Both joins generate candidate pairs from a small subset of each set and then compute each candidate's
exact overlap, so the reported values are never estimates.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartloom.functions.draws import Draws
from cartloom.functions.numbers import SCORE_STEP
from cartloom.operators.joins import with_totals
from cartloom.operators.overlap import count_candidate_overlaps, count_overlaps
from cartloom.operators.ranking import with_row_number
from cartloom.recommend.neighbors import build_rated_sets
from cartloom.storage.scratch import materialize

# Require several co-occurrences so that a single coincidence or bot account cannot create a candidate pair.
MIN_COOCCURRENCES = 3
# Keep sampled pairs up to this many standard deviations below the co-occurrence count expected at the threshold.
NUM_STD_DEVS = 3


def find_similar_items(
    ratings_df: DataFrame,
    seed: int,
    min_cosine: float = 0.3,
    min_raters: int = 10,
    expected_cooccurrences: float = 10.0,
) -> DataFrame:
    """Find item pairs whose rater sets have a cosine similarity of at least ``min_cosine``; a few may be missed.

    Raters are sampled with probability inversely proportional to the square root of the item's rater count,
    following Zadeh and Goel, "Dimension Independent Similarity Computation" (2013). Sampled co-occurrence
    counts then depend on cosine similarity rather than popularity, averaging ``expected_cooccurrences`` at the
    threshold. The false negative rate for pairs exactly at the threshold is about 1%.
    """
    raters_df = materialize(
        build_rated_sets(ratings_df, "item_id", min_raters).withColumnRenamed(
            "item_id", "item"
        )
    )
    size1 = F.col("size1")
    size2 = F.col("size2")
    shared = F.col("shared")
    norm_product = F.sqrt(size1.cast("double") * size2)

    def sampling_probability(size: Column) -> Column:
        return F.least(F.sqrt(expected_cooccurrences / min_cosine / size), F.lit(1))

    sample_df = raters_df.filter(
        Draws(seed, "user_id", "item").uniform("keep")
        < sampling_probability(F.col("size"))
    )
    size_filter = F.least(size1, size2) / norm_product >= min_cosine
    overlaps_df = count_overlaps(
        sample_df,
        "user_id",
        "item",
        shared >= _required_cooccurrences(min_cosine, min_raters),
        size_filter,
    )
    joint_prob = sampling_probability(size1) * sampling_probability(size2)
    expected = (min_cosine - SCORE_STEP) * norm_product * joint_prob
    candidates_df = materialize(
        overlaps_df.filter(
            shared >= expected - NUM_STD_DEVS * F.sqrt(expected * (1 - joint_prob))
        )
    )
    # The overlap is already exact when neither item was downsampled.
    return (
        count_candidate_overlaps(
            candidates_df.filter(joint_prob < 1), raters_df, "user_id", "item"
        )
        .unionByName(candidates_df.filter(joint_prob == 1))
        .withColumn("approx_cosine", shared / norm_product)
        .filter(F.col("approx_cosine") >= min_cosine)
        .select(
            "item1",
            "item2",
            "approx_cosine",
            size1.alias("raters1"),
            size2.alias("raters2"),
        )
    )


def find_similar_users(
    ratings_df: DataFrame, min_jaccard: float = 0.6, min_items: int = 10
) -> DataFrame:
    """Find all user pairs whose rated item sets have a Jaccard index of at least ``min_jaccard``.

    Uses prefix filtering, with each set sorted from rarest to most popular item. Similar sets must have
    overlapping prefixes (Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection", 2008), so no
    pair is missed, and popular items, which would pair almost all users, are only needed to verify candidates.
    """
    rated_df = materialize(
        build_rated_sets(ratings_df, "user_id", min_items).withColumnRenamed(
            "user_id", "user"
        )
    )
    min_overlap = _required_cooccurrences(min_jaccard, min_items)
    threshold = min_jaccard - SCORE_STEP
    ranked_df = with_row_number(
        with_totals(rated_df, "item_id", raters=F.count("*")),
        ["raters", "item_id"],
        "position",
        ["user"],
    )
    prefix_df = ranked_df.filter(
        F.col("position") <= (1 - threshold) * F.col("size") + min_overlap
    ).select(*rated_df.columns)
    size_filter = F.least("size1", "size2") >= threshold * F.greatest("size1", "size2")
    candidates_df = count_overlaps(
        prefix_df, "item_id", "user", F.col("shared") >= min_overlap, size_filter
    )
    jaccard = F.col("shared") / (F.col("size1") + F.col("size2") - F.col("shared"))
    return (
        count_candidate_overlaps(candidates_df, rated_df, "item_id", "user")
        .select(
            "user1",
            "user2",
            F.col("shared").alias("shared_items"),
            jaccard.alias("jaccard"),
        )
        .filter(F.col("jaccard") >= min_jaccard)
    )


def _required_cooccurrences(min_similarity: float, min_size: int) -> int:
    """Return ``MIN_COOCCURRENCES``, lowered if the smallest qualifying sets can have a smaller overlap."""
    return max(1, min(MIN_COOCCURRENCES, int(min_similarity * min_size + SCORE_STEP)))
