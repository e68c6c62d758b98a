"""Item-based rating prediction: a weighted mean of the user's earlier ratings of other items.

Each earlier rating is weighted by its item's cosine similarity to the target item, computed on the
training ratings. With each item's ratings L2-normalized (``unit``), the cosine is a dot product.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartloom.operators.joins import lookup, with_totals
from cartloom.operators.pairs import HOME_COLUMN, GroupMembers, symmetrize_pairs
from cartloom.operators.rows import explode_tuples, filter_not_null
from cartloom.sources.ratings import star_ratings
from cartloom.storage.scratch import materialize


def predict_from_neighbors(ratings: DataFrame, test_start_date: date) -> DataFrame:
    """Return the ``actual`` mean and ``predicted`` rating per user and item rated on or after ``test_start_date``.

    To avoid skew, item pairs are never generated for dominant users. Their contribution to a similarity
    is the product of their two normalized ratings, which are joined to the items as ``held`` columns.
    """
    mean_ratings = _mean_user_item_ratings(ratings, test_start_date)
    raters = GroupMembers(
        filter_not_null(mean_ratings, "earlier").select(
            "user_id", "item", "unit", "is_asked"
        ),
        ["user_id"],
        "item",
    )
    if dominant_users := raters.dominant():
        is_dominant = F.col("user_id").isin(dominant_users)
        dominant_cols = [f"held{index}" for index in range(len(dominant_users))]
        similarities = materialize(
            _compute_similarities(
                GroupMembers(raters.members.filter(~is_dominant), ["user_id"], "item")
            )
        )
        unit_exprs = [
            F.max(F.when(F.col("user_id") == user, F.col("unit")))
            for user in dominant_users
        ]
        dominant_ratings = (
            mean_ratings.filter(is_dominant)
            .groupBy("item")
            .agg(*unit_exprs)
            .toDF("item", *dominant_cols)
        )
        enriched = materialize(
            lookup(mean_ratings, dominant_ratings, "item").fillna(0.0, dominant_cols)
        )
        terms = _pairwise_terms(enriched.filter(~is_dominant), dominant_cols)
        terms = terms.union(
            _dominant_terms(enriched.filter(is_dominant), similarities, dominant_cols)
        )
    else:
        terms = _pairwise_terms(mean_ratings, [])

    predictions = terms.groupBy("user_id", "item").agg(
        F.when(F.sum("neighbors") > 0, F.sum("weighted") / F.sum("weight")).alias(
            "predicted"
        ),
        F.sum("neighbors").alias("neighbor_count"),
    )
    return (
        filter_not_null(mean_ratings, "actual")
        .join(predictions, ["user_id", "item"], "left")
        .select(
            "user_id",
            F.col("item").alias("item_id"),
            "actual",
            "predicted",
            "neighbor_count",
        )
        .fillna({"neighbor_count": 0})
    )


def _mean_user_item_ratings(ratings: DataFrame, test_start_date: date) -> DataFrame:
    """Average train (``earlier``) and test (``actual``) ratings per user and item; ``is_asked`` flags test items."""
    is_test = F.col("rated_on") >= test_start_date
    rating = F.col("rating")
    train_rating = F.col("earlier")
    means = (
        filter_not_null(star_ratings(ratings), "rated_on")
        .groupBy("user_id", F.col("item_id").alias("item"))
        .agg(
            F.avg(F.when(~is_test, rating)).alias("earlier"),
            F.avg(F.when(is_test, rating)).alias("actual"),
        )
    )
    with_item_totals = with_totals(
        means,
        "item",
        squares=F.sum(train_rating * train_rating),
        is_asked=F.count("actual") > 0,
    )
    return materialize(with_item_totals).withColumn(
        "unit", train_rating / F.sqrt("squares")
    )


def _compute_similarities(raters: GroupMembers) -> DataFrame:
    test_item_pairs = raters.pairs(F.col("is_asked1") | F.col("is_asked2"))
    return test_item_pairs.groupBy("item1", "item2").agg(
        F.sum(F.col("unit1") * F.col("unit2")).alias("similarity")
    )


def _split_test_and_train(
    mean_ratings: DataFrame, dominant_cols: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return each user's test items and training items, with the latter aliased as ``other``."""
    aliased_cols = [f"{name} AS other_{name}" for name in dominant_cols]
    train = filter_not_null(mean_ratings, "earlier").selectExpr(
        "user_id", "item AS other", "earlier", *aliased_cols
    )
    return (
        filter_not_null(mean_ratings, "actual").select(
            "user_id", "item", *dominant_cols
        ),
        train,
    )


def _dominant_dot_product(
    dominant_cols: Sequence[str], prefix: str = "other_"
) -> Column:
    return sum(
        (F.col(name) * F.col(prefix + name) for name in dominant_cols), F.lit(0.0)
    )


def _pairwise_terms(mean_ratings: DataFrame, dominant_cols: Sequence[str]) -> DataFrame:
    """Return one weighted-mean term per user, test item and similar training item.

    All rows of an item pair are co-located in one partition, so its similarity is summed there and never shuffled.
    """
    members = mean_ratings.selectExpr(
        "user_id",
        "item",
        "earlier",
        "squares",
        "actual IS NOT NULL AS is_later",
        *dominant_cols,
    )
    dot_product = F.sum(F.col("earlier1") * F.col("earlier2")).over(
        Window.partitionBy(HOME_COLUMN, "item1", "item2")
    )
    similarity = F.zeroifnull(
        dot_product / F.sqrt(F.col("squares1") * F.col("squares2"))
    )
    weight = sum(
        (F.col(f"{name}1") * F.col(f"{name}2") for name in dominant_cols), similarity
    )
    pairs = (
        GroupMembers(members, ["user_id"], "item")
        .gathered_pairs()
        .withColumn("weight", weight)
    )
    directions = [
        map(F.col, (f"item{target}", f"is_later{target}", f"earlier{neighbor}"))
        for target, neighbor in ((1, 2), (2, 1))
    ]
    similar_items = (
        pairs.filter("weight > 0 AND (is_later1 OR is_later2)")
        .select(
            "user_id",
            "weight",
            explode_tuples(("item", "is_later", "earlier"), directions),
        )
        .filter("is_later AND earlier IS NOT NULL")
    )
    return _select_terms(
        similar_items, F.col("weight"), F.col("weight") * F.col("earlier"), F.lit(1)
    )


def _dominant_terms(
    mean_ratings: DataFrame, similarities: DataFrame, dominant_cols: Sequence[str]
) -> DataFrame:
    """Return the terms for dominant users: other users' contributions, plus their own in closed form.

    For the closed form, each user's training items are grouped by the set of dominant users who rated them.
    """
    test, train = _split_test_and_train(mean_ratings, dominant_cols)
    similar_items = symmetrize_pairs(
        similarities, ("item1", "item2"), ("item", "other")
    )
    similar_items = lookup(
        lookup(similar_items, test, "item", "inner"),
        train,
        ["user_id", "other"],
        "inner",
    )
    weight = F.col("similarity")
    dominant_weight = _dominant_dot_product(dominant_cols)
    train_rating = F.col("earlier")
    non_dominant_terms = _select_terms(
        similar_items, weight, weight * train_rating, (dominant_weight == 0).cast("int")
    )

    rater_set_totals = train.groupBy(
        "user_id",
        F.array(*(F.col(f"other_{name}") > 0 for name in dominant_cols)).alias(
            "raters"
        ),
    ).agg(
        F.count("*").alias("items"),
        *(F.sum(f"other_{name}").alias(f"other_{name}") for name in dominant_cols),
        *(
            F.sum(F.col(f"other_{name}") * train_rating).alias(f"rated_{name}")
            for name in dominant_cols
        ),
    )
    test_with_totals = lookup(test, rater_set_totals, "user_id", "inner").filter(
        dominant_weight > 0
    )
    closed_form_terms = _select_terms(
        test_with_totals,
        dominant_weight,
        _dominant_dot_product(dominant_cols, "rated_"),
        F.col("items"),
    )

    # The totals include test items the user also rated in training. Subtract these: an item is not its own neighbor.
    self_weight = _dominant_dot_product(dominant_cols, "")
    self_corrections = _select_terms(
        filter_not_null(mean_ratings, "actual", "earlier"),
        -self_weight,
        -self_weight * train_rating,
        F.lit(-1),
    )
    return non_dominant_terms.union(closed_form_terms).union(self_corrections)


def _select_terms(
    df: DataFrame, weight: Column, weighted_rating: Column, neighbor_count: Column
) -> DataFrame:
    return df.select(
        "user_id",
        "item",
        weight.alias("weight"),
        weighted_rating.alias("weighted"),
        neighbor_count.alias("neighbors"),
    )
