"""Recommendation queries over a directory of shop tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cartloom.functions.numbers import as_bigint
from cartloom.recommend import (
    baskets,
    evaluation,
    experiments,
    lists,
    neighbors,
    popularity,
    prediction,
    similarity,
)
from cartloom.recommend.similarity import extract_item_visits
from cartloom.reports import traffic
from cartloom.sources import access_log
from cartloom.sources.shop import Shop
from cartloom.storage.scratch import materialize


def weighted_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the action-weighted rating per user and item from the raw log."""
    return similarity.compute_weighted_ratings(Shop(spark, data_dir).events)


def corated_item_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the co-ratings and distinct users for each item pair."""
    return similarity.count_corated_pairs(
        similarity.count_user_item_ratings(Shop(spark, data_dir).ratings)
    )


def item_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every co-rated pair of visited items, without applying thresholds."""
    shop = Shop(spark, data_dir)
    return _cast_num_pairs(
        similarity.score_pairs(extract_item_visits(shop.events), shop.ratings)
    )


def similar_item_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all item pairs that pass both similarity thresholds, unranked."""
    shop = Shop(spark, data_dir)
    return _cast_num_pairs(
        similarity.find_similar_pairs(extract_item_visits(shop.events), shop.ratings)
    )


def top_similar_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the recommendation lookup table of the top four similar items per item."""
    shop = Shop(spark, data_dir)
    return lists.build_partner_table(extract_item_visits(shop.events), shop.ratings)


def symmetric_similar_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top four similar items per item, using both pair directions so that high ids are covered too."""
    shop = Shop(spark, data_dir)
    return _cast_num_pairs(
        lists.get_top_partners(
            extract_item_visits(shop.events), shop.ratings, symmetric=True
        )
    )


def similar_items_with_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend four items per catalog item: similar items first, falling back to its category's most popular."""
    shop = Shop(spark, data_dir)
    popular_items = popularity.rank_items_by_category(
        shop.actions, shop.items, lists.LIST_LENGTH + 1
    )
    return lists.fill_lists_with_popular_items(
        symmetric_similar_items(spark, data_dir), popular_items, shop.items
    )


def event_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return four similar items per log event, as published by the daily load."""
    shop = Shop(spark, data_dir)
    return lists.event_recommendations(
        materialize(extract_item_visits(shop.events)), shop.ratings
    )


def user_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend a list of four unvisited items for each user."""
    shop = Shop(spark, data_dir)
    visits = materialize(
        similarity.aggregate_interest(extract_item_visits(shop.events))
    )
    return lists.build_user_recommendations(
        lists.generate_candidates(visits, lists.get_top_partners(visits, shop.ratings))
    )


def similarity_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the pairs, items and events that would get recommendations under alternative thresholds."""
    shop = Shop(spark, data_dir)
    return evaluation.sweep_thresholds(extract_item_visits(shop.events), shop.ratings)


def recommendation_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute coverage per category: items that have recommendations and items that are recommended."""
    shop = Shop(spark, data_dir)
    return evaluation.compute_coverage(
        lists.get_top_partners(extract_item_visits(shop.events), shop.ratings),
        shop.items,
    )


def recommendations_without_crawlers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the similar-item lists that change when crawler events are excluded from the shop and mirror logs."""
    shop = Shop(spark, data_dir)
    parsed = shop.events.union(access_log.parse_events(shop.table("mirror_log")))
    events = materialize(parsed.select(*similarity.VISIT_COLUMNS, "event_time"))
    return lists.diff_lists_excluding_users(
        traffic.detect_bursts(events), extract_item_visits(events), shop.ratings
    )


def shared_user_cosine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each item's four nearest items by the cosine of weighted ratings matched on the user."""
    return neighbors.find_shared_user_neighbors(
        extract_item_visits(Shop(spark, data_dir).actions)
    )


def rating_cosine_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find similar item pairs by cosine similarity of their star ratings."""
    return neighbors.find_rating_cosine_pairs(Shop(spark, data_dir).ratings)


def corated_item_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of items linked by high rater overlap."""
    return neighbors.find_item_components(Shop(spark, data_dir).ratings)


def bought_together_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine association rules between items bought by the same users, with confidence and lift."""
    return baskets.mine_association_rules(Shop(spark, data_dir).actions)


def frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bundle candidates: itemsets of size two to four bought by at least three users."""
    return baskets.mine_frequent_itemsets(Shop(spark, data_dir).actions)


def category_top_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four most popular items per category, as a fallback for items with no similar items."""
    shop = Shop(spark, data_dir)
    return popularity.rank_items_by_category(shop.actions, shop.items)


def trending_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten items per week with the largest growth in distinct users."""
    return popularity.rank_trending_items(Shop(spark, data_dir).actions)


def next_item_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the transition probabilities from each item to the next item visited."""
    return popularity.compute_item_transitions(Shop(spark, data_dir).actions)


def item_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each item's PageRank over users' browsing paths."""
    return popularity.compute_item_pagerank(Shop(spark, data_dir).actions)


def _cast_num_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.withColumn("num_pairs", as_bigint("num_pairs"))
