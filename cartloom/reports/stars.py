"""Star rating summaries per item."""

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartloom.operators.rows import filter_not_null
from cartloom.sources.ratings import HIGHEST_RATING, LOWEST_RATING, has_valid_rating

STARS = range(LOWEST_RATING, HIGHEST_RATING + 1)


def rating_summary(items: DataFrame, ratings: DataFrame) -> DataFrame:
    """Compute rating counts, mean and median per catalog item. The median is derived from the rating histogram."""
    rating_stats = (
        filter_not_null(ratings, "item_id")
        .filter(has_valid_rating())
        .groupBy("item_id")
        .agg(
            *(
                F.count_if(F.col("rating") == stars).alias(f"with_{stars}")
                for stars in STARS
            ),
            F.count_distinct("user_id").alias("rater_count"),
            F.avg("rating").alias("mean_rating"),
            F.max("rated_on").alias("last_rated_on"),
        )
    )
    star_counts = [F.col(f"with_{stars}") for stars in STARS]
    *cumulative_counts, total = itertools.accumulate(star_counts)

    def get_rating_at_rank(rank: Column) -> Column:
        return LOWEST_RATING + sum(
            (count < rank).cast("int") for count in cumulative_counts
        )

    median = (
        get_rating_at_rank(F.ceil(total / 2))
        + get_rating_at_rank(F.floor(total / 2) + 1)
    ) / 2
    return items.join(rating_stats, "item_id", "left").select(
        "item_id",
        F.zeroifnull(total).alias("rating_count"),
        F.zeroifnull("rater_count").alias("rater_count"),
        F.array(*map(F.zeroifnull, star_counts)).alias("star_counts"),
        "mean_rating",
        median.alias("median_rating"),
        "last_rated_on",
    )
