"""Purchase propensity model that predicts which existing users will buy in the next two weeks.

Training uses point-in-time features as of two weeks earlier, labeled by whether each user
has made a purchase since.
"""

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartloom.functions.actions import BUY, CART, is_action
from cartloom.functions.numbers import round_score, sum_if
from cartloom.functions.times import utc_date
from cartloom.operators.rows import create_literal_df, filter_valid_events

HORIZON_DAYS = 14
LOOKBACK_DAYS = (7, 28)
MEASURES = ("actions", "carts", "buys", "days")
FEATURE_COUNT = len(LOOKBACK_DAYS) * len(MEASURES) + 1


def aggregate_daily_activity(log_df: DataFrame) -> DataFrame:
    """Aggregate ``MEASURES`` per user and UTC ``day``, omitting days with no activity."""
    return (
        filter_valid_events(log_df, "user_id")
        .groupBy("user_id", utc_date("event_time").alias("day"))
        .agg(
            F.count("*").alias("actions"),
            F.count_if(is_action(CART)).alias("carts"),
            F.count_if(is_action(BUY)).alias("buys"),
            F.lit(1).alias("days"),
        )
    )


def build_features_as_of(daily_df: DataFrame, as_of_date: date) -> DataFrame:
    """Build ``features`` and the ``bought`` label for each user seen before ``as_of_date``.

    Features use earlier days only; the label covers the ``HORIZON_DAYS`` starting on that date.
    """
    days_ago = F.datediff(F.lit(as_of_date), "day")
    lookback_totals = [
        sum_if(days_ago.between(1, lookback), measure)
        for lookback in LOOKBACK_DAYS
        for measure in MEASURES
    ]
    recency_days = F.least(
        F.min(F.when(days_ago > 0, days_ago)), F.lit(max(LOOKBACK_DAYS))
    )
    return (
        daily_df.groupBy("user_id")
        .agg(
            sum_if(days_ago > 0, "actions").alias("earlier_actions"),
            (sum_if(days_ago.between(1 - HORIZON_DAYS, 0), "buys") > 0).alias("bought"),
            array_to_vector(
                F.array(*map(F.log1p, [*lookback_totals, recency_days]))
            ).alias("features"),
        )
        .filter(F.col("earlier_actions") > 0)
    )


def train(daily_df: DataFrame, as_of_date: date, model_dir: str) -> None:
    """Fit a logistic regression on activity before ``as_of_date`` and save the model."""
    train_df = build_features_as_of(
        daily_df, as_of_date - timedelta(days=HORIZON_DAYS)
    ).select("features", "bought")
    # Add one all-zero example per class so that training also works with no history or no buyers yet.
    zero_vector = array_to_vector(F.array_repeat(F.lit(0.0), FEATURE_COUNT))
    train_df = train_df.union(
        create_literal_df(
            daily_df.sparkSession,
            train_df.columns,
            [(zero_vector, False), (zero_vector, True)],
        )
    )
    estimator = LogisticRegression(regParam=0.01, maxIter=30)
    estimator.fit(
        train_df.withColumn("label", F.col("bought").cast("double"))
    ).write().overwrite().save(model_dir)


def score(daily_df: DataFrame, as_of_date: date, model_dir: str) -> DataFrame:
    """Return the saved model's purchase ``probability`` per user at ``as_of_date``, along with the actual outcome."""
    predictions_df = LogisticRegressionModel.load(model_dir).transform(
        build_features_as_of(daily_df, as_of_date)
    )
    probability = round_score(vector_to_array("probability")[1])
    return predictions_df.select(
        "user_id", "earlier_actions", "bought", probability.alias("probability")
    )
