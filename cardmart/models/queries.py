"""Entry points that run each model on a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cardmart.models import (
    categories,
    forecast,
    inactivity,
    recommendations,
    segments,
    suspicion,
)
from cardmart.sources.tables import read_star

# Card behaviour models train on data up to this date, leaving later months for evaluation.
TRAINING_CUTOFF = date(2023, 8, 31)


def predict_merchant_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a category for every merchant from its name and prices."""
    return categories.predict_merchant_category(read_star(spark, data_dir))


def card_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster cards into eight segments by their share of spend in each category."""
    return segments.card_segments(read_star(spark, data_dir))


def forecast_category_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each category's billed debits for the latest three months from earlier months."""
    return forecast.forecast_category_spend(read_star(spark, data_dir))


def recommend_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten long-tail merchants that each card had not used by the end of August 2023."""
    return recommendations.recommend_merchants(
        read_star(spark, data_dir), TRAINING_CUTOFF
    )


def predict_card_inactivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the risk that each card used in August 2023 is inactive in October and November."""
    return inactivity.predict_card_inactivity(
        read_star(spark, data_dir), TRAINING_CUTOFF
    )


def detect_suspicious_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank purchases that are anomalous for their card, each with its strongest anomaly signal."""
    return suspicion.detect_suspicious_activity(read_star(spark, data_dir))
