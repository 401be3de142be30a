"""Reports that fit models and return their results per stock, hour or trade."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tickloom.models import (
    anomalies,
    clustering,
    forecast,
    price_impact,
    risk_factors,
    seasonal,
    trade_side,
)
from tickloom.sources.parquet import read_table, read_tables

# By default, models are trained on earlier dates and evaluated from this date onward.
HOLDOUT_START = date(2024, 10, 25)


def seasonal_volume_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the expected volume of every traded hour from stock, date and hour-of-day effects.

    The residual is activity that neither the market nor the time of day explains.
    """
    return seasonal.fit_seasonal_volume(read_table(spark, data_dir, "ticks"))


def cluster_intraday_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stocks into six clusters by intraday volume profile.

    Stocks in one cluster can share an execution schedule.
    """
    return clustering.cluster_profiles(read_table(spark, data_dir, "ticks"))


def forecast_hourly_quantity(
    spark: SparkSession, data_dir: str, cutoff: date = HOLDOUT_START
) -> DataFrame:
    """Return each stock's predicted and actual hourly volume on the holdout dates.

    Predictions are used to size the next day's orders; actuals measure forecast accuracy.
    """
    return forecast.forecast_volume(read_table(spark, data_dir, "ticks"), cutoff)


def classify_trade_side(
    spark: SparkSession, data_dir: str, cutoff: date = HOLDOUT_START
) -> DataFrame:
    """Predict the probability that each trade was buyer-initiated.

    Imputes the side where the feed does not disclose it.
    """
    ticks, quotes = read_tables(spark, data_dir, "ticks", "quotes")
    return trade_side.classify_sides(ticks, quotes, cutoff)


def fit_price_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of hourly price change on net order flow for each stock.

    The slope estimates how far an order of a given share of volume would move the price.
    """
    return price_impact.fit_impact_regressions(read_table(spark, data_dir, "ticks"))


def detect_unusual_trading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each date's traded hours by their deviation from the stock's baseline.

    Gives surveillance staff a prioritized list of anomalies to review.
    """
    return anomalies.rank_unusual_hours(
        *read_tables(spark, data_dir, "ticks", "quotes")
    )


def return_risk_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract five common factors from all stocks' hourly returns, with each stock's loadings.

    Portfolio risk can then be expressed as five factor exposures instead of pairwise covariances.
    """
    return risk_factors.extract_factors(read_table(spark, data_dir, "ticks"))
