"""Batch analyses over the event archive of a table folder."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.functions.time import utc_date
from shopflow.operators import (
    activity,
    approx,
    conversion,
    coview,
    crawlers,
    demand,
    funnel,
    journeys,
    models,
    prepare,
    quality,
    retention,
    revenue,
    sessions,
    shoppers,
    topics,
)
from shopflow.sources import messages as codec
from shopflow.sources.tables import (
    read_consumer_offsets,
    read_event_log,
    read_event_messages,
    read_revenue_snapshot,
)


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_event_log(spark, tables_dir)


def _parsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prepare.parse_events(read_event_log(spark, tables_dir))


def _clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prepare.clean_events(read_event_log(spark, tables_dir))


# Preparation
def parse_event_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The archive with its timestamp parsed; every row kept."""
    return _parsed(spark, tables_dir)


def clean_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archived events with every field present and a parseable time."""
    return _clean(spark, tables_dir)


def dataset_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many cleaned events there are and which columns they have."""
    return prepare.dataset_profile(_clean(spark, tables_dir))


# Funnels
def funnel_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct users per event type among cleaned events."""
    return funnel.funnel_users(_clean(spark, tables_dir))


def funnel_stages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct users at each funnel stage, in stage order, on raw events."""
    return funnel.funnel_stages(_raw(spark, tables_dir))


def device_user_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct users per device at each stage, purchasers over viewers."""
    return funnel.device_user_funnel(_raw(spark, tables_dir))


def location_user_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct users per location at each stage, purchasers over viewers."""
    return funnel.location_user_funnel(_raw(spark, tables_dir))


def daily_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct users per UTC day and stage."""
    return funnel.daily_funnel(_parsed(spark, tables_dir))


def approx_funnel_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct users per stage from HyperLogLog sketches."""
    return funnel.approx_funnel_users(_raw(spark, tables_dir))


def sequential_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users who viewed, then carted, then bought the same product, in time order."""
    return funnel.sequential_funnel(_parsed(spark, tables_dir))


# Conversion
def product_conversion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchase events per view event for every viewed product."""
    return conversion.product_conversion(_raw(spark, tables_dir))


def top_converting_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten products with the most purchases per view."""
    return conversion.top_converting_products(_raw(spark, tables_dir))


def bottom_converting_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten viewed products with the fewest purchases per view, zeros included."""
    return conversion.bottom_converting_products(_raw(spark, tables_dir))


def location_conversion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchase events per view event per location, best first."""
    return conversion.location_conversion(_raw(spark, tables_dir))


def device_conversion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchase events per view event per device, best first."""
    return conversion.device_conversion(_raw(spark, tables_dir))


def viewed_never_purchased(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most viewed products nobody bought."""
    return conversion.viewed_never_purchased(_raw(spark, tables_dir))


def carted_rarely_purchased(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most carted products bought fewer than five times."""
    return conversion.carted_rarely_purchased(_raw(spark, tables_dir))


def cart_conversion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten products with the most purchases per add-to-cart."""
    return conversion.cart_conversion(_raw(spark, tables_dir))


def purchased_never_viewed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products bought but never viewed."""
    return conversion.purchased_never_viewed(_raw(spark, tables_dir))


def location_device_conversion_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Conversion per location and device with all subtotals."""
    return conversion.location_device_conversion_cube(_raw(spark, tables_dir))


def daily_device_conversion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Conversion per UTC date and device."""
    return conversion.daily_device_conversion(_parsed(spark, tables_dir))


def hourly_revenue_by_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchases and revenue per UTC date, hour and location."""
    return revenue.hourly_revenue_by_location(_parsed(spark, tables_dir))


def conversion_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Conversion per UTC hour of day, pooled over dates."""
    return conversion.conversion_by_hour(_parsed(spark, tables_dir))


# Activity
def top_viewed_by_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each location's most viewed product among cleaned events."""
    return activity.top_viewed_by_location(_clean(spark, tables_dir))


def top_purchased_products_by_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three most purchased products of each location."""
    return activity.top_purchased_products_by_location(_raw(spark, tables_dir))


def purchases_by_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchase events per location, largest first."""
    return activity.purchases_by_location(_raw(spark, tables_dir))


def hourly_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events per UTC hour of day and type, pooled over dates."""
    return activity.hourly_trend(_parsed(spark, tables_dir))


def hourly_trend_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events per UTC date, hour and type."""
    return activity.hourly_trend_by_date(_parsed(spark, tables_dir))


def daily_event_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events per UTC date and type."""
    return activity.daily_event_counts(_parsed(spark, tables_dir))


def product_event_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events per product and type."""
    return activity.product_event_counts(_raw(spark, tables_dir))


def product_event_counts_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events per UTC date, product and type."""
    return activity.product_event_counts_daily(_parsed(spark, tables_dir))


def most_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten users with the most events."""
    return activity.most_active_users(_raw(spark, tables_dir))


def daily_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct users and events per UTC date."""
    return activity.daily_active_users(_parsed(spark, tables_dir))


def user_daily_histories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's events per UTC day in time order (bounded rows)."""
    return activity.user_daily_histories(_parsed(spark, tables_dir))


def user_histories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every event of each user in time order."""
    return activity.user_histories(_parsed(spark, tables_dir))


# Recent history window used when no dates are given: this many days up to
# the latest event date in the archive.
RECENT_DAYS = 7


def user_histories_by_date_range(
    spark: SparkSession, tables_dir: str, from_date: str | None = None, to_date: str | None = None
) -> DataFrame:
    """Histories within [from_date, to_date]; by default the last seven days
    up to the latest event date, found by a scalar subquery."""
    events = _parsed(spark, tables_dir)
    if from_date is not None and to_date is not None:
        return activity.user_histories_by_date_range(events, from_date, to_date)
    last = events.agg(F.max(utc_date("timestamp"))).scalar()
    day = utc_date("timestamp")
    window = events.where(day.between(F.date_sub(last, RECENT_DAYS - 1), last))
    return activity.user_histories(window)


# Revenue
def _revenue_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revenue.parse_revenue_file(read_revenue_snapshot(spark, tables_dir))


def daily_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per UTC day at the flat price per purchase."""
    return revenue.daily_revenue(_parsed(spark, tables_dir))


def daily_revenue_by_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per UTC day and location."""
    return revenue.daily_revenue_by_location(_parsed(spark, tables_dir))


def read_daily_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The revenue file of an earlier run, typed; bad lines become nulls."""
    return _revenue_file(spark, tables_dir)


def reconcile_daily_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The revenue file against revenue recomputed from the archive, per day."""
    return revenue.reconcile_daily_revenue(_revenue_file(spark, tables_dir), _parsed(spark, tables_dir))


# Sessions and returning users
def user_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions split at gaps above 30 minutes, with their stage counts."""
    return sessions.user_sessions(_parsed(spark, tables_dir))


def session_conversion_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions per UTC day and the share with a purchase."""
    return sessions.session_conversion_daily(_parsed(spark, tables_dir))


def session_funnel_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions per UTC day and how many reached each stage."""
    return sessions.session_funnel_daily(_parsed(spark, tables_dir))


def new_vs_returning_users_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New and returning active users per UTC day."""
    return retention.new_vs_returning_users_daily(_parsed(spark, tables_dir))


def user_retention_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users of each first-seen day active again on each of the next seven days."""
    return retention.user_retention_cohorts(_parsed(spark, tables_dir))


def repeat_purchasers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users who bought on at least two UTC days."""
    return retention.repeat_purchasers(_parsed(spark, tables_dir))


# Journeys
def view_to_purchase_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Time from a user's first view of a product to the next purchase of it."""
    return journeys.view_to_purchase_latency(_parsed(spark, tables_dir))


def cross_device_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products a user bought on a device they never viewed them on."""
    return journeys.cross_device_purchases(_raw(spark, tables_dir))


def cart_abandonment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per carted product, users who did not buy it after carting."""
    return journeys.cart_abandonment(_parsed(spark, tables_dir))


# Data quality
def event_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive rows per data problem."""
    return quality.event_quality_report(_raw(spark, tables_dir))


def dedupe_events_by_transaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One archive row per transaction id."""
    return quality.dedupe_events_by_transaction(_raw(spark, tables_dir))


def location_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Location spellings that differ only by case, spaces or Unicode form."""
    return quality.location_name_variants(_raw(spark, tables_dir))


# Approximate analytics
def approx_product_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct viewers per product."""
    return approx.approx_product_reach(_raw(spark, tables_dir))


def approx_view_count_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quantiles of views per product."""
    return approx.approx_view_count_quantiles(_raw(spark, tables_dir))


def approx_purchase_latency_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quantiles of first-view-to-purchase seconds."""
    return approx.approx_purchase_latency_quantiles(_parsed(spark, tables_dir))


def approx_top_viewed_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most viewed products from bounded-memory summaries."""
    return approx.approx_top_viewed_products(_raw(spark, tables_dir))


# Co-viewing
def co_viewed_product_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product pairs viewed by at least three users on a same day."""
    return coview.co_viewed_product_pairs(_parsed(spark, tables_dir))


def co_view_product_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products grouped into clusters linked by frequent co-viewing."""
    return coview.co_view_product_clusters(_parsed(spark, tables_dir))


# Topic messages
def _decoded(spark: SparkSession, tables_dir: str) -> DataFrame:
    return codec.decode_messages(read_event_messages(spark, tables_dir))


def decode_event_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topic messages decoded into events."""
    return _decoded(spark, tables_dir).drop("kafka_time")


def quarantine_undecodable_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topic messages that do not decode, with the reason."""
    return codec.undecodable_messages(read_event_messages(spark, tables_dir))


def consumer_lag_by_partition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages each consumer group still has to read, per partition."""
    return topics.consumer_lag_by_partition(
        read_event_messages(spark, tables_dir), read_consumer_offsets(spark, tables_dir)
    )


def late_event_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivery delay of topic messages per event day."""
    return topics.late_event_report(_decoded(spark, tables_dir))


def misrouted_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded events carried by another stage's topic."""
    return topics.misrouted_messages(_decoded(spark, tables_dir))


def topic_archive_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages per topic partition that a consumer lost or would archive twice."""
    return topics.topic_archive_audit(
        codec.flagged_messages(read_event_messages(spark, tables_dir)),
        read_consumer_offsets(spark, tables_dir),
        _raw(spark, tables_dir),
    )


# Behaviour and demand
def session_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions per day that viewed, carted and bought the same product."""
    return sessions.session_funnel(_parsed(spark, tables_dir))


def session_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often sessions follow each path through the funnel stages."""
    return sessions.session_paths(_parsed(spark, tables_dir))


def trending_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, the products whose views rose most above the week before."""
    return demand.trending_products(_parsed(spark, tables_dir))


def product_demand_forecast(
    spark: SparkSession, tables_dir: str, first_date: dt.date = dt.date(2025, 9, 30)
) -> DataFrame:
    """Expected purchases per product for the seven days from ``first_date`` on."""
    return demand.product_demand_forecast(_parsed(spark, tables_dir), first_date)


def purchase_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchases by the device of the last view before them and the device that closed them."""
    return shoppers.purchase_attribution(_parsed(spark, tables_dir))


def message_format_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys that topic messages carry, with value types and when they were seen."""
    return topics.message_format_report(read_event_messages(spark, tables_dir))


def crawler_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users whose behaviour marks them as crawlers, with the reasons."""
    return crawlers.crawler_users(_parsed(spark, tables_dir))


# Models
def product_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top ten products per user from implicit-feedback ALS."""
    return models.product_recommendations(_raw(spark, tables_dir))


def purchase_propensity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chance that each user active in the last week buys the next day."""
    return models.purchase_propensity(_parsed(spark, tables_dir))


def user_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Behaviour segments of users by k-means."""
    return models.user_segments(_parsed(spark, tables_dir))
