"""Runnable jobs: each takes a session and the folder holding the shop's tables
(``site_events.parquet``, ``shop_orders.parquet``, ``order_lines.parquet``,
``products.parquet``, ``landing_lines.parquet``) and returns a lazy DataFrame.

These are the entry points a scheduler or ``spark-submit`` wrapper calls; the
operators they compose live in :mod:`clickscope.operators`.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscope.operators import anomalies as anomaly_ops
from clickscope.operators import approx as approx_ops
from clickscope.operators import attribution as attribution_ops
from clickscope.operators import cooccurrence as pair_ops
from clickscope.operators import funnel as funnel_ops
from clickscope.operators import graph as graph_ops
from clickscope.operators import journeys as journey_ops
from clickscope.operators import markov as markov_ops
from clickscope.operators import metrics as metric_ops
from clickscope.operators import models as model_ops
from clickscope.operators import quality as quality_ops
from clickscope.operators import sessions as session_ops
from clickscope.plans import batch as batch_plan
from clickscope.plans import catalog as catalog_plan
from clickscope.plans import history as history_plan
from clickscope.plans import incremental
from clickscope.plans import nightly
from clickscope.plans import published
from clickscope.plans import sinks
from clickscope.sources import exports, landing, synthetic, tables
from clickscope.sparkenv import scratch_path

# The close of the reporting period the shop's tables cover (January 2024): the
# default run instant of KPI snapshots and the as-of instant of RFM scores.
PERIOD_END = dt.datetime(2024, 2, 1, tzinfo=dt.timezone.utc)


def daily_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Views, cart adds and purchases per category, device, referrer and UTC day."""
    return funnel_ops.daily_funnel(tables.site_events(spark, folder), tables.products(spark, folder))


def product_conversion(spark: SparkSession, folder: str) -> DataFrame:
    """Per product: events, stage counts and view-to-purchase rate."""
    return funnel_ops.product_conversion(tables.site_events(spark, folder))


def conversion_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Funnel rows whose add-to-purchase rate is over 30% off the previous seven rows' mean."""
    return anomaly_ops.conversion_anomalies(daily_funnel(spark, folder))


def anomalies_calendar_window(spark: SparkSession, folder: str) -> DataFrame:
    """Funnel rows whose add-to-purchase rate is over 30% off the previous seven days' mean."""
    return anomaly_ops.calendar_anomalies(daily_funnel(spark, folder))


def sessionize(spark: SparkSession, folder: str) -> DataFrame:
    """Every clickstream row with its per-user session number (30-minute timeout)."""
    return session_ops.sessionize(tables.site_events(spark, folder))


def session_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One row per derived session with its span, size, products and purchases."""
    return session_ops.session_summary(sessionize(spark, folder))


def session_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Ordered view, add, purchase funnel of sessions per start day."""
    return session_ops.session_funnel(sessionize(spark, folder))


def cart_abandonment(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions with a cart add but no purchase, per start day and device."""
    return session_ops.cart_abandonment(sessionize(spark, folder))


def last_touch_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Each order credited to its buyer's latest eligible touch in the previous 24 hours."""
    return attribution_ops.last_touch(tables.site_events(spark, folder), tables.shop_orders(spark, folder))


def first_touch_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Each order credited to its buyer's earliest eligible touch in the previous 24 hours."""
    return attribution_ops.first_touch(tables.site_events(spark, folder), tables.shop_orders(spark, folder))


def last_non_direct_referrer(spark: SparkSession, folder: str) -> DataFrame:
    """Last touch counting only events from a named, non-direct referrer."""
    return attribution_ops.last_touch(tables.site_events(spark, folder), tables.shop_orders(spark, folder),
                                      eligible=attribution_ops.named_source_eligible())


def referrer_revenue_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Last-touch attributed orders and revenue per referrer and order day."""
    return attribution_ops.referrer_revenue_daily(tables.site_events(spark, folder),
                                                  tables.shop_orders(spark, folder))


def unattributed_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Orders that last-touch attribution cannot credit."""
    return attribution_ops.unattributed_orders(tables.site_events(spark, folder),
                                               tables.shop_orders(spark, folder))


def lookback_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Last-touch coverage and revenue per referrer for 1, 6, 24 and 72-hour lookbacks."""
    return attribution_ops.lookback_sweep(tables.site_events(spark, folder), tables.shop_orders(spark, folder))


def linear_touch_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Each order's value split equally over its buyer's touches in 24 hours."""
    return attribution_ops.linear_touch(tables.site_events(spark, folder), tables.shop_orders(spark, folder))


def time_decay_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Each order's value split over touches in 24 hours with a 12-hour half-life."""
    return attribution_ops.time_decay_touch(tables.site_events(spark, folder),
                                            tables.shop_orders(spark, folder))


def kpi_snapshot(spark: SparkSession, folder: str, run_ts: dt.datetime = PERIOD_END) -> DataFrame:
    """One row of run KPIs: event and order rows, revenue, average order value, conversion."""
    return metric_ops.kpi_snapshot(tables.site_events(spark, folder), tables.shop_orders(spark, folder), run_ts)


def daily_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """The KPI snapshot per UTC day."""
    return metric_ops.daily_kpis(tables.site_events(spark, folder), tables.shop_orders(spark, folder))


def events_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Clickstream rows per event type."""
    return metric_ops.events_by_type(tables.site_events(spark, folder))


def top_products_placeholder(spark: SparkSession, folder: str) -> DataFrame:
    """Best sellers as the original batch job computed them (every order on product 1)."""
    return metric_ops.top_products_placeholder(tables.shop_orders(spark, folder), tables.products(spark, folder))


def top_products_by_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Products ranked by order lines, with catalog attributes."""
    return metric_ops.top_products_by_lines(tables.order_lines(spark, folder), tables.products(spark, folder))


def daily_active_users(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct active users and buyers per UTC day."""
    return metric_ops.daily_active_users(tables.site_events(spark, folder), tables.shop_orders(spark, folder))


def hourly_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """Events, distinct users and distinct session tokens per hour, device and referrer."""
    return metric_ops.hourly_traffic(tables.site_events(spark, folder))


def top_users_by_events(spark: SparkSession, folder: str) -> DataFrame:
    """The 100 most active accounts, to spot crawlers and heavy users."""
    return metric_ops.top_users_by_events(tables.site_events(spark, folder))


def user_rfm(spark: SparkSession, folder: str, as_of: dt.datetime = PERIOD_END) -> DataFrame:
    """Recency, frequency and monetary value per buyer."""
    return metric_ops.user_rfm(tables.shop_orders(spark, folder), as_of)


def weekly_retention_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly cohort retention of clickstream users."""
    return metric_ops.weekly_retention_cohorts(tables.site_events(spark, folder))


def category_daily_units(spark: SparkSession, folder: str) -> DataFrame:
    """Units and list-price value sold per category and order day."""
    return metric_ops.category_daily_units(tables.order_lines(spark, folder), tables.shop_orders(spark, folder),
                                           tables.products(spark, folder))


def null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """NULL counts per column of the five shop tables."""
    names = ["site_events", "shop_orders", "order_lines", "products", "landing_lines"]
    return quality_ops.null_profile({name: tables.read_table(spark, folder, name) for name in names})


def vocabulary_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Values outside the documented vocabularies."""
    return quality_ops.vocabulary_violations(tables.site_events(spark, folder), tables.products(spark, folder))


def canonical_events(spark: SparkSession, folder: str) -> DataFrame:
    """The clickstream with event types and devices folded to the documented values."""
    return quality_ops.canonical_events(tables.site_events(spark, folder))


def order_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Order ids that occur with differing rows."""
    return quality_ops.order_corrections(tables.shop_orders(spark, folder))


def orphan_event_products(spark: SparkSession, folder: str) -> DataFrame:
    """Products named by events that the catalog lacks."""
    return quality_ops.orphan_event_products(tables.site_events(spark, folder), tables.products(spark, folder))


def orphan_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines whose order header never arrived."""
    return quality_ops.orphan_order_lines(tables.order_lines(spark, folder), tables.shop_orders(spark, folder))


def duplicate_catalog_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog ids listed more than once."""
    return quality_ops.duplicate_catalog_keys(tables.products(spark, folder))


def buyers_without_events(spark: SparkSession, folder: str) -> DataFrame:
    """Buyers that attribution can never credit: no clickstream rows at all."""
    return quality_ops.buyers_without_events(tables.site_events(spark, folder), tables.shop_orders(spark, folder))


def late_arrival_report(spark: SparkSession, folder: str) -> DataFrame:
    """Late-arrival counts and the largest delay per event day."""
    return quality_ops.late_arrival_report(tables.site_events(spark, folder))


def load_events_tsv(spark: SparkSession, folder: str) -> DataFrame:
    """Typed clickstream rows from the raw events.csv drops."""
    return landing.load_events_drops(tables.landing_lines(spark, folder))


def load_events_any_header(spark: SparkSession, folder: str) -> DataFrame:
    """Typed clickstream rows of an export whose files name different columns."""
    return landing.load_export(tables.read_table(spark, folder, "export_lines"), "events.csv")


def load_orders_tsv(spark: SparkSession, folder: str) -> DataFrame:
    """Typed order rows from the raw orders.csv drops."""
    return landing.load_orders_drops(tables.landing_lines(spark, folder))


def load_catalog_tsv(spark: SparkSession, folder: str) -> DataFrame:
    """Typed product rows from the raw catalog.csv drops."""
    return landing.load_catalog_drops(tables.landing_lines(spark, folder))


def landing_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Raw drop lines the loaders drop or partly null, with the first reason, written to
    their own table and read back."""
    rejected = landing.quarantine(tables.landing_lines(spark, folder))
    return sinks.read_back(spark, sinks.write_table(rejected, scratch_path(spark, "quarantine")))


def catalog_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """The product table after merging every catalog drop by product_id, latest drop winning."""
    drops = landing.load_drops(tables.landing_lines(spark, folder), "catalog.csv", with_position=True)
    table = scratch_path(spark, "product-table")
    catalog_plan.merge_drops(spark, tables.products(spark, folder), drops, table)
    return catalog_plan.current_products(spark, table)


def synth_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """The deterministic 250,000-row synthetic catalog, typed like the products table."""
    return synthetic.synth_catalog(spark, schema=tables.table_schema(spark, folder, "products"))


def synth_clickstream(spark: SparkSession, folder: str) -> DataFrame:
    """The deterministic 10,000,000-row synthetic clickstream, typed like site_events."""
    return synthetic.synth_clickstream(spark, schema=tables.table_schema(spark, folder, "site_events"))


def synth_orders(spark: SparkSession, folder: str) -> DataFrame:
    """The deterministic 2,500,000-row synthetic order table, typed like shop_orders."""
    return synthetic.synth_orders(spark, schema=tables.table_schema(spark, folder, "shop_orders"))


def synth_tsv_export(spark: SparkSession, folder: str) -> DataFrame:
    """The synthetic catalog written as tab-separated files with a header, read back by
    the catalog loader rules."""
    schema = tables.table_schema(spark, folder, "products")
    path = sinks.write_tsv(synthetic.synth_catalog(spark, schema=schema), scratch_path(spark, "synth-tsv"))
    return landing.read_tsv(spark, path, tables.PRODUCTS_SCHEMA)


def result_table_sink(spark: SparkSession, folder: str) -> DataFrame:
    """The daily funnel written twice with mode overwrite to a new target, read back."""
    target = scratch_path(spark, "funnel-sink")
    result = daily_funnel(spark, folder)
    sinks.write_table(result, target, "overwrite")
    sinks.write_table(result, target, "overwrite")
    return sinks.read_back(spark, target)


def batch_analytics_run(spark: SparkSession, folder: str, run_ts: dt.datetime = PERIOD_END,
                        prefix: str = "ecommerce") -> DataFrame:
    """The nightly batch into a fresh sink folder; one row per written table with its rows."""
    return batch_plan.run_batch(spark, tables.site_events(spark, folder), tables.shop_orders(spark, folder),
                                tables.products(spark, folder), scratch_path(spark, "batch-sink"), prefix, run_ts)


def nightly_incremental_run(spark: SparkSession, folder: str) -> DataFrame:
    """The six result tables kept current by a run for every day of arrivals; their rows and control totals after each run."""
    results = published.PublishedTables(spark, scratch_path(spark, "nightly-tables"))
    nightly.run_pending(results, tables.site_events(spark, folder), tables.shop_orders(spark, folder), tables.products(spark, folder))
    history = nightly.run_history(results)
    return history.select(F.col("run").cast("date").alias("run_date"), "table_name", "row_count", "control_total")


def kpi_history_append(spark: SparkSession, folder: str) -> DataFrame:
    """KPI snapshots of two runs (and a repeated run) appended to a new history table."""
    history = scratch_path(spark, "kpi-history")
    for day in (1, 2, 1):
        run_ts = dt.datetime(2024, 2, day, tzinfo=dt.timezone.utc)
        history_plan.append_snapshot(spark, kpi_snapshot(spark, folder, run_ts), history)
    return sinks.read_back(spark, history)


def events_partitioned_landing(spark: SparkSession, folder: str) -> DataFrame:
    """The clickstream landed as Parquet partitioned by UTC event day, read back."""
    path = history_plan.land_partitioned(tables.site_events(spark, folder), scratch_path(spark, "events-by-day"))
    return history_plan.read_partitioned(spark, path, tables.SITE_EVENTS_SCHEMA)


def dedup_events(spark: SparkSession, folder: str) -> DataFrame:
    """The clickstream without repeated deliveries, written as its own table and read back."""
    path = sinks.write_table(quality_ops.dedup_events(tables.site_events(spark, folder)),
                             scratch_path(spark, "events-dedup"))
    return sinks.read_back(spark, path, schema=tables.SITE_EVENTS_SCHEMA)


def approx_daily_active_users(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct active users per day (HyperLogLog++)."""
    return approx_ops.approx_daily_active_users(tables.site_events(spark, folder))


def approx_segment_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct session tokens per day, device and referrer (theta sketch)."""
    return approx_ops.approx_segment_sessions(tables.site_events(spark, folder))


def approx_order_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of order value."""
    return approx_ops.approx_order_value_quantiles(tables.shop_orders(spark, folder))


def approx_top_viewed_products(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 most viewed products among those that a frequent-items sketch names."""
    return approx_ops.approx_top_viewed_products(tables.site_events(spark, folder))


def co_viewed_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of products viewed in the same session, with the number of such sessions."""
    return pair_ops.co_viewed_pairs(sessionize(spark, folder))


def bought_together_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Association rules between products bought in the same order."""
    return pair_ops.bought_together_rules(tables.order_lines(spark, folder))


def product_covisit_rank(spark: SparkSession, folder: str) -> DataFrame:
    """PageRank (damping 0.85) of products in the co-view graph."""
    return graph_ops.weighted_pagerank(co_viewed_pairs(spark, folder))


def identity_components(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts stitched into identities by shared session tokens (connected components)."""
    return graph_ops.connected_components(tables.site_events(spark, folder))


def incremental_funnel_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """The daily funnel kept current batch by batch (one batch per arrival day), with a
    stop and resume midway; returns the table after the last batch."""
    events, products = tables.site_events(spark, folder), tables.products(spark, folder)
    table, log = scratch_path(spark, "funnel-table"), scratch_path(spark, "funnel-log")
    by_day = scratch_path(spark, "events-by-event-day")
    half = len(incremental.arrival_days(events)) // 2
    incremental.refresh_funnel(spark, events, products, table, log, by_day, max_batches=half)
    incremental.refresh_funnel(spark, events, products, table, log, by_day)
    return incremental.read_funnel_table(spark, table)


def incremental_sessions_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Derived sessions kept current batch by batch (one batch per arrival day), with a
    stop and resume midway; returns the table after the last batch."""
    events = tables.site_events(spark, folder)
    table, log = scratch_path(spark, "sessions-table"), scratch_path(spark, "sessions-log")
    half = len(incremental.arrival_days(events)) // 2
    incremental.refresh_sessions(spark, events, table, log, max_batches=half)
    incremental.refresh_sessions(spark, events, table, log)
    return incremental.read_sessions_table(spark, table, events.columns)


def daily_revenue_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Next week's daily orders and revenue from January 2024's daily history
    (least squares on trend and weekday)."""
    end = PERIOD_END.date()
    return model_ops.daily_revenue_forecast(tables.shop_orders(spark, folder), dt.date(2024, 1, 1), end, 7)


def user_segments_kmeans(spark: SparkSession, folder: str) -> DataFrame:
    """Buyers clustered into four segments by recency, frequency and monetary value."""
    return model_ops.buyer_segments(tables.shop_orders(spark, folder), PERIOD_END)


def purchase_propensity(spark: SparkSession, folder: str) -> DataFrame:
    """Purchase probability of every session from its pre-purchase activity, trained on
    the sessions of the first three weeks of January 2024."""
    return model_ops.purchase_propensity(sessionize(spark, folder),
                                         dt.datetime(2024, 1, 22, tzinfo=dt.timezone.utc))


def markov_channel_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Referrers credited by their removal effect in a Markov chain of user journeys."""
    return markov_ops.markov_attribution(tables.site_events(spark, folder), tables.shop_orders(spark, folder))


def total_events(spark: SparkSession, folder: str) -> DataFrame:
    """Clickstream row count, as a one-row table."""
    return metric_ops.total_events(tables.site_events(spark, folder))


def total_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Order row count, as a one-row table."""
    return metric_ops.total_orders(tables.shop_orders(spark, folder))


def total_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Sum of order amounts, as a one-row table."""
    return metric_ops.total_revenue(tables.shop_orders(spark, folder))


def average_order_value(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue over order rows, as a one-row table."""
    return metric_ops.average_order_value(tables.shop_orders(spark, folder))


def conversion_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Order rows per clickstream row, as a one-row table."""
    return metric_ops.conversion_rate(tables.site_events(spark, folder), tables.shop_orders(spark, folder))


def product_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Ten products per user from an implicit-feedback factor model over views, cart adds
    and purchases, scored among the products co-viewed with what the user touched."""
    events = tables.site_events(spark, folder)
    return model_ops.recommend_products(events, tables.order_lines(spark, folder), tables.shop_orders(spark, folder),
                                        pair_ops.co_viewed_pairs(session_ops.sessionize(events)))


def attribution_model_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """What five attribution models credit to each referrer, to see how far they differ."""
    return attribution_ops.compare_models(tables.site_events(spark, folder), tables.shop_orders(spark, folder))


def session_event_flow(spark: SparkSession, folder: str) -> DataFrame:
    """Which event type follows which within a session, and where sessions end."""
    return journey_ops.event_flow(session_ops.sessionize(quality_ops.dedup_events(tables.site_events(spark, folder))))


def purchase_tracking_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Buyers and revenue per day that the clickstream's purchases miss."""
    return journey_ops.purchase_tracking_gaps(tables.site_events(spark, folder), tables.shop_orders(spark, folder))


def customer_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """One profile per account, written as its own table and read back."""
    profiles = journey_ops.customer_profiles(sessionize(spark, folder), tables.shop_orders(spark, folder),
                                             tables.order_lines(spark, folder), tables.products(spark, folder))
    return sinks.read_back(spark, sinks.write_table(profiles, scratch_path(spark, "customer-profiles")))


def export_schema_report(spark: SparkSession, folder: str) -> DataFrame:
    """The columns that an export's raw files bring, and the types that their values fit."""
    return exports.schema_report(tables.read_table(spark, folder, "export_lines"))
