"""What users do over time: steps within sessions, profiles of accounts, and purchases
that the clickstream misses."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickscope.functions import safe_ratio, utc_date
from clickscope.functions.timeexpr import MICROS_PER_HOUR, floor_div
from clickscope.operators.quality import DEDUP_EVENTS_SQL
from clickscope.operators.sessions import SESSIONIZE_SQL


def event_flow(sessions: DataFrame, user_col: str = "user_id", id_col: str = "derived_session_id",
               bucket_micros: int = MICROS_PER_HOUR // 6) -> DataFrame:
    """How often each event type leads to each other one within a session, or to its end.

    A session's events are ordered by time, then event type, NULL first. A crawler's
    session may last for weeks, so steps are taken within time buckets of a session,
    and its buckets are then linked by their first and last events.
    """
    session = [user_col, id_col]
    # Events that tie on time and type lead to one another; they need no order.
    rows = (sessions.groupBy(*session, "timestamp", "event_type").agg(F.count(F.lit(1)).alias("_n"))
            .withColumn("_bucket", floor_div(F.unix_micros("timestamp"), bucket_micros)))
    following = F.lead(F.struct("event_type")).over(
        Window.partitionBy(*session, "_bucket").orderBy("timestamp", "event_type"))

    def step(next_type, steps):
        return F.struct(next_type.alias("next_event_type"), steps.cast("long").alias("steps"))

    inside = (rows.withColumn("_next", following)
              .select("event_type", F.explode(F.array(
                  step(F.col("event_type"), F.col("_n") - 1),
                  step(F.col("_next.event_type"), F.col("_next").isNotNull().cast("long")))).alias("_s"))
              .where("_s.steps > 0")
              .select("event_type", "_s.next_event_type", F.lit(False).alias("is_exit"), "_s.steps"))

    place = F.struct("timestamp", "event_type")
    ends = rows.groupBy(*session, "_bucket").agg(F.min(place).alias("_first"), F.max(place).alias("_last"))
    next_first = F.lead("_first").over(Window.partitionBy(*session).orderBy("_bucket"))
    between = ends.withColumn("_next", next_first).select(
        F.col("_last.event_type").alias("event_type"), F.col("_next.event_type").alias("next_event_type"),
        F.col("_next").isNull().alias("is_exit"), F.lit(1).cast("long").alias("steps"))

    total = inside.union(between).groupBy("event_type", "next_event_type", "is_exit").agg(F.sum("steps").alias("steps"))
    return total.withColumn("share", F.col("steps") / F.sum("steps").over(Window.partitionBy("event_type")))


def purchase_tracking_gaps(events: DataFrame, orders: DataFrame) -> DataFrame:
    """Per UTC day: buyers with orders, with tracked purchases and with both, and the
    revenue of buyers whose purchases were not tracked. Repeated rows change nothing."""
    ordered = orders.select("order_id", "user_id", "timestamp", "total_amount").distinct().select(
        "user_id", utc_date("timestamp").alias("day"), F.lit(1).alias("_ordered"), F.lit(0).alias("_tracked"), "total_amount")
    tracked = events.where(F.col("event_type") == "purchase").select(
        "user_id", utc_date("timestamp").alias("day"), F.lit(0), F.lit(1), F.lit(None).cast("double"))
    buyers = (ordered.union(tracked).where(F.col("user_id").isNotNull() & F.col("day").isNotNull())
              .groupBy("day", "user_id")
              .agg(F.max("_ordered").alias("_o"), F.max("_tracked").alias("_t"), F.sum("total_amount").alias("_amount")))
    days = buyers.groupBy("day").agg(
        F.sum("_o").alias("order_buyers"), F.sum("_t").alias("tracked_buyers"),
        F.sum(F.col("_o") * F.col("_t")).alias("matched_buyers"),
        F.sum(F.when(F.col("_t") == 0, F.col("_amount"))).alias("missed_revenue"))
    return days.withColumn("tracked_share", safe_ratio(F.col("matched_buyers"), F.col("order_buyers")))


def customer_profiles(sessions: DataFrame, orders: DataFrame, order_lines: DataFrame, products: DataFrame) -> DataFrame:
    """One row per account with its activity, first traffic source, spending and favourite category.

    ``sessions`` are the clickstream rows with ``derived_session_id``. Repeated order
    rows and order lines count once. The favourite category has the most units;
    ties go to the smallest name.
    """
    source = F.when(F.col("timestamp").isNotNull() & F.col("referrer").isNotNull(), F.struct("timestamp", "referrer"))
    activity = (sessions.where(F.col("user_id").isNotNull())
                .groupBy("user_id", "derived_session_id")
                .agg(F.count(F.lit(1)).alias("_n"), F.min("timestamp").alias("_a"), F.max("timestamp").alias("_b"),
                     F.min(source).alias("_source"))
                .groupBy("user_id")
                .agg(F.sum("_n").alias("events"), F.count(F.lit(1)).alias("sessions"), F.min("_a").alias("first_seen"),
                     F.max("_b").alias("last_seen"), F.min("_source")["referrer"].alias("first_referrer")))
    bought = orders.where(F.col("user_id").isNotNull()).select("order_id", "user_id", "timestamp", "total_amount").distinct()
    per_order = bought.groupBy("user_id", "order_id").agg(F.sum("total_amount").alias("_amount"))
    spending = per_order.groupBy("user_id").agg(F.count("order_id").alias("orders"), F.sum("_amount").alias("revenue"))
    categories = products.where(F.col("category").isNotNull()).select("product_id", "category")
    units = (order_lines.distinct().join(categories, "product_id")
             .groupBy("order_id", "category").agg(F.sum("quantity").alias("_units")))
    favourite = (per_order.select("user_id", "order_id").join(units, "order_id")
                 .groupBy("user_id", "category").agg(F.sum("_units").alias("_units"))
                 .groupBy("user_id")
                 .agg(F.min(F.struct(F.col("_units").isNull(), -F.col("_units"), F.col("category").alias("name")))["name"]
                      .alias("top_category")))
    return (activity.join(spending, "user_id", "full").join(favourite, "user_id", "left")
            .select("user_id", *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("events", "sessions")),
                    "first_seen", "last_seen", "first_referrer",
                    F.coalesce("orders", F.lit(0)).cast("long").alias("orders"), "revenue", "top_category"))


# Reference SQL (DuckDB): steps between event types within sessions.
SESSION_EVENT_FLOW_SQL = f"""
WITH s AS ({SESSIONIZE_SQL.replace("FROM site_events", f"FROM ({DEDUP_EVENTS_SQL})")}),
n AS (SELECT event_type, lead(event_type) OVER w AS next_event_type,
             row_number() OVER w = count(*) OVER (PARTITION BY user_id, derived_session_id) AS is_exit
      FROM s WINDOW w AS (PARTITION BY user_id, derived_session_id
                          ORDER BY "timestamp" ASC NULLS FIRST, event_type ASC NULLS FIRST)),
g AS (SELECT event_type, next_event_type, is_exit, CAST(count(*) AS BIGINT) AS steps FROM n GROUP BY ALL)
SELECT *, steps / sum(steps) OVER (PARTITION BY event_type) AS share FROM g
"""

# Reference SQL (DuckDB): buyers and revenue that tracked purchases miss, per day.
PURCHASE_TRACKING_GAPS_SQL = """
WITH o AS (SELECT DISTINCT *, CAST(timezone('UTC', "timestamp") AS DATE) AS day FROM shop_orders
           WHERE user_id IS NOT NULL AND "timestamp" IS NOT NULL),
t AS (SELECT DISTINCT user_id, CAST(timezone('UTC', "timestamp") AS DATE) AS day FROM site_events
      WHERE event_type = 'purchase' AND user_id IS NOT NULL AND "timestamp" IS NOT NULL),
b AS (SELECT day, user_id, sum(total_amount) AS amount FROM o GROUP BY ALL)
SELECT coalesce(b.day, t.day) AS day, count(b.user_id) AS order_buyers, count(t.user_id) AS tracked_buyers,
       count(*) FILTER (WHERE b.user_id IS NOT NULL AND t.user_id IS NOT NULL) AS matched_buyers,
       sum(amount) FILTER (WHERE t.user_id IS NULL) AS missed_revenue,
       count(*) FILTER (WHERE b.user_id IS NOT NULL AND t.user_id IS NOT NULL) / nullif(count(b.user_id), 0) AS tracked_share
FROM b FULL JOIN t ON b.day = t.day AND b.user_id = t.user_id GROUP BY 1
"""

# Reference SQL (DuckDB): one profile per account.
CUSTOMER_PROFILES_SQL = f"""
WITH e AS (
  SELECT user_id, count(*) AS events, count(DISTINCT derived_session_id) AS sessions, min("timestamp") AS first_seen,
         max("timestamp") AS last_seen,
         (min({{'t': "timestamp", 'r': referrer}}) FILTER (WHERE "timestamp" IS NOT NULL AND referrer IS NOT NULL)).r AS first_referrer
  FROM ({SESSIONIZE_SQL}) WHERE user_id IS NOT NULL GROUP BY user_id),
d AS (SELECT DISTINCT * FROM shop_orders WHERE user_id IS NOT NULL),
o AS (SELECT user_id, count(DISTINCT order_id) AS orders, sum(total_amount) AS revenue FROM d GROUP BY user_id),
c AS (
  SELECT user_id, category, sum(quantity) AS units
  FROM (SELECT DISTINCT user_id, order_id FROM d) JOIN (SELECT DISTINCT * FROM order_lines) USING (order_id)
       JOIN products USING (product_id)
  WHERE category IS NOT NULL GROUP BY ALL),
f AS (SELECT * FROM c QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY units DESC NULLS LAST, category) = 1)
SELECT user_id, coalesce(events, 0) AS events, coalesce(sessions, 0) AS sessions, first_seen, last_seen, first_referrer,
       coalesce(orders, 0) AS orders, revenue, category AS top_category
FROM e FULL JOIN o USING (user_id) LEFT JOIN f USING (user_id)
"""
