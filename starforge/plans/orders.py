"""Sales orders: expand each order to the days it is open, and daily open totals.

``expand_orders`` writes one row per order and day (the order date through
the due date).  ``open_orders_per_day`` answers the daily question without
materialising that expansion: each order adds +1 and its total on its
first day and -1 and minus its total the day after its last day; a running
sum over the (bounded) calendar of change days gives every day's open
count and amount.  The per-order events pre-aggregate by day before the
shuffle, so the work grows with the number of orders, not order-days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starforge.operators.reshape import expand_date_range
from starforge.session import read_table, run_dir

HEADER_COLUMNS = [
    "sales_order_number", "order_date", "due_date", "customer_id", "freight", "tax_amt", "total_due",
]


def build_order_day_expansion(headers: DataFrame) -> DataFrame:
    """One row per header row and day from its order date through its due date."""
    out = expand_date_range(headers.select(*HEADER_COLUMNS), "order_date", "due_date")
    return out.select(*HEADER_COLUMNS, F.col("seq").cast("int"), F.col("day").cast("timestamp_ntz"))


def write_order_day_expansion(headers: DataFrame, path: str) -> DataFrame:
    """Write the expansion as a Parquet table at ``path`` (replacing it) and return it."""
    build_order_day_expansion(headers).write.mode("overwrite").parquet(path)
    return headers.sparkSession.read.parquet(path)


def order_events(headers: DataFrame) -> DataFrame:
    """What each distinct order adds on its first day and takes away after its last: ``(customer_id, day, n, amt)``."""
    orders = headers.select(*HEADER_COLUMNS).distinct()
    start = F.to_date("order_date")
    span = F.greatest(F.coalesce(F.datediff(F.to_date("due_date"), start), F.lit(0)), F.lit(0))
    amount = F.coalesce(F.col("total_due"), F.lit(0).cast("decimal(19,4)"))
    return orders.select("customer_id", F.inline(F.array(
        F.struct(start.alias("day"), F.lit(1).alias("n"), amount.alias("amt")),
        F.struct(F.date_add(start, span + 1).alias("day"), F.lit(-1).alias("n"), (-amount).alias("amt")),
    )))


def build_customer_credit_peak(headers: DataFrame) -> DataFrame:
    """The most each customer owed at once on open orders, the first day of it and the orders open then.

    What is owed changes only on days when an order opens or has closed; a customer has at most as many
    of those as the calendar has days, however many orders there are.
    """
    days = order_events(headers).groupBy("customer_id", "day").agg(F.sum("n").alias("n"), F.sum("amt").cast("decimal(38,4)").alias("amt"))
    so_far = Window.partitionBy("customer_id").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    owed = days.select(
        "customer_id", "day", F.sum("n").over(so_far).alias("open"), F.sum("amt").over(so_far).cast("decimal(38,4)").alias("due")
    ).filter("open > 0")
    peak = F.max_by(F.struct("due", "day", "open"), F.struct(F.col("due"), -F.unix_date("day"))).alias("peak")
    return owed.groupBy("customer_id").agg(peak).select(
        "customer_id", F.col("peak.due").alias("peak_due"), F.col("peak.day").alias("peak_day"), F.col("peak.open").alias("open_orders")
    )


def build_open_orders_per_day(headers: DataFrame) -> DataFrame:
    """Distinct open orders and their summed total due on each day with any open order."""
    events = order_events(headers)
    deltas = events.groupBy("day").agg(
        F.sum("n").alias("dn"), F.sum("amt").cast("decimal(38,4)").alias("damt")
    )
    bounds = deltas.agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    days = bounds.select(F.explode(F.sequence("lo", "hi")).alias("day"))
    # One row per calendar day between the first and last change: a bounded
    # table, so a single ordered window over it is cheap.
    w = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = days.join(deltas, "day", "left").select(
        "day",
        F.sum(F.coalesce("dn", F.lit(0))).over(w).alias("open_orders"),
        F.sum(F.coalesce("damt", F.lit(0).cast("decimal(38,4)"))).over(w).alias("total_due"),
    )
    return running.filter(F.col("open_orders") > 0).select(
        "day", F.col("open_orders").cast("long"), F.col("total_due").cast("decimal(38,4)")
    )


def order_day_expansion(spark: SparkSession, root: str) -> DataFrame:
    """Expand the headers under ``root`` and write the result to a fresh shared folder."""
    headers = read_table(spark, root, "order_headers")
    return write_order_day_expansion(headers, run_dir(spark, "order_day_expansion"))


def open_orders_per_day(spark: SparkSession, root: str) -> DataFrame:
    return build_open_orders_per_day(read_table(spark, root, "order_headers"))


def customer_credit_peak(spark: SparkSession, root: str) -> DataFrame:
    return build_customer_credit_peak(read_table(spark, root, "order_headers"))


# ----------------------------------------------- reference SQL (DuckDB dialect)

ORDER_DAY_EXPANSION_SQL = """
SELECT sales_order_number, order_date, due_date, customer_id, freight, tax_amt, total_due,
       s.seq::INT AS seq, order_date + to_days(s.seq::INT) AS day
FROM order_headers,
LATERAL (SELECT unnest(range(0, greatest(coalesce(
    date_diff('day', order_date::DATE, due_date::DATE), 0), 0) + 1)) AS seq) AS s
"""

OPEN_ORDERS_PER_DAY_SQL = """
WITH o AS (SELECT DISTINCT * FROM order_headers),
d AS (
    SELECT sales_order_number, total_due,
           unnest(range(0, greatest(coalesce(
               date_diff('day', order_date::DATE, due_date::DATE), 0), 0) + 1)) AS seq,
           order_date::DATE AS start
    FROM o
)
SELECT start + seq::INT AS day, count(DISTINCT sales_order_number) AS open_orders,
       coalesce(sum(total_due), 0)::DECIMAL(38,4) AS total_due
FROM d GROUP BY 1
"""

CUSTOMER_CREDIT_PEAK_SQL = """
WITH d AS (
    SELECT customer_id, total_due, order_date::DATE + unnest(range(0, greatest(coalesce(
               date_diff('day', order_date::DATE, due_date::DATE), 0), 0) + 1))::INT AS day
    FROM (SELECT DISTINCT * FROM order_headers)
), s AS (
    SELECT customer_id, day, coalesce(sum(total_due), 0)::DECIMAL(38,4) AS due, count(*) AS n FROM d GROUP BY 1, 2
)
SELECT customer_id, due AS peak_due, day AS peak_day, n AS open_orders
FROM s QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY due DESC, day) = 1
"""
