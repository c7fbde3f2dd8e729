"""Account-history operators: deduplicate dated snapshots and summarise them by month.

account_history is the largest table and is skewed (one account may hold a
large share of all rows, many per day).  Every operator here reduces with a
partial aggregate first (``max`` of a struct picks the winning row per key
on the map side), so a hot account costs one row per partition before the
shuffle; windows only ever run over the reduced, per-customer-month rows.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnscope.operators.quantiles import approx_quantiles
from churnscope.schema import AT_RISK, FRUSTRATED, HEALTHY, HISTORY_COLUMNS

DEFAULT_AS_OF = date(2026, 7, 1)


def _score() -> F.Column:
    s = F.col("frustration_score")
    return F.when(~F.isnan(s), s)


def month_of(c: str = "analysis_date") -> F.Column:
    return F.trunc(F.col(c), "month")


def history_latest_snapshot(history: DataFrame) -> DataFrame:
    """One row per (customer_id, analysis_date): the latest arrival wins.

    Ties on recorded_at go to the larger score (NULL/NaN lowest), then the
    larger status text, then the larger segment text (NULL lowest).  NaN
    scores come out as NULL.
    """
    best = F.max(F.struct(F.col("recorded_at"), _score().alias("frustration_score"),
                          F.col("customer_status"), F.col("segment"))).alias("_w")
    g = history.groupBy("customer_id", "analysis_date").agg(best)
    return g.select("customer_id", "analysis_date", "_w.segment", "_w.frustration_score",
                    "_w.customer_status", "_w.recorded_at").select(*HISTORY_COLUMNS)


def monthly_trend(history: DataFrame, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Monthly mean frustration and at-risk rows per segment over the last twelve months.

    Every stored row counts (repeats and corrections included); the lag runs
    over the aggregated months of each segment, so its window holds at most
    one row per month.
    """
    since = F.add_months(F.lit(as_of), -12)
    g = (history.where(F.col("analysis_date") >= since)
                .groupBy(month_of().alias("month"), F.col("segment"))
                .agg(F.avg(_score()).alias("avg_frustration"),
                     F.count_if(F.col("customer_status") == AT_RISK).alias("at_risk_count"),
                     F.count(F.lit(1)).alias("total_customers")))
    return finish_monthly_trend(g)


def finish_monthly_trend(g: DataFrame) -> DataFrame:
    """Add the previous month's average per segment and order the trend table."""
    w = Window.partitionBy("segment").orderBy("month")
    return (g.withColumn("prev_month_frustration", F.lag("avg_frustration").over(w))
             .select("month", "segment", "avg_frustration", "at_risk_count", "total_customers",
                     "prev_month_frustration")
             .orderBy(F.col("month").desc(), F.col("segment").asc_nulls_last()))


def monthly_status_mix(latest: DataFrame) -> DataFrame:
    """Rows and distinct customers per (month, segment, status) over the whole history."""
    return (latest.groupBy(month_of().alias("month"), "segment", "customer_status")
                  .agg(F.count(F.lit(1)).alias("row_count"),
                       F.count_distinct("customer_id").alias("customers")))


def status_transitions(latest: DataFrame) -> DataFrame:
    """Customers moving from one recorded month's status to their next recorded month's."""
    monthly = (latest.groupBy("customer_id", month_of().alias("month"))
                     .agg(F.max(F.struct("analysis_date", "customer_status")).alias("_last"))
                     .select("customer_id", "month", F.col("_last.customer_status").alias("to_status")))
    w = Window.partitionBy("customer_id").orderBy("month")
    moved = (monthly.withColumn("from_status", F.lag("to_status").over(w))
                    .withColumn("_prev_month", F.lag("month").over(w))
                    .where(F.col("_prev_month").isNotNull()))
    return (moved.groupBy("month", "from_status", "to_status")
                 .agg(F.count(F.lit(1)).alias("customers")))


def customer_score_change(latest: DataFrame) -> DataFrame:
    """First and latest recorded score per customer and the change between them."""
    s = _score()
    scored = latest.where(s.isNotNull())
    g = scored.groupBy("customer_id").agg(
        F.min(F.struct("analysis_date", "frustration_score")).alias("_first"),
        F.max(F.struct("analysis_date", "frustration_score")).alias("_last"),
        F.count(F.lit(1)).alias("snapshots"))
    return g.select(
        "customer_id",
        F.col("_first.analysis_date").alias("first_date"),
        F.col("_first.frustration_score").alias("first_score"),
        F.col("_last.analysis_date").alias("last_date"),
        F.col("_last.frustration_score").alias("last_score"),
        (F.col("_last.frustration_score") - F.col("_first.frustration_score")).alias("change"),
        "snapshots")


def monthly_kpis(latest: DataFrame) -> DataFrame:
    """Customers, snapshots, mean score and status counts per month."""
    st = F.col("customer_status")
    known = st.isin(AT_RISK, FRUSTRATED, HEALTHY)
    return (latest.groupBy(month_of().alias("month"))
                  .agg(F.count_distinct("customer_id").alias("customers"),
                       F.count(F.lit(1)).alias("snapshots"),
                       F.avg(_score()).alias("avg_frustration"),
                       F.count_if(st == AT_RISK).alias("at_risk"),
                       F.count_if(st == FRUSTRATED).alias("frustrated"),
                       F.count_if(st == HEALTHY).alias("healthy"),
                       F.count_if(st.isNull() | ~known).alias("unknown_status"))
                  .orderBy("month"))


def segment_mismatch(base: DataFrame, latest: DataFrame) -> DataFrame:
    """Customers whose latest history segment differs from their snapshot segment.

    Compared after trimming spaces and ignoring case; NULL differs from any
    text but not from NULL.
    """
    last = (latest.groupBy("customer_id")
                  .agg(F.max(F.struct("analysis_date", "segment")).alias("_l"))
                  .select("customer_id", F.col("_l.segment").alias("history_segment"),
                          F.col("_l.analysis_date").alias("history_date")))
    snap = base.select("customer_id", F.col("segment").alias("snapshot_segment"))
    j = snap.join(last, "customer_id", "inner")

    def norm(c):
        return F.lower(F.trim(F.col(c)))

    differs = ~norm("snapshot_segment").eqNullSafe(norm("history_segment"))
    return j.where(differs).select("customer_id", "snapshot_segment", "history_segment", "history_date")


DECILES = [round(0.1 * i, 1) for i in range(1, 10)]


def approx_score_quantiles(history: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate deciles of recorded score per segment (rank error n/accuracy)."""
    q = approx_quantiles(history, "frustration_score", DECILES, ["segment"], accuracy)
    arr = F.array(*[F.struct(F.lit(p).alias("quantile"), F.col(f"q{i}").alias("score"))
                    for i, p in enumerate(DECILES)])
    return (q.select("segment", F.col("n").alias("row_count"), F.explode(arr).alias("d"))
             .select("segment", "d.quantile", "d.score", "row_count"))


def approx_history_customers(history: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Approximate distinct customers per month (HyperLogLog++) with exact row counts."""
    return (history.groupBy(month_of().alias("month"))
                   .agg(F.approx_count_distinct("customer_id", rsd).alias("approx_customers"),
                        F.count(F.lit(1)).alias("rows"))
                   .orderBy("month"))


# Reference SQL (DuckDB dialect).  ``LATEST_SQL`` is a common table
# expression over the ``account_history`` view; the others read ``latest``.
LATEST_SQL = """
latest AS (
    SELECT customer_id, analysis_date, segment, frustration_score, customer_status, recorded_at
    FROM (SELECT customer_id, analysis_date, segment,
                 CASE WHEN isnan(frustration_score) THEN NULL ELSE frustration_score END AS frustration_score,
                 customer_status, recorded_at,
                 row_number() OVER (PARTITION BY customer_id, analysis_date
                                    ORDER BY recorded_at DESC,
                                             CASE WHEN isnan(frustration_score) THEN NULL
                                                  ELSE frustration_score END DESC NULLS LAST,
                                             customer_status DESC NULLS LAST, segment DESC NULLS LAST) AS rn
          FROM account_history)
    WHERE rn = 1)"""

HISTORY_LATEST_SNAPSHOT_SQL = "SELECT * FROM latest"

MONTHLY_TREND_SQL = """
WITH g AS (
    SELECT CAST(date_trunc('month', analysis_date) AS DATE) AS month, segment,
           avg(CASE WHEN isnan(frustration_score) THEN NULL ELSE frustration_score END) AS avg_frustration,
           count_if(customer_status = 'At Risk')::BIGINT AS at_risk_count,
           count(*)::BIGINT AS total_customers
    FROM account_history WHERE analysis_date >= DATE '2026-07-01' - INTERVAL 12 MONTH
    GROUP BY ALL)
SELECT month, segment, avg_frustration, at_risk_count, total_customers,
       lag(avg_frustration) OVER (PARTITION BY segment ORDER BY month) AS prev_month_frustration
FROM g ORDER BY month DESC, segment"""

MONTHLY_STATUS_MIX_SQL = """
SELECT CAST(date_trunc('month', analysis_date) AS DATE) AS month, segment, customer_status,
       count(*)::BIGINT AS row_count, count(DISTINCT customer_id)::BIGINT AS customers
FROM latest GROUP BY ALL"""

STATUS_TRANSITIONS_SQL = """
WITH m AS (
    SELECT customer_id, month, customer_status AS to_status
    FROM (SELECT customer_id, CAST(date_trunc('month', analysis_date) AS DATE) AS month, customer_status,
                 row_number() OVER (PARTITION BY customer_id, date_trunc('month', analysis_date)
                                    ORDER BY analysis_date DESC) AS rn
          FROM latest)
    WHERE rn = 1),
p AS (SELECT month, to_status,
             lag(to_status) OVER (PARTITION BY customer_id ORDER BY month) AS from_status,
             lag(month) OVER (PARTITION BY customer_id ORDER BY month) AS prev_month FROM m)
SELECT month, from_status, to_status, count(*)::BIGINT AS customers
FROM p WHERE prev_month IS NOT NULL GROUP BY ALL"""

CUSTOMER_SCORE_CHANGE_SQL = """
SELECT customer_id, min(analysis_date) AS first_date, arg_min(frustration_score, analysis_date) AS first_score,
       max(analysis_date) AS last_date, arg_max(frustration_score, analysis_date) AS last_score,
       arg_max(frustration_score, analysis_date) - arg_min(frustration_score, analysis_date) AS change,
       count(*)::BIGINT AS snapshots
FROM latest WHERE frustration_score IS NOT NULL GROUP BY customer_id"""

MONTHLY_KPIS_SQL = """
SELECT CAST(date_trunc('month', analysis_date) AS DATE) AS month,
       count(DISTINCT customer_id)::BIGINT AS customers, count(*)::BIGINT AS snapshots,
       avg(frustration_score) AS avg_frustration,
       count_if(customer_status = 'At Risk')::BIGINT AS at_risk,
       count_if(customer_status = 'Frustrated')::BIGINT AS frustrated,
       count_if(customer_status = 'Healthy')::BIGINT AS healthy,
       count_if(customer_status IS NULL OR customer_status NOT IN ('At Risk', 'Frustrated', 'Healthy'))::BIGINT
           AS unknown_status
FROM latest GROUP BY ALL ORDER BY month"""

SEGMENT_MISMATCH_SQL = """
WITH l AS (SELECT customer_id, segment AS history_segment, analysis_date AS history_date
           FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY analysis_date DESC) AS rn
                 FROM latest)
           WHERE rn = 1)
SELECT b.customer_id, b.segment AS snapshot_segment, l.history_segment, l.history_date
FROM base_accounts b JOIN l USING (customer_id)
WHERE lower(trim(b.segment)) IS DISTINCT FROM lower(trim(l.history_segment))"""
