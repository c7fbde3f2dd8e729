"""Customer-health summaries over the processed table.

Every summary is one grouped aggregate (partial aggregation on the map side,
then a small final merge), so the work is one scan of the processed table
whatever its size; grouping keys are low-cardinality categories.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnscope.functions import rules
from churnscope.functions.numeric import (round_half_even, round_half_even_sql, round_half_up,
                                          round_half_up_sql)
from churnscope.functions.stats import student_t_quantile
from churnscope.operators.joins import bounded_broadcast
from churnscope.operators.quantiles import approx_quantiles, exact_quantiles
from churnscope.schema import AT_RISK, FRUSTRATED, HEALTHY, TENURE_BANDS

def _at_risk():
    return F.col("customer_status") == AT_RISK


def kpis(processed: DataFrame) -> DataFrame:
    """The fifteen headline KPIs in one aggregate."""
    agg = processed.agg(
        F.count(F.lit(1)).alias("total_customers"),
        F.avg("frustration_score").alias("avg_frustration_score"),
        F.count_if(_at_risk()).alias("customers_at_risk"),
        F.count_if(F.col("customer_status") == FRUSTRATED).alias("frustrated_customers"),
        F.count_if(F.col("customer_status") == HEALTHY).alias("healthy_customers"),
        F.avg("mrr").alias("avg_mrr"),
        F.sum("mrr").alias("total_mrr"),
        F.sum(F.when(_at_risk(), F.col("mrr"))).alias("at_risk_mrr"),
        F.avg("tenure_months").alias("avg_tenure"),
        F.avg("support_tickets_3m").alias("avg_support_tickets"),
        F.avg("avg_resolution_time_hours").alias("avg_resolution_time"))
    total = F.col("total_customers").cast("double")

    def pct(c):
        return F.try_divide(F.col(c).cast("double"), total) * 100.0

    return agg.select(
        "total_customers", "avg_frustration_score", "customers_at_risk",
        "frustrated_customers", "healthy_customers", "avg_mrr",
        F.coalesce("total_mrr", F.lit(0.0)).alias("total_mrr"),
        F.coalesce("at_risk_mrr", F.lit(0.0)).alias("at_risk_mrr"),
        "avg_tenure", "avg_support_tickets", "avg_resolution_time",
        pct("customers_at_risk").alias("at_risk_percentage"),
        pct("frustrated_customers").alias("frustrated_percentage"),
        pct("healthy_customers").alias("healthy_percentage"),
        (F.try_divide(F.coalesce("at_risk_mrr", F.lit(0.0)), F.coalesce("total_mrr", F.lit(0.0)))
         * 100.0).alias("at_risk_mrr_percentage"))


def segment_analysis(processed: DataFrame) -> DataFrame:
    """Per-segment frustration, revenue, tenure and at-risk share, rounded for the saved table."""
    g = (processed.where(F.col("segment").isNotNull()).groupBy("segment").agg(
        F.avg("frustration_score").alias("avg_frustration"),
        F.stddev_samp("frustration_score").alias("frustration_std"),
        F.count("frustration_score").alias("customer_count"),
        F.count_if(_at_risk()).alias("at_risk_count"),
        F.avg("mrr").alias("avg_mrr"),
        F.sum("mrr").alias("total_mrr"),
        F.avg("tenure_months").alias("avg_tenure"),
        F.avg("support_tickets_3m").alias("avg_tickets")))
    r2 = {c: round_half_even(F.col(c), 2) for c in
          ["avg_frustration", "frustration_std", "avg_mrr", "total_mrr", "avg_tenure", "avg_tickets"]}
    pct = F.try_divide(F.col("at_risk_count").cast("double"), F.col("customer_count").cast("double")) * 100.0
    return g.select(
        "segment", r2["avg_frustration"].alias("avg_frustration"),
        r2["frustration_std"].alias("frustration_std"), "customer_count", "at_risk_count",
        r2["avg_mrr"].alias("avg_mrr"), r2["total_mrr"].alias("total_mrr"),
        r2["avg_tenure"].alias("avg_tenure"), r2["avg_tickets"].alias("avg_tickets"),
        round_half_even(pct, 1).alias("at_risk_percentage"))


def segment_churn(processed: DataFrame) -> DataFrame:
    """Segments ranked by At Risk share, with revenue at risk."""
    g = processed.groupBy("segment").agg(
        F.count(F.lit(1)).alias("total_customers"),
        F.count_if(_at_risk()).alias("at_risk_customers"),
        F.avg("frustration_score").alias("avg_frustration_score"),
        F.avg("mrr").alias("avg_mrr"),
        F.coalesce(F.sum(F.when(_at_risk(), F.col("mrr"))), F.lit(0.0)).alias("at_risk_mrr"))
    pct = round_half_up(F.col("at_risk_customers").cast("double") * 100.0
                        / F.col("total_customers").cast("double"), 2)
    return (g.select("segment", "total_customers", "at_risk_customers",
                     pct.alias("at_risk_percentage"), "avg_frustration_score", "avg_mrr", "at_risk_mrr")
             .orderBy(F.col("at_risk_percentage").desc_nulls_last(), F.col("segment").asc_nulls_last()))


def support_by_segment(processed: DataFrame) -> DataFrame:
    """Support load per segment and how frustration differs with ticket volume."""
    t = F.col("support_tickets_3m")
    return (processed.groupBy("segment").agg(
                F.avg(t).alias("avg_tickets_per_customer"),
                F.avg("avg_resolution_time_hours").alias("avg_resolution_time"),
                F.avg(F.when(t > 3, F.col("frustration_score"))).alias("high_volume_frustration"),
                F.avg(F.when(t <= 1, F.col("frustration_score"))).alias("low_volume_frustration"),
                F.count_if((t > 3) & _at_risk()).alias("high_volume_at_risk"))
            .orderBy(F.col("avg_tickets_per_customer").desc_nulls_last(),
                     F.col("segment").asc_nulls_last()))


def status_crosstab(processed: DataFrame) -> DataFrame:
    """Segment x status counts (0 in empty cells) via conditional counts, no pivot job."""
    s = F.col("customer_status")
    return (processed.where(F.col("segment").isNotNull()).groupBy("segment").agg(
        F.count_if(s == HEALTHY).alias("healthy"),
        F.count_if(s == FRUSTRATED).alias("frustrated"),
        F.count_if(s == AT_RISK).alias("at_risk")))


def status_crosstab_pct(processed: DataFrame) -> DataFrame:
    """Share of each status within each segment, in percent of the segment's rows."""
    s = F.col("customer_status")
    g = processed.where(F.col("segment").isNotNull()).groupBy("segment").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(s == HEALTHY).alias("healthy"),
        F.count_if(s == FRUSTRATED).alias("frustrated"),
        F.count_if(s == AT_RISK).alias("at_risk"))
    n = F.col("_n").cast("double")
    return g.select("segment", *[(F.col(c).cast("double") / n * 100.0).alias(c)
                                 for c in ["healthy", "frustrated", "at_risk"]])


def _bands(spark: SparkSession) -> DataFrame:
    """The five tenure bands with their sort order (a fixed five-row table)."""
    return spark.createDataFrame([(label, i) for i, (label, _) in enumerate(TENURE_BANDS, 1)],
                                 "tenure_bucket string, bucket_order int")


def tenure_analysis(processed: DataFrame) -> DataFrame:
    """Frustration, size and at-risk share per tenure band; always five rows."""
    g = (processed.withColumn("tenure_bucket", rules.tenure_bucket())
                  .where(F.col("tenure_bucket").isNotNull())
                  .groupBy("tenure_bucket").agg(
                      F.avg("frustration_score").alias("avg_frustration"),
                      F.count(F.lit(1)).alias("customer_count"),
                      F.count_if(_at_risk()).alias("_at_risk")))
    out = F.broadcast(_bands(processed.sparkSession)).join(g, "tenure_bucket", "left")
    return (out.select(
        "tenure_bucket", "bucket_order", "avg_frustration",
        F.coalesce("customer_count", F.lit(0)).cast("long").alias("customer_count"),
        F.try_divide(F.col("_at_risk").cast("double"), F.col("customer_count").cast("double"))
        .__mul__(100.0).alias("at_risk_percentage"))
        .orderBy("bucket_order"))


def tenure_segment_matrix(processed: DataFrame) -> DataFrame:
    """Segment x tenure band counts, at-risk share and mean frustration."""
    return (processed.withColumn("tenure_bucket", rules.tenure_bucket())
                     .where(F.col("tenure_bucket").isNotNull())
                     .groupBy("segment", "tenure_bucket").agg(
                         F.count(F.lit(1)).alias("customer_count"),
                         F.count_if(_at_risk()).alias("at_risk_count"),
                         F.avg("frustration_score").alias("avg_frustration"))
                     .select("segment", "tenure_bucket", "customer_count", "at_risk_count",
                             (F.col("at_risk_count").cast("double") / F.col("customer_count").cast("double")
                              * 100.0).alias("at_risk_percentage"),
                             "avg_frustration"))


def score_histogram(processed: DataFrame, bins: int = 30) -> DataFrame:
    """Equal-width histogram of frustration scores with the overall mean.

    Bin b holds [lo + b*w, lo + (b+1)*w); the last bin also holds the
    maximum.  A constant column is widened by 0.5 on each side.
    """
    s = F.col("frustration_score")
    stats = processed.agg(F.min(s).alias("lo"), F.max(s).alias("hi"), F.avg(s).alias("m"))
    lo0, hi0 = stats.select("lo").scalar(), stats.select("hi").scalar()
    mean = stats.select("m").scalar()
    lo = F.when(lo0 == hi0, lo0 - 0.5).otherwise(lo0)
    hi = F.when(lo0 == hi0, hi0 + 0.5).otherwise(hi0)
    w = (hi - lo) / float(bins)
    guess = F.least(F.greatest(F.floor((s - lo) / w), F.lit(0)), F.lit(bins - 1)).cast("int")
    b = (F.when(s < lo + guess * w, guess - 1)
          .when((s >= lo + (guess + 1) * w) & (guess < bins - 1), guess + 1)
          .otherwise(guess))
    counts = (processed.where(s.isNotNull()).select(b.alias("bin"))
                       .groupBy("bin").agg(F.count(F.lit(1)).alias("row_count")))
    grid = processed.sparkSession.range(bins).select(F.col("id").cast("int").alias("bin"))
    out = grid.join(counts, "bin", "left")
    return out.select(
        "bin", (lo + F.col("bin") * w).alias("lower"), (lo + (F.col("bin") + 1) * w).alias("upper"),
        F.coalesce("row_count", F.lit(0)).cast("long").alias("row_count"),
        mean.alias("mean_score")).orderBy("bin")


# Measure and group pairs of the box-plot views.
BOX_PAIRS = [("frustration_score", "customer_status"),
             ("support_tickets_3m", "segment"),
             ("avg_resolution_time_hours", "segment")]


def _box_long(processed: DataFrame, pairs) -> DataFrame:
    """(measure, group_value, value) rows for every pair, from one scan."""
    arr = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(g).cast("string").alias("group_value"),
                             F.col(m).cast("double").alias("value")) for m, g in pairs])
    return processed.select(F.explode(arr).alias("r")).select("r.*").where(
        F.col("value").isNotNull() & ~F.isnan("value"))


def _box_from_quartiles(long: DataFrame, quart: DataFrame) -> DataFrame:
    iqr = F.col("q3") - F.col("q1")
    fences = quart.select("measure", "group_value", "q1", "median", "q3",
                          (F.col("q1") - 1.5 * iqr).alias("_lf"), (F.col("q3") + 1.5 * iqr).alias("_uf"))
    # Quartiles are one row per (measure, group); each data row meets its
    # group's fences through a size-checked broadcast.
    f = bounded_broadcast(fences)
    j = long.join(f, long["measure"].eqNullSafe(f["measure"]) & long["group_value"].eqNullSafe(f["group_value"]),
                  "inner").select(long["measure"], long["group_value"], "value", "q1", "median", "q3", "_lf", "_uf")
    v = F.col("value")
    # Whiskers are the extreme values inside the fences, so a value lies
    # outside [lower_whisker, upper_whisker] exactly when it is outside the fences.
    out = j.groupBy("measure", "group_value", "q1", "median", "q3").agg(
        F.min(F.when(v >= F.col("_lf"), v)).alias("lower_whisker"),
        F.max(F.when(v <= F.col("_uf"), v)).alias("upper_whisker"),
        F.count_if((v < F.col("_lf")) | (v > F.col("_uf"))).alias("outlier_count"),
        F.count(F.lit(1)).alias("row_count"))
    return out.select("measure", "group_value", "q1", "median", "q3", "lower_whisker",
                      "upper_whisker", "outlier_count", "row_count").orderBy("measure", "group_value")


def box_stats(processed: DataFrame, pairs=BOX_PAIRS) -> DataFrame:
    """Exact quartiles, Tukey whiskers and outlier counts per (measure, group)."""
    long = _box_long(processed, pairs)
    q = exact_quantiles(long, "value", [0.25, 0.5, 0.75], ["measure", "group_value"])
    quart = q.select("measure", "group_value", F.col("q0").alias("q1"),
                     F.col("q1").alias("median"), F.col("q2").alias("q3"))
    return _box_from_quartiles(long, quart)


def approx_box_stats(processed: DataFrame, pairs=BOX_PAIRS, accuracy: int = 10_000) -> DataFrame:
    """Box statistics from approximate quartiles (rank error within row_count/100)."""
    long = _box_long(processed, pairs)
    q = approx_quantiles(long, "value", [0.25, 0.5, 0.75], ["measure", "group_value"], accuracy)
    quart = q.select("measure", "group_value", F.col("q0").alias("q1"),
                     F.col("q1").alias("median"), F.col("q2").alias("q3"))
    return _box_from_quartiles(long, quart)


def mrr_trend_line(processed: DataFrame) -> DataFrame:
    """Least-squares line of mrr on frustration score."""
    y, x = F.col("mrr"), F.col("frustration_score")
    return processed.agg(F.regr_slope(y, x).alias("slope"), F.regr_intercept(y, x).alias("intercept"),
                         F.count(F.lit(1)).alias("row_count"))


def _interval(n, mean, sd, confidence: float):
    t = student_t_quantile(F.lit((1.0 + confidence) / 2.0), n - 1)
    half = t * sd / F.sqrt(n.cast("double"))
    ok = n >= 2
    return F.when(ok, mean - half), F.when(ok, mean + half)


def confidence_interval(processed: DataFrame, column: str = "frustration_score",
                        confidence: float = 0.95) -> DataFrame:
    """Two-sided Student-t interval for the mean of ``column`` (NULL bounds when n < 2)."""
    agg = processed.agg(F.count(column).alias("n"), F.avg(column).alias("mean"),
                        F.stddev_samp(column).alias("_sd"))
    lo, hi = _interval(F.col("n"), F.col("mean"), F.col("_sd"), confidence)
    return agg.select("n", "mean", lo.alias("lower"), hi.alias("upper"))


def segment_confidence_intervals(processed: DataFrame, column: str = "frustration_score",
                                 confidence: float = 0.95) -> DataFrame:
    """The Student-t interval of the mean per segment."""
    agg = processed.groupBy("segment").agg(F.count(column).alias("n"), F.avg(column).alias("mean"),
                                           F.stddev_samp(column).alias("_sd"))
    lo, hi = _interval(F.col("n"), F.col("mean"), F.col("_sd"), confidence)
    return agg.select("segment", "n", "mean", lo.alias("lower"), hi.alias("upper"))


def revenue_at_risk_by_tier(tiers: DataFrame) -> DataFrame:
    """Customers, revenue and share of segment revenue per (segment, churn risk tier)."""
    g = tiers.groupBy("segment", "churn_risk").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("revenue_at_risk").alias("revenue_at_risk"),
        F.avg("frustration_score").alias("avg_frustration"))
    # The aggregate has a handful of rows per segment; a window over it is tiny.
    out = g.withColumn("_seg_total", F.sum("revenue_at_risk").over(Window.partitionBy("segment")))
    share = F.when(F.col("_seg_total") != 0, F.col("revenue_at_risk") / F.col("_seg_total") * 100.0)
    return out.select("segment", "churn_risk", "customers", "revenue_at_risk", "avg_frustration",
                      share.alias("share_of_segment_revenue"))


def scorecard_summary(scorecard: DataFrame) -> DataFrame:
    """Customers, revenue and mean frustration per grade x engagement x value tier."""
    return scorecard.groupBy("health_grade", "engagement_level", "value_tier").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("mrr").alias("total_mrr"),
        F.avg("frustration_score").alias("avg_frustration"))


# Reference SQL (DuckDB dialect) over ``processed``.
KPIS_SQL = """
SELECT count(*)::BIGINT AS total_customers, avg(frustration_score) AS avg_frustration_score,
       count_if(customer_status = 'At Risk')::BIGINT AS customers_at_risk,
       count_if(customer_status = 'Frustrated')::BIGINT AS frustrated_customers,
       count_if(customer_status = 'Healthy')::BIGINT AS healthy_customers,
       avg(mrr) AS avg_mrr, coalesce(sum(mrr), 0.0) AS total_mrr,
       coalesce(sum(CASE WHEN customer_status = 'At Risk' THEN mrr END), 0.0) AS at_risk_mrr,
       avg(tenure_months) AS avg_tenure, avg(support_tickets_3m) AS avg_support_tickets,
       avg(avg_resolution_time_hours) AS avg_resolution_time,
       CASE WHEN count(*) = 0 THEN NULL ELSE count_if(customer_status = 'At Risk')::DOUBLE / count(*) * 100.0 END
           AS at_risk_percentage,
       CASE WHEN count(*) = 0 THEN NULL ELSE count_if(customer_status = 'Frustrated')::DOUBLE / count(*) * 100.0 END
           AS frustrated_percentage,
       CASE WHEN count(*) = 0 THEN NULL ELSE count_if(customer_status = 'Healthy')::DOUBLE / count(*) * 100.0 END
           AS healthy_percentage,
       CASE WHEN coalesce(sum(mrr), 0.0) = 0 THEN NULL
            ELSE coalesce(sum(CASE WHEN customer_status = 'At Risk' THEN mrr END), 0.0) / sum(mrr) * 100.0 END
           AS at_risk_mrr_percentage
FROM processed"""

SEGMENT_ANALYSIS_SQL = f"""
WITH g AS (
    SELECT segment, avg(frustration_score) AS a, stddev_samp(frustration_score) AS s,
           count(frustration_score) AS n, count_if(customer_status = 'At Risk') AS r,
           avg(mrr) AS am, sum(mrr) AS tm, avg(tenure_months) AS atn, avg(support_tickets_3m) AS ak
    FROM processed WHERE segment IS NOT NULL GROUP BY segment)
SELECT segment, {round_half_even_sql('a', 2)} AS avg_frustration,
       {round_half_even_sql('s', 2)} AS frustration_std,
       n::BIGINT AS customer_count, r::BIGINT AS at_risk_count,
       {round_half_even_sql('am', 2)} AS avg_mrr, {round_half_even_sql('tm', 2)} AS total_mrr,
       {round_half_even_sql('atn', 2)} AS avg_tenure, {round_half_even_sql('ak', 2)} AS avg_tickets,
       {round_half_even_sql('(r::DOUBLE / n::DOUBLE * 100.0)', 1)} AS at_risk_percentage
FROM g"""

SEGMENT_CHURN_SQL = f"""
WITH g AS (
    SELECT segment, count(*) AS total_customers, count_if(customer_status = 'At Risk') AS at_risk_customers,
           avg(frustration_score) AS avg_frustration_score, avg(mrr) AS avg_mrr,
           coalesce(sum(CASE WHEN customer_status = 'At Risk' THEN mrr END), 0.0) AS at_risk_mrr
    FROM processed GROUP BY segment)
SELECT segment, total_customers::BIGINT AS total_customers, at_risk_customers::BIGINT AS at_risk_customers,
       {round_half_up_sql('(at_risk_customers::DOUBLE * 100.0 / total_customers::DOUBLE)', 2)}
           AS at_risk_percentage,
       avg_frustration_score, avg_mrr, at_risk_mrr
FROM g ORDER BY at_risk_percentage DESC, segment"""

SUPPORT_BY_SEGMENT_SQL = """
SELECT segment, avg(support_tickets_3m) AS avg_tickets_per_customer,
       avg(avg_resolution_time_hours) AS avg_resolution_time,
       avg(CASE WHEN support_tickets_3m > 3 THEN frustration_score END) AS high_volume_frustration,
       avg(CASE WHEN support_tickets_3m <= 1 THEN frustration_score END) AS low_volume_frustration,
       count_if(support_tickets_3m > 3 AND customer_status = 'At Risk')::BIGINT AS high_volume_at_risk
FROM processed GROUP BY segment
ORDER BY avg_tickets_per_customer DESC, segment"""

STATUS_CROSSTAB_SQL = """
SELECT segment, count_if(customer_status = 'Healthy')::BIGINT AS healthy,
       count_if(customer_status = 'Frustrated')::BIGINT AS frustrated,
       count_if(customer_status = 'At Risk')::BIGINT AS at_risk
FROM processed WHERE segment IS NOT NULL GROUP BY segment"""

STATUS_CROSSTAB_PCT_SQL = """
SELECT segment, count_if(customer_status = 'Healthy')::DOUBLE / count(*) * 100.0 AS healthy,
       count_if(customer_status = 'Frustrated')::DOUBLE / count(*) * 100.0 AS frustrated,
       count_if(customer_status = 'At Risk')::DOUBLE / count(*) * 100.0 AS at_risk
FROM processed WHERE segment IS NOT NULL GROUP BY segment"""

_BANDED_SQL = """
banded AS (
    SELECT *, CASE WHEN tenure_months <= 0 THEN NULL
                   WHEN tenure_months <= 6 THEN '0-6m' WHEN tenure_months <= 12 THEN '6-12m'
                   WHEN tenure_months <= 24 THEN '1-2y' WHEN tenure_months <= 48 THEN '2-4y'
                   WHEN tenure_months > 0 THEN '4y+' END AS tenure_bucket
    FROM processed)"""

TENURE_ANALYSIS_SQL = """
WITH""" + _BANDED_SQL + """,
bands AS (SELECT * FROM (VALUES ('0-6m', 1), ('6-12m', 2), ('1-2y', 3), ('2-4y', 4), ('4y+', 5))
          AS t(tenure_bucket, bucket_order)),
g AS (SELECT tenure_bucket, avg(frustration_score) AS avg_frustration, count(*) AS n,
             count_if(customer_status = 'At Risk') AS r
      FROM banded WHERE tenure_bucket IS NOT NULL GROUP BY tenure_bucket)
SELECT b.tenure_bucket, b.bucket_order::INT AS bucket_order, g.avg_frustration,
       coalesce(g.n, 0)::BIGINT AS customer_count,
       CASE WHEN coalesce(g.n, 0) = 0 THEN NULL ELSE g.r::DOUBLE / g.n::DOUBLE * 100.0 END AS at_risk_percentage
FROM bands b LEFT JOIN g USING (tenure_bucket) ORDER BY b.bucket_order"""

TENURE_SEGMENT_MATRIX_SQL = """
WITH""" + _BANDED_SQL + """
SELECT segment, tenure_bucket, count(*)::BIGINT AS customer_count,
       count_if(customer_status = 'At Risk')::BIGINT AS at_risk_count,
       count_if(customer_status = 'At Risk')::DOUBLE / count(*)::DOUBLE * 100.0 AS at_risk_percentage,
       avg(frustration_score) AS avg_frustration
FROM banded WHERE tenure_bucket IS NOT NULL GROUP BY segment, tenure_bucket"""

SCORE_HISTOGRAM_SQL = """
WITH s AS (SELECT min(frustration_score) AS lo0, max(frustration_score) AS hi0,
                  avg(frustration_score) AS m FROM processed),
e AS (SELECT CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo,
             CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END AS hi, m FROM s),
w AS (SELECT lo, hi, m, (hi - lo) / 30.0 AS w FROM e),
g AS (SELECT frustration_score AS x, least(greatest(floor((frustration_score - lo) / w), 0), 29)::INT AS b0,
             lo, w FROM processed, w WHERE frustration_score IS NOT NULL),
b AS (SELECT CASE WHEN x < lo + b0 * w THEN b0 - 1
                  WHEN x >= lo + (b0 + 1) * w AND b0 < 29 THEN b0 + 1 ELSE b0 END AS bin FROM g),
c AS (SELECT bin, count(*) AS n FROM b GROUP BY bin)
SELECT r.bin::INT AS bin, w.lo + r.bin * w.w AS lower, w.lo + (r.bin + 1) * w.w AS upper,
       coalesce(c.n, 0)::BIGINT AS row_count, w.m AS mean_score
FROM range(30) AS r(bin) CROSS JOIN w LEFT JOIN c ON c.bin = r.bin ORDER BY bin"""

BOX_STATS_SQL = """
WITH long AS (
    SELECT 'frustration_score' AS measure, customer_status AS group_value, frustration_score::DOUBLE AS value
    FROM processed
    UNION ALL SELECT 'support_tickets_3m', segment, support_tickets_3m::DOUBLE FROM processed
    UNION ALL SELECT 'avg_resolution_time_hours', segment, avg_resolution_time_hours::DOUBLE FROM processed),
q AS (SELECT measure, group_value, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
             quantile_cont(value, 0.75) AS q3 FROM long WHERE value IS NOT NULL AND NOT isnan(value)
      GROUP BY measure, group_value)
SELECT l.measure, l.group_value, q.q1, q.median, q.q3,
       min(CASE WHEN l.value >= q.q1 - 1.5 * (q.q3 - q.q1) THEN l.value END) AS lower_whisker,
       max(CASE WHEN l.value <= q.q3 + 1.5 * (q.q3 - q.q1) THEN l.value END) AS upper_whisker,
       count_if(l.value < q.q1 - 1.5 * (q.q3 - q.q1) OR l.value > q.q3 + 1.5 * (q.q3 - q.q1))::BIGINT
           AS outlier_count,
       count(*)::BIGINT AS row_count
FROM long l JOIN q ON l.measure = q.measure AND l.group_value IS NOT DISTINCT FROM q.group_value
WHERE l.value IS NOT NULL AND NOT isnan(l.value)
GROUP BY l.measure, l.group_value, q.q1, q.median, q.q3"""

MRR_TREND_LINE_SQL = """
SELECT regr_slope(mrr, frustration_score) AS slope, regr_intercept(mrr, frustration_score) AS intercept,
       count(*)::BIGINT AS row_count
FROM processed"""

REVENUE_AT_RISK_BY_TIER_SQL = """
WITH t AS (
    SELECT segment, CASE WHEN frustration_score > 70 OR days_since_last_login > 30 THEN 'High'
                         WHEN frustration_score > 40 OR days_since_last_login > 14 THEN 'Medium' ELSE 'Low' END
               AS churn_risk, mrr, frustration_score FROM processed),
g AS (SELECT segment, churn_risk, count(*) AS customers, sum(mrr) AS revenue_at_risk,
             avg(frustration_score) AS avg_frustration FROM t GROUP BY segment, churn_risk)
SELECT segment, churn_risk, customers::BIGINT AS customers, revenue_at_risk, avg_frustration,
       CASE WHEN sum(revenue_at_risk) OVER (PARTITION BY segment) = 0 THEN NULL
            ELSE revenue_at_risk / sum(revenue_at_risk) OVER (PARTITION BY segment) * 100.0 END
           AS share_of_segment_revenue
FROM g"""

SCORECARD_SUMMARY_SQL = """
WITH s AS (
    SELECT CASE WHEN frustration_score < 30 THEN 'Excellent' WHEN frustration_score < 50 THEN 'Good'
                WHEN frustration_score < 70 THEN 'Fair' ELSE 'Poor' END AS health_grade,
           CASE WHEN days_since_last_login <= 7 AND feature_adoption_score > 70 THEN 'Highly Engaged'
                WHEN days_since_last_login <= 14 AND feature_adoption_score > 40 THEN 'Engaged'
                WHEN days_since_last_login <= 30 THEN 'Moderately Engaged' ELSE 'Disengaged' END
               AS engagement_level,
           CASE WHEN mrr >= 1000 THEN 'Enterprise' WHEN mrr >= 200 THEN 'Growth'
                WHEN mrr >= 50 THEN 'Standard' ELSE 'Basic' END AS value_tier,
           mrr, frustration_score FROM processed)
SELECT health_grade, engagement_level, value_tier, count(*)::BIGINT AS customers, sum(mrr) AS total_mrr,
       avg(frustration_score) AS avg_frustration
FROM s GROUP BY ALL"""
