"""Cohort drill-down: filter, search, detail lists, cohort KPIs and filter domains.

A cohort is a set of equality tests on segment, status and risk label plus
an inclusive revenue range; ``"All"`` switches a test off.  All tests are
plain predicates, so Catalyst pushes them into the scan of the processed
table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnscope.functions import rules
from churnscope.operators import aggregates
from churnscope.operators.cells import as_cells
from churnscope.schema import AT_RISK, RISK_LEVELS

ALL = "All"
SORTABLE = ("frustration_score", "mrr", "tenure_months", "support_tickets_3m")


@dataclass(frozen=True)
class Cohort:
    """Cohort filters; the defaults select every customer."""
    segment: str = ALL
    status: str = ALL
    risk: str = ALL
    mrr_min: float | None = None
    mrr_max: float | None = None

    def predicate(self, columns: list[str]) -> Column:
        cond = F.lit(True)
        if self.segment != ALL:
            cond = cond & (F.col("segment") == self.segment)
        if self.status != ALL:
            cond = cond & (F.col("customer_status") == self.status)
        if self.risk != ALL and "churn_risk_label" in columns:
            cond = cond & (F.col("churn_risk_label") == self.risk)
        if self.mrr_min is not None:
            cond = cond & (F.col("mrr") >= float(self.mrr_min))
        if self.mrr_max is not None:
            cond = cond & (F.col("mrr") <= float(self.mrr_max))
        return cond


def filter_cohort(processed: DataFrame, cohort: Cohort = Cohort()) -> DataFrame:
    """Processed rows that pass every active cohort test, all columns unchanged."""
    return processed.where(cohort.predicate(processed.columns))


def id_matches(term: str) -> Column:
    """Case-insensitive Java regular expression found anywhere in customer_id."""
    if not term:
        return F.lit(True)
    return F.coalesce(F.col("customer_id").rlike("(?i)" + term), F.lit(False))


def search_customers(processed: DataFrame, cohort: Cohort = Cohort(), term: str = "") -> DataFrame:
    """Filtered customers whose id matches ``term``."""
    return (filter_cohort(processed, cohort).where(id_matches(term))
            .select("customer_id", "segment", "customer_status", "frustration_score"))


def customer_details(processed: DataFrame, cohort: Cohort = Cohort(), term: str = "",
                     sort_by: str = "frustration_score", ascending: bool = False,
                     limit: int = 100) -> DataFrame:
    """Up to ``limit`` filtered, searched customers sorted by a chosen measure."""
    if sort_by not in SORTABLE:
        raise ValueError(f"sort_by must be one of {SORTABLE}")
    key = F.col(sort_by).asc_nulls_last() if ascending else F.col(sort_by).desc_nulls_last()
    return (filter_cohort(processed, cohort).where(id_matches(term))
            .orderBy(key, F.col("customer_id").asc()).limit(limit)
            .select("customer_id", "segment", "customer_status", "frustration_score", "mrr",
                    "tenure_months", "support_tickets_3m", "days_since_last_login"))


def cohort_kpis(processed: DataFrame, cohort: Cohort = Cohort()) -> DataFrame:
    """Cohort headline numbers and their difference from the whole base, in one scan."""
    inside = cohort.predicate(processed.columns)
    s, m = F.col("frustration_score"), F.col("mrr")
    agg = processed.agg(
        F.count(F.lit(1)).alias("_all_n"),
        F.avg(s).alias("_all_avg"),
        F.sum(m).alias("_all_mrr"),
        F.count_if(inside).alias("cohort_count"),
        F.count_if(inside & (F.col("customer_status") == AT_RISK)).alias("at_risk_count"),
        F.avg(F.when(inside, s)).alias("avg_frustration"),
        F.sum(F.when(inside, m)).alias("_mrr"))
    same = F.col("cohort_count") == F.col("_all_n")
    total_mrr = F.coalesce(F.col("_mrr"), F.lit(0.0))
    return agg.select(
        "cohort_count", "at_risk_count",
        F.coalesce(F.try_divide(F.col("at_risk_count").cast("double"),
                                F.col("cohort_count").cast("double")) * 100.0,
                   F.lit(0.0)).alias("at_risk_percentage"),
        "avg_frustration",
        total_mrr.alias("total_mrr"),
        F.when(~same, F.col("cohort_count") - F.col("_all_n")).alias("count_delta"),
        F.when(~same, F.col("avg_frustration") - F.col("_all_avg")).alias("frustration_delta"),
        F.when(~same, total_mrr - F.coalesce(F.col("_all_mrr"), F.lit(0.0))).alias("mrr_delta"))


def cohort_report(processed: DataFrame, cohort: Cohort = Cohort()) -> DataFrame:
    """Headline numbers, status crosstab and score histogram of a cohort, one row per cell.

    The histogram's edges are those of the cohort's own scores; an empty cohort has headline numbers only.
    """
    members = filter_cohort(processed, cohort)
    histogram = aggregates.score_histogram(members).where("lower IS NOT NULL")
    return as_cells({"cohort_kpis": (cohort_kpis(processed, cohort), []),
                     "status_crosstab": (aggregates.status_crosstab(members), ["segment"]),
                     "score_histogram": (histogram, ["bin"])}, "section")


def filter_domains(processed: DataFrame) -> DataFrame:
    """Values the cohort filters offer: segments, statuses, risk levels and revenue bounds.

    Distinct values are found by a distributed distinct first; only the
    (small) set of distinct labels is gathered into the output arrays.
    """
    segs = (processed.select("segment").where(F.col("segment").isNotNull()).distinct()
            .agg(F.sort_array(F.collect_list("segment")).alias("segments")))
    stats = (processed.select("customer_status").where(F.col("customer_status").isNotNull()).distinct()
             .agg(F.sort_array(F.collect_list("customer_status")).alias("statuses")))
    bounds = processed.agg(F.min("mrr").alias("mrr_min"), F.max("mrr").alias("mrr_max"))
    return bounds.select(
        segs.select("segments").scalar().alias("segments"),
        stats.select("statuses").scalar().alias("statuses"),
        F.array(*[F.lit(r) for r in RISK_LEVELS]).alias("risk_levels"),
        "mrr_min", "mrr_max",
        F.col("mrr_min").cast("long").alias("mrr_min_int"),
        F.col("mrr_max").cast("long").alias("mrr_max_int"))


def scatter_points(processed: DataFrame, fraction: float | None = None, seed: int = 42) -> DataFrame:
    """One plotting point per customer for the score / revenue / support scatter views.

    Every customer by default.  For very large tables a chart can ask for a
    ``fraction``: customers are kept by a seeded hash of their id, so the
    same customers appear on every run and every cluster layout.
    """
    out = processed.select("customer_id", "segment", "customer_status", "tenure_months",
                           "frustration_score", "mrr", "support_tickets_3m",
                           "avg_resolution_time_hours")
    if fraction is None:
        return out
    u = F.shiftrightunsigned(F.xxhash64(F.lit(f"scatter:{seed}"), F.col("customer_id")), 11) / float(2 ** 53)
    return out.where(u < float(fraction))


def cohort_recommendations(recs: DataFrame, processed: DataFrame, cohort: Cohort = Cohort(),
                           term: str = "", limit: int = 20) -> DataFrame:
    """Recommendations of customers inside the cohort, first ``limit`` by id.

    With no segment chosen the recommendations pass through unfiltered;
    otherwise a left semi join keeps those whose customer is in the filtered,
    searched cohort.
    """
    if cohort.segment != ALL:
        members = filter_cohort(processed, cohort).where(id_matches(term)).select("customer_id")
        recs = recs.join(members, "customer_id", "left_semi")
    return recs.orderBy(*rules.id_order()).limit(limit)


# Reference SQL (DuckDB dialect) over ``processed``, for the default cohort
# (every filter 'All', no revenue bounds, empty search term).
FILTER_COHORT_SQL = "SELECT * FROM processed"

SEARCH_CUSTOMERS_SQL = "SELECT customer_id, segment, customer_status, frustration_score FROM processed"

SCATTER_POINTS_SQL = """
SELECT customer_id, segment, customer_status, tenure_months, frustration_score, mrr, support_tickets_3m,
       avg_resolution_time_hours FROM processed"""

CUSTOMER_DETAILS_SQL = """
SELECT customer_id, segment, customer_status, frustration_score, mrr, tenure_months, support_tickets_3m,
       days_since_last_login
FROM processed ORDER BY frustration_score DESC, customer_id LIMIT 100"""

COHORT_KPIS_SQL = """
SELECT count(*)::BIGINT AS cohort_count, count_if(customer_status = 'At Risk')::BIGINT AS at_risk_count,
       CASE WHEN count(*) = 0 THEN 0.0 ELSE count_if(customer_status = 'At Risk')::DOUBLE / count(*) * 100.0 END
           AS at_risk_percentage,
       avg(frustration_score) AS avg_frustration, coalesce(sum(mrr), 0.0) AS total_mrr,
       NULL::BIGINT AS count_delta, NULL::DOUBLE AS frustration_delta, NULL::DOUBLE AS mrr_delta
FROM processed"""

FILTER_DOMAINS_SQL = """
SELECT (SELECT list(segment ORDER BY segment) FROM (SELECT DISTINCT segment FROM processed
                                                    WHERE segment IS NOT NULL)) AS segments,
       (SELECT list(customer_status ORDER BY customer_status)
        FROM (SELECT DISTINCT customer_status FROM processed WHERE customer_status IS NOT NULL)) AS statuses,
       ['High Risk', 'Medium Risk', 'Low Risk'] AS risk_levels,
       min(mrr) AS mrr_min, max(mrr) AS mrr_max, trunc(min(mrr))::BIGINT AS mrr_min_int,
       trunc(max(mrr))::BIGINT AS mrr_max_int
FROM processed"""
