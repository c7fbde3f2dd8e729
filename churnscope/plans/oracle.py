"""Reference SQL (DuckDB dialect) for the jobs whose result SQL can state.

Each statement reads views named after the tables (``accounts``,
``account_history``, ``account_feed``) and returns exactly what the job of
the same name returns with its default parameters.  Tests run both and
compare.  Jobs whose result is set by model training, random draws or the
Student-t quantile have no entry here; their tests check laws instead.
"""

from __future__ import annotations
from churnscope.operators import accounts, aggregates, cohorts, history, quality
from churnscope.plans.etl import with_tables_sql


def _sub(sql: str) -> str:
    """A statement as a subquery, so it may carry its own WITH clause."""
    return "SELECT * FROM (" + sql + ")"


def _latest(sql: str) -> str:
    """A statement over ``latest`` (history reduced to one row per customer and day)."""
    return "WITH " + history.LATEST_SQL + "\n" + _sub(sql)


def reference_sql() -> dict[str, str]:
    p = with_tables_sql
    return {
        "customer_etl": p("SELECT * FROM processed"),
        "write_csv": p("SELECT * FROM processed"),
        "export_snapshot": p("SELECT * FROM processed"),
        "history_latest_snapshot": _latest(history.HISTORY_LATEST_SNAPSHOT_SQL),
        "monthly_trend": history.MONTHLY_TREND_SQL,
        "monthly_trend_stream": history.MONTHLY_TREND_SQL,
        "monthly_status_mix": _latest(history.MONTHLY_STATUS_MIX_SQL),
        "status_transitions": _latest(history.STATUS_TRANSITIONS_SQL),
        "customer_score_change": _latest(history.CUSTOMER_SCORE_CHANGE_SQL),
        "monthly_kpis": _latest(history.MONTHLY_KPIS_SQL),
        "segment_mismatch": p(_sub(history.SEGMENT_MISMATCH_SQL), history.LATEST_SQL),
        "drop_incomplete": quality.DROP_INCOMPLETE_SQL,
        "check_unique_key": quality.CHECK_UNIQUE_KEY_SQL,
        "check_score_range": quality.CHECK_SCORE_RANGE_SQL,
        "data_quality_report": quality.DATA_QUALITY_REPORT_SQL,
        "history_quality_report": quality.HISTORY_QUALITY_REPORT_SQL,
        "frustration_score": p(accounts.FRUSTRATION_SCORE_SQL),
        "churn_risk_label": p(accounts.CHURN_RISK_LABEL_SQL),
        "derived_features": p(accounts.DERIVED_FEATURES_SQL),
        "high_value_flag": p(accounts.HIGH_VALUE_FLAG_SQL),
        "initial_status": p(accounts.INITIAL_STATUS_SQL),
        "primary_issues": p(accounts.PRIMARY_ISSUES_SQL),
        "action_plan": p(accounts.ACTION_PLAN_SQL),
        "priority_score": p(accounts.PRIORITY_SCORE_SQL),
        "tenure_bucket": p(accounts.TENURE_BUCKET_SQL),
        "label_agreement": p(accounts.LABEL_AGREEMENT_SQL),
        "filter_cohort": p(cohorts.FILTER_COHORT_SQL),
        "search_customers": p(cohorts.SEARCH_CUSTOMERS_SQL),
        "scatter_points": p(cohorts.SCATTER_POINTS_SQL),
        "customer_details": p(cohorts.CUSTOMER_DETAILS_SQL),
        "cohort_kpis": p(cohorts.COHORT_KPIS_SQL),
        "filter_domains": p(cohorts.FILTER_DOMAINS_SQL),
        "kpis": p(aggregates.KPIS_SQL),
        "segment_analysis": p(_sub(aggregates.SEGMENT_ANALYSIS_SQL)),
        "segment_churn": p(_sub(aggregates.SEGMENT_CHURN_SQL)),
        "support_by_segment": p(aggregates.SUPPORT_BY_SEGMENT_SQL),
        "status_crosstab": p(aggregates.STATUS_CROSSTAB_SQL),
        "status_crosstab_pct": p(aggregates.STATUS_CROSSTAB_PCT_SQL),
        "tenure_analysis": p(_sub(aggregates.TENURE_ANALYSIS_SQL)),
        "tenure_segment_matrix": p(_sub(aggregates.TENURE_SEGMENT_MATRIX_SQL)),
        "score_histogram": p(_sub(aggregates.SCORE_HISTOGRAM_SQL)),
        "box_stats": p(_sub(aggregates.BOX_STATS_SQL)),
        "mrr_trend_line": p(aggregates.MRR_TREND_LINE_SQL),
        "revenue_at_risk_by_tier": p(_sub(aggregates.REVENUE_AT_RISK_BY_TIER_SQL)),
        "scorecard_summary": p(_sub(aggregates.SCORECARD_SUMMARY_SQL)),
    }
