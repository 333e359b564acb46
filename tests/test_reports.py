"""Report, risk, evaluation and encoding jobs against their reference SQL (DuckDB).

Each job runs on the small tables and on the copy with nulls, repeated rows
and repeated keys; results must equal the SQL's as a multiset of rows
(floats compared to 6 decimals).
"""

from __future__ import annotations

import datetime
import math

import pytest

from churnlens.plans import encoding, evaluation, insights, retention, risk, run_history
from churnlens.streaming import feed
from conftest import duck

CASES = [
    (insights.kpi_summary, insights.KPI_SUMMARY_SQL),
    (insights.predicted_churners, insights.PREDICTED_CHURNERS_SQL),
    (insights.churn_by_plan, insights.CHURN_BY_PLAN_SQL),
    (insights.churn_by_feature_usage, insights.CHURN_BY_FEATURE_USAGE_SQL),
    (insights.cohort_retention, insights.COHORT_RETENTION_SQL),
    (insights.observed_cohort_retention, insights.OBSERVED_COHORT_RETENTION_SQL),
    (insights.observed_vs_predicted_by_plan, insights.OBSERVED_VS_PREDICTED_BY_PLAN_SQL),
    (insights.revenue_at_risk_by_plan, insights.REVENUE_AT_RISK_BY_PLAN_SQL),
    (insights.model_agreement, insights.MODEL_AGREEMENT_SQL),
    (insights.usage_churn_correlation, insights.USAGE_CHURN_CORRELATION_SQL),
    (insights.attach_predictions, insights.ATTACH_PREDICTIONS_SQL),
    (risk.risk_category, risk.RISK_CATEGORY_SQL),
    (risk.risk_tiers_coded, risk.RISK_TIERS_CODED_SQL),
    (risk.risk_counts, risk.RISK_COUNTS_SQL),
    (risk.playbook_lookup, risk.PLAYBOOK_LOOKUP_SQL),
    (risk.recommendations_report, risk.RECOMMENDATIONS_REPORT_SQL),
    (risk.revenue_at_risk_per_customer, risk.REVENUE_AT_RISK_PER_CUSTOMER_SQL),
    (risk.customer_recommendation, risk.CUSTOMER_RECOMMENDATION_SQL),
    (risk.segment_metrics, risk.SEGMENT_METRICS_SQL),
    (risk.plan_risk_matrix, risk.PLAN_RISK_MATRIX_SQL),
    (risk.top_revenue_at_risk_accounts, risk.TOP_REVENUE_AT_RISK_ACCOUNTS_SQL),
    (evaluation.binary_metrics, evaluation.BINARY_METRICS_SQL),
    (evaluation.classification_report, evaluation.CLASSIFICATION_REPORT_SQL),
    (evaluation.model_comparison, evaluation.MODEL_COMPARISON_SQL),
    (evaluation.confusion_matrix, evaluation.CONFUSION_MATRIX_SQL),
    (evaluation.threshold_sweep, evaluation.THRESHOLD_SWEEP_SQL),
    (evaluation.roc_auc, evaluation.ROC_AUC_SQL),
    (evaluation.calibration_bins, evaluation.CALIBRATION_BINS_SQL),
    (evaluation.probability_scores, evaluation.PROBABILITY_SCORES_SQL),
    (encoding.signup_epoch, encoding.SIGNUP_EPOCH_SQL),
    (encoding.signup_month, encoding.SIGNUP_MONTH_SQL),
    (encoding.feature_matrix, encoding.FEATURE_MATRIX_SQL),
    (encoding.training_matrix, encoding.TRAINING_MATRIX_SQL),
    (encoding.one_hot_per_batch, encoding.ONE_HOT_PER_BATCH_SQL),
    (encoding.category_vocabulary, encoding.CATEGORY_VOCABULARY_SQL),
    (encoding.column_null_profile, encoding.COLUMN_NULL_PROFILE_SQL),
    (encoding.duplicate_customer_ids, encoding.DUPLICATE_CUSTOMER_IDS_SQL),
    (encoding.unseen_category_levels, encoding.UNSEEN_CATEGORY_LEVELS_SQL),
    (encoding.preview_rows, encoding.PREVIEW_ROWS_SQL),
    (feed.late_arrivals_by_day, feed.LATE_ARRIVALS_BY_DAY_SQL),
    (retention.retention_survival_curve, retention.RETENTION_SURVIVAL_CURVE_SQL),
    (run_history.revenue_at_risk_movements, run_history.REVENUE_AT_RISK_MOVEMENTS_SQL),
]


def norm(v):
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def canonical(rows):
    out = [tuple(norm(x) for x in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def check(spark, data_dir, job, sql):
    df = job(spark, data_dir)
    got = canonical(df.collect())
    res = duck(data_dir).execute(sql)
    assert df.columns == [d[0] for d in res.description]
    assert got == canonical(res.fetchall())


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_small_tables(spark, small_dir, job, sql):
    check(spark, small_dir, job, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_rows(spark, odd_dir, job, sql):
    check(spark, odd_dir, job, sql)
