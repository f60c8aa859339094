import pytest

from svodka.plans import activity, activity_sql, quality

from .compare import assert_same

CASES = [
    (activity.daily_active_parties, activity_sql.DAILY_ACTIVE_PARTIES_SQL),
    (activity.party_payment_span, activity_sql.PARTY_PAYMENT_SPAN_SQL),
    (activity.party_running_balance, activity_sql.PARTY_RUNNING_BALANCE_SQL),
    (activity.party_activity_sessions, activity_sql.PARTY_ACTIVITY_SESSIONS_SQL),
    (activity.rapid_repeat_payments, activity_sql.RAPID_REPEAT_PAYMENTS_SQL),
    (activity.refund_matching, activity_sql.REFUND_MATCHING_SQL),
    (activity.cohort_retention, activity_sql.COHORT_RETENTION_SQL),
    (quality.validate_payments, activity_sql.VALIDATE_PAYMENTS_SQL),
    (quality.late_arrival_report, activity_sql.LATE_ARRIVAL_REPORT_SQL),
    (quality.duplicate_line_report, activity_sql.DUPLICATE_LINE_REPORT_SQL),
    (quality.batch_control_totals, activity_sql.BATCH_CONTROL_TOTALS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, root, duck, job, sql):
    assert_same(job(spark, root), duck, sql)


def test_approx_daily_active_parties_within_error(spark, root):
    exact = {(r.source_id, r.day): r.active_parties for r in activity.daily_active_parties(spark, root).collect()}
    for r in activity.approx_daily_active_parties(spark, root).collect():
        e = exact[(r.source_id, r.day)]
        assert abs(r.active_parties - e) <= (0.05 if e >= 100 else 0.10) * e + 1e-9


def test_heavy_hitters_include_cash_desk(spark, root):
    keys = {(r.source_id, r.party_key) for r in activity.approx_heavy_hitter_parties(spark, root).collect()}
    assert (6, "P-CASHDESK") in keys
