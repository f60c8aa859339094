import pytest

from svodka.plans import payments, payments_sql, turnover

from .compare import assert_same

CASES = [
    (payments.current_payments, payments_sql.CURRENT_PAYMENTS_SQL),
    (payments.convert_payments_to_rub, payments_sql.CONVERT_PAYMENTS_TO_RUB_SQL),
    (payments.fx_daily_filled, payments_sql.FX_DAILY_FILLED_SQL),
    (turnover.turnover_by_source_month, payments_sql.TURNOVER_BY_SOURCE_MONTH_SQL),
    (turnover.turnover_cube, payments_sql.TURNOVER_CUBE_SQL),
    (turnover.status_by_channel_pivot, payments_sql.STATUS_BY_CHANNEL_PIVOT_SQL),
    (turnover.top_parties_by_turnover, payments_sql.TOP_PARTIES_BY_TURNOVER_SQL),
    (turnover.monthly_turnover_trend, payments_sql.MONTHLY_TURNOVER_TREND_SQL),
    (turnover.amount_stats_by_category, payments_sql.AMOUNT_STATS_BY_CATEGORY_SQL),
    (turnover.hourly_payment_windows, payments_sql.HOURLY_PAYMENT_WINDOWS_SQL),
    (turnover.weekday_hour_matrix, payments_sql.WEEKDAY_HOUR_MATRIX_SQL),
    (turnover.currency_mix, payments_sql.CURRENCY_MIX_SQL),
    (turnover.amount_histogram, payments_sql.AMOUNT_HISTOGRAM_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, root, duck, job, sql):
    assert assert_same(job(spark, root), duck, sql) > 0
