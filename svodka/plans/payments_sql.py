"""Reference SQL (DuckDB dialect) for the payment jobs.

Each constant states what one job returns, written independently of the
Spark code as plain SQL over the raw tables registered as views under their
own names.  The tests run both and compare the results.
"""

from __future__ import annotations


def party_key_sql(col: str) -> str:
    """Party key rule: trimmed, upper case, leading zeros of all-digit ids
    dropped (an all-zero id keeps one zero)."""
    u = f"upper(trim({col}))"
    return (f"(CASE WHEN regexp_full_match({u}, '[0-9]+') THEN "
            f"(CASE WHEN ltrim({u}, '0') = '' THEN '0' ELSE ltrim({u}, '0') END) ELSE {u} END)")


def utc_date(col: str) -> str:
    return f"CAST(timezone('UTC', {col}) AS DATE)"


def utc_month(col: str) -> str:
    return f"CAST(date_trunc('month', timezone('UTC', {col})) AS DATE)"


CURRENT_CTE = f"""
cur AS (
  SELECT p.pay_id, p.rev, p.source_id, {party_key_sql('p.ext_party_id')} AS party_key,
         p.txn_time, p.received_at, p.amount, upper(trim(p.currency)) AS currency, p.channel,
         lower(trim(p.status)) AS status, p.category, p.ref_pay_id, p.props, p.disputed,
         n.n_lines, n.n_revs
  FROM (SELECT DISTINCT * FROM payments) p
  JOIN (SELECT pay_id, count(*) AS n_lines, count(DISTINCT rev) AS n_revs, max(rev) AS top_rev
        FROM payments GROUP BY pay_id) n
    ON p.pay_id = n.pay_id AND p.rev = n.top_rev
)"""

# amount x rate / units rounded half away from zero to kopecks, in exact
# integer arithmetic (DuckDB divides decimals in floating point).
_X8 = "CAST((CAST(c.amount AS DECIMAL(38,2)) * r.rate) * 100000000 AS HUGEINT)"
_DEN = "(CAST(r.units AS HUGEINT) * 1000000)"
_KOP = f"(sign({_X8}) * ((abs({_X8}) + {_DEN} // 2) // {_DEN}))"

RUB_CTE = CURRENT_CTE + f""",
rates AS (
  SELECT DISTINCT upper(trim(currency)) AS currency, rate_date, units, rate
  FROM fx_rates WHERE rate IS NOT NULL
),
cur_rub AS (
  SELECT c.*, CASE WHEN c.currency = 'RUB' THEN NULL ELSE r.rate_date END AS rate_date,
         CASE WHEN c.amount IS NULL OR c.currency IS NULL THEN NULL
              WHEN c.currency = 'RUB' THEN CAST(c.amount AS DECIMAL(20,2))
              WHEN r.rate IS NULL THEN NULL
              ELSE CAST(CAST({_KOP} AS DECIMAL(38,0)) / 100 AS DECIMAL(20,2)) END AS amount_rub
  FROM (SELECT *, {utc_date('txn_time')} AS txn_day FROM cur) c
  ASOF LEFT JOIN rates r ON c.currency = r.currency AND c.txn_day >= r.rate_date
),
ok_rub AS (SELECT * FROM cur_rub WHERE status = 'ok')"""

CURRENT_PAYMENTS_SQL = f"""
WITH {CURRENT_CTE}
SELECT pay_id, rev, source_id, party_key, txn_time, received_at, amount, currency, channel, status,
       category, ref_pay_id, props, disputed, n_lines, n_revs FROM cur
"""

CONVERT_PAYMENTS_TO_RUB_SQL = f"""
WITH {RUB_CTE}
SELECT pay_id, currency, amount, rate_date, amount_rub FROM cur_rub
"""

FX_DAILY_FILLED_SQL = """
WITH rates AS (
  SELECT DISTINCT upper(trim(currency)) AS currency, rate_date, units, rate
  FROM fx_rates WHERE rate IS NOT NULL
),
firsts AS (SELECT currency, min(rate_date) AS d0 FROM rates GROUP BY currency),
days AS (
  SELECT currency, CAST(unnest(generate_series(CAST(d0 AS TIMESTAMP), TIMESTAMP '2026-06-30',
                                               INTERVAL 1 DAY)) AS DATE) AS day
  FROM firsts
)
SELECT d.currency, d.day,
       CAST(CAST(CAST(r.rate * 100000000 AS HUGEINT) // r.units AS DECIMAL(38,0)) / 100000000
            AS DECIMAL(18,8)) AS rate_per_unit,
       (r.rate_date = d.day) AS published
FROM days d ASOF LEFT JOIN rates r ON d.currency = r.currency AND d.day >= r.rate_date
"""

TURNOVER_BY_SOURCE_MONTH_SQL = f"""
WITH {RUB_CTE},
base AS (
  SELECT s.region_name, s.code, {utc_month('o.txn_time')} AS month, o.amount_rub
  FROM ok_rub o LEFT JOIN source_systems s ON o.source_id = s.source_id
)
SELECT region_name, code, month,
       CAST(CASE grouping(region_name, code, month) WHEN 0 THEN 0 WHEN 2 THEN 1 WHEN 6 THEN 2 ELSE 3 END
            AS INTEGER) AS level,
       count(*) AS n_payments, CAST(sum(amount_rub) AS DECIMAL(22,2)) AS turnover
FROM base
GROUP BY GROUPING SETS ((region_name, code, month), (region_name, month), (month), ())
"""

TURNOVER_CUBE_SQL = f"""
WITH {RUB_CTE}
SELECT channel, category, currency, CAST(grouping(channel, category, currency) AS INTEGER) AS grouping_id,
       count(*) AS n_payments, CAST(sum(amount_rub) AS DECIMAL(22,2)) AS turnover
FROM ok_rub GROUP BY CUBE (channel, category, currency)
"""

STATUS_BY_CHANNEL_PIVOT_SQL = f"""
WITH {CURRENT_CTE}
SELECT channel,
       CAST(nullif(count(*) FILTER (WHERE status = 'ok'), 0) AS BIGINT) AS ok,
       CAST(nullif(count(*) FILTER (WHERE status = 'declined'), 0) AS BIGINT) AS declined,
       CAST(nullif(count(*) FILTER (WHERE status = 'pending'), 0) AS BIGINT) AS pending,
       CAST(nullif(count(*) FILTER (WHERE status = 'reversed'), 0) AS BIGINT) AS reversed,
       CAST(nullif(count(*) FILTER (WHERE status IS NULL OR status NOT IN ('ok', 'declined', 'pending', 'reversed')), 0)
            AS BIGINT) AS other,
       count(*) AS total
FROM cur GROUP BY channel
"""

TOP_PARTIES_BY_TURNOVER_SQL = f"""
WITH {RUB_CTE},
per AS (
  SELECT source_id, party_key, CAST(sum(amount_rub) AS DECIMAL(22,2)) AS turnover, count(*) AS n_payments
  FROM ok_rub WHERE party_key IS NOT NULL AND party_key <> '' GROUP BY source_id, party_key
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY source_id ORDER BY turnover DESC NULLS LAST, party_key ASC) AS rnk
  FROM per
)
SELECT source_id, CAST(rnk AS INTEGER) AS rank, party_key, turnover, n_payments FROM ranked WHERE rnk <= 10
"""

MONTHLY_TURNOVER_TREND_SQL = f"""
WITH {RUB_CTE},
months AS (
  SELECT CAST(unnest(generate_series(TIMESTAMP '2025-01-01', TIMESTAMP '2026-06-01', INTERVAL 1 MONTH)) AS DATE) AS month
),
srcs AS (SELECT DISTINCT source_id FROM cur),
m AS (
  SELECT source_id, {utc_month('txn_time')} AS month, sum(amount_rub) AS t
  FROM ok_rub
  WHERE txn_time >= TIMESTAMPTZ '2025-01-01 00:00:00+00' AND txn_time < TIMESTAMPTZ '2026-07-01 00:00:00+00'
  GROUP BY 1, 2
),
series AS (
  SELECT s.source_id, mo.month, CAST(coalesce(m.t, 0) AS DECIMAL(22,2)) AS turnover
  FROM srcs s CROSS JOIN months mo LEFT JOIN m ON m.source_id = s.source_id AND m.month = mo.month
)
SELECT source_id, month, turnover,
       CAST(turnover - lag(turnover) OVER w AS DECIMAL(22,2)) AS change,
       CAST(sum(turnover) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(24,2)) AS running_total,
       avg(CAST(turnover AS DOUBLE)) OVER (w ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS avg3
FROM series
WINDOW w AS (PARTITION BY source_id ORDER BY month)
"""

AMOUNT_STATS_BY_CATEGORY_SQL = f"""
WITH {RUB_CTE},
b AS (SELECT category, CAST(amount_rub AS DOUBLE) AS x, hour(timezone('UTC', txn_time)) AS h
      FROM ok_rub WHERE amount_rub > 0)
SELECT category, count(*) AS n, avg(x) AS mean,
       CASE WHEN count(*) >= 2 THEN stddev_samp(x) END AS stddev,
       quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3,
       CASE WHEN isnan(corr(x, h)) THEN NULL ELSE corr(x, h) END AS corr_hour
FROM b GROUP BY category
"""

HOURLY_PAYMENT_WINDOWS_SQL = f"""
WITH {RUB_CTE}
SELECT source_id, date_trunc('hour', txn_time) AS window_start,
       date_trunc('hour', txn_time) + INTERVAL 1 HOUR AS window_end,
       count(*) AS n_payments, count(*) FILTER (WHERE status = 'ok') AS n_ok,
       CAST(coalesce(sum(amount_rub) FILTER (WHERE status = 'ok'), 0) AS DECIMAL(22,2)) AS turnover
FROM cur_rub GROUP BY 1, 2, 3
"""

_HOURS = ",\n       ".join(f"count(*) FILTER (WHERE h = {h}) AS h{h:02d}" for h in range(24))

WEEKDAY_HOUR_MATRIX_SQL = f"""
WITH {CURRENT_CTE},
loc AS (
  SELECT c.source_id, timezone(coalesce(s.tz, 'UTC'), c.txn_time) AS lt
  FROM cur c LEFT JOIN source_systems s ON c.source_id = s.source_id
),
b AS (SELECT source_id, CAST(isodow(lt) AS INTEGER) AS weekday, hour(lt) AS h FROM loc)
SELECT source_id, weekday,
       {_HOURS},
       count(*) AS total
FROM b GROUP BY source_id, weekday
"""

CURRENCY_MIX_SQL = f"""
WITH {RUB_CTE},
g AS (
  SELECT source_id, {utc_month('txn_time')} AS month, currency, CAST(sum(amount_rub) AS DECIMAL(22,2)) AS turnover
  FROM ok_rub WHERE amount_rub IS NOT NULL GROUP BY 1, 2, 3
)
SELECT source_id, month, currency, turnover,
       CASE WHEN sum(turnover) OVER (PARTITION BY source_id, month) <> 0
            THEN CAST(turnover AS DOUBLE) / CAST(sum(turnover) OVER (PARTITION BY source_id, month) AS DOUBLE) END AS share
FROM g
"""

AMOUNT_HISTOGRAM_SQL = f"""
WITH {RUB_CTE},
b AS (
  SELECT channel, amount_rub, CAST(floor(log10(CAST(amount_rub AS DOUBLE)) + 1e-12) AS INTEGER) AS bucket
  FROM ok_rub WHERE amount_rub > 0
),
g AS (SELECT channel, bucket, count(*) AS n, CAST(sum(amount_rub) AS DECIMAL(22,2)) AS sum_rub FROM b GROUP BY 1, 2)
SELECT channel, bucket, n, sum_rub, CAST(n AS DOUBLE) / sum(n) OVER (PARTITION BY channel) AS share_n FROM g
"""
