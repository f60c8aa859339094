"""Reference SQL (DuckDB dialect) for per-party activity and quality jobs."""

from __future__ import annotations

from svodka.plans.payments_sql import CURRENT_CTE, RUB_CTE, utc_date, utc_month

OK_PARTY = "status = 'ok' AND party_key IS NOT NULL AND party_key <> ''"

DAILY_ACTIVE_PARTIES_SQL = f"""
WITH {CURRENT_CTE}
SELECT source_id, {utc_date('txn_time')} AS day, count(DISTINCT party_key) AS active_parties, count(*) AS n_payments
FROM cur WHERE {OK_PARTY} GROUP BY 1, 2
"""

PARTY_PAYMENT_SPAN_SQL = f"""
WITH {CURRENT_CTE}
SELECT source_id, party_key,
       min(txn_time) AS first_time, arg_min(pay_id, (txn_time, pay_id)) AS first_id,
       max(txn_time) AS last_time, arg_max(pay_id, (txn_time, pay_id)) AS last_id,
       count(*) AS n_payments, count(DISTINCT {utc_date('txn_time')}) AS active_days
FROM cur WHERE {OK_PARTY} GROUP BY 1, 2
"""

PARTY_RUNNING_BALANCE_SQL = f"""
WITH {RUB_CTE}
SELECT pay_id, source_id, party_key, txn_time, amount_rub,
       CAST(sum(amount_rub) OVER w AS DECIMAL(24,2)) AS running_rub, row_number() OVER w AS seq
FROM ok_rub WHERE party_key IS NOT NULL AND party_key <> '' AND amount_rub IS NOT NULL
WINDOW w AS (PARTITION BY source_id, party_key ORDER BY txn_time, pay_id
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

PARTY_ACTIVITY_SESSIONS_SQL = f"""
WITH {CURRENT_CTE},
p AS (SELECT source_id, party_key, txn_time FROM cur WHERE party_key IS NOT NULL AND party_key <> ''),
f AS (
  SELECT *, CASE WHEN lag(txn_time) OVER w IS NULL OR txn_time - lag(txn_time) OVER w > INTERVAL 30 MINUTE
                 THEN 1 ELSE 0 END AS new_s
  FROM p WINDOW w AS (PARTITION BY source_id, party_key ORDER BY txn_time)
),
s AS (SELECT *, sum(new_s) OVER (PARTITION BY source_id, party_key ORDER BY txn_time
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM f)
SELECT source_id, party_key, min(txn_time) AS session_start, max(txn_time) AS session_end, count(*) AS n_payments
FROM s GROUP BY source_id, party_key, sid
"""

RAPID_REPEAT_PAYMENTS_SQL = f"""
WITH {CURRENT_CTE},
p AS (SELECT * FROM cur WHERE {OK_PARTY} AND amount IS NOT NULL)
SELECT a.pay_id AS first_id, b.pay_id AS second_id, a.source_id, a.party_key, a.amount,
       CAST(epoch_us(b.txn_time) - epoch_us(a.txn_time) AS DOUBLE) / 1000000 AS gap_seconds
FROM p a JOIN p b
  ON a.source_id = b.source_id AND a.party_key = b.party_key AND a.amount = b.amount
 AND a.currency IS NOT DISTINCT FROM b.currency AND a.pay_id <> b.pay_id
WHERE epoch_us(b.txn_time) - epoch_us(a.txn_time) BETWEEN 0 AND 120000000
  AND (b.txn_time > a.txn_time OR a.pay_id < b.pay_id)
"""

REFUND_MATCHING_SQL = f"""
WITH {CURRENT_CTE},
r AS (SELECT * FROM cur WHERE ref_pay_id IS NOT NULL),
t AS (SELECT ref_pay_id, sum(abs(amount)) AS refunded FROM r GROUP BY 1)
SELECT r.pay_id AS refund_id, r.ref_pay_id AS original_id, o.pay_id IS NOT NULL AS found,
       CASE WHEN o.pay_id IS NOT NULL THEN CAST(epoch_us(r.txn_time) - epoch_us(o.txn_time) AS DOUBLE) / 86400000000 END AS days_after,
       coalesce(o.pay_id IS NOT NULL AND epoch_us(r.txn_time) - epoch_us(o.txn_time) > 0
                AND epoch_us(r.txn_time) - epoch_us(o.txn_time) <= 30 * 86400000000, false) AS in_window,
       coalesce(o.pay_id IS NOT NULL AND t.refunded > o.amount, false) AS over_refund,
       coalesce(o.pay_id IS NOT NULL AND r.source_id = o.source_id AND r.party_key = o.party_key, false) AS same_party
FROM r LEFT JOIN cur o ON o.pay_id = r.ref_pay_id LEFT JOIN t ON t.ref_pay_id = r.ref_pay_id
"""

VALIDATE_PAYMENTS_SQL = """
WITH l AS (SELECT DISTINCT * FROM payments),
a AS (SELECT source_id FROM source_systems WHERE active)
SELECT pay_id, rev, list_filter([
  CASE WHEN amount IS NULL THEN 'amount_null' END,
  CASE WHEN amount = 0 THEN 'amount_zero' END,
  CASE WHEN ext_party_id IS NULL OR trim(ext_party_id) = '' THEN 'party_missing' END,
  CASE WHEN currency IS NULL THEN 'currency_missing' END,
  CASE WHEN upper(trim(currency)) NOT IN ('RUB', 'USD', 'EUR', 'CNY', 'KZT', 'BYN', 'TRY') THEN 'currency_unknown' END,
  CASE WHEN lower(trim(status)) NOT IN ('ok', 'declined', 'pending', 'reversed') THEN 'status_unknown' END,
  CASE WHEN received_at < txn_time THEN 'received_before_txn' END,
  CASE WHEN received_at > txn_time + INTERVAL 24 HOUR THEN 'late' END,
  CASE WHEN txn_time < TIMESTAMPTZ '2025-01-01 00:00:00+00' OR txn_time >= TIMESTAMPTZ '2026-07-01 00:00:00+00'
       THEN 'out_of_span' END,
  CASE WHEN source_id NOT IN (SELECT source_id FROM a) THEN 'source_unknown' END,
  CASE WHEN (ref_pay_id IS NOT NULL AND amount >= 0) OR (ref_pay_id IS NULL AND amount < 0) THEN 'refund_sign' END
], lambda x: x IS NOT NULL) AS failed
FROM l
"""

LATE_ARRIVAL_REPORT_SQL = f"""
WITH l AS (SELECT DISTINCT pay_id, rev, source_id, txn_time, received_at FROM payments),
b AS (
  SELECT source_id, {utc_month('txn_time')} AS month, epoch_us(received_at) - epoch_us(txn_time) AS lag_us FROM l
)
SELECT source_id, month,
       CASE WHEN lag_us < 0 THEN 'early' WHEN lag_us < 3600000000 THEN 'under_1h'
            WHEN lag_us < 86400000000 THEN '1h_1d' WHEN lag_us < 604800000000 THEN '1d_7d' ELSE 'over_7d' END AS bucket,
       count(*) AS lines, max(lag_us) / 3600000000.0 AS max_lag_hours
FROM b GROUP BY 1, 2, 3
"""

DUPLICATE_LINE_REPORT_SQL = """
WITH p2 AS (SELECT *, count(*) AS c FROM payments GROUP BY ALL),
r2 AS (SELECT *, count(*) AS c FROM party_records GROUP BY ALL),
f2 AS (SELECT *, count(*) AS c FROM fx_rates GROUP BY ALL)
SELECT 'payments' AS table_name, source_id, CAST(sum(c) AS BIGINT) AS lines, count(*) AS distinct_lines,
       CAST(sum(c) - count(*) AS BIGINT) AS extra_copies, max(c) AS max_copies FROM p2 GROUP BY source_id
UNION ALL
SELECT 'party_records', source_id, CAST(sum(c) AS BIGINT), count(*), CAST(sum(c) - count(*) AS BIGINT), max(c)
FROM r2 GROUP BY source_id
UNION ALL
SELECT 'fx_rates', CAST(NULL AS INTEGER), CAST(sum(c) AS BIGINT), count(*), CAST(sum(c) - count(*) AS BIGINT), max(c)
FROM f2
"""

BATCH_CONTROL_TOTALS_SQL = """
WITH landed AS (
  SELECT batch_id, 'payments' AS target, count(*) AS n, sum(amount) AS amt FROM payments GROUP BY 1
  UNION ALL SELECT batch_id, 'party_records', count(*), NULL FROM party_records GROUP BY 1
  UNION ALL SELECT batch_id, 'party_changes', count(*), NULL FROM party_changes GROUP BY 1
),
j AS (
  SELECT b.batch_id, b.source_id, b.target, b.declared_rows, CAST(coalesce(l.n, 0) AS BIGINT) AS landed_rows,
         b.declared_amount,
         CASE WHEN b.target = 'payments' THEN CAST(coalesce(l.amt, 0) AS DECIMAL(18,2)) END AS landed_amount,
         b.status
  FROM load_batches b LEFT JOIN landed l ON l.batch_id = b.batch_id AND l.target = b.target
),
k AS (
  SELECT *, CASE WHEN declared_rows IS NOT NULL THEN declared_rows = landed_rows END AS rows_ok,
         CASE WHEN declared_amount IS NOT NULL AND landed_amount IS NOT NULL THEN declared_amount = landed_amount END
           AS amount_ok
  FROM j
)
SELECT batch_id, source_id, target, declared_rows, landed_rows, declared_amount, landed_amount, rows_ok, amount_ok,
       CASE WHEN lower(trim(status)) = 'failed' THEN 'failed'
            WHEN rows_ok = false OR amount_ok = false THEN 'mismatch'
            WHEN rows_ok IS NULL THEN 'unchecked' ELSE 'ok' END AS state
FROM k
"""

COHORT_RETENTION_SQL = f"""
WITH {CURRENT_CTE},
pm AS (SELECT DISTINCT source_id, party_key, {utc_month('txn_time')} AS month FROM cur WHERE {OK_PARTY}),
f AS (SELECT source_id, party_key, min(month) AS cohort FROM pm GROUP BY 1, 2),
sz AS (SELECT cohort, count(*) AS cohort_size FROM f GROUP BY 1),
act AS (
  SELECT f.cohort, CAST(datediff('month', f.cohort, pm.month) AS INTEGER) AS months_after, count(*) AS active
  FROM pm JOIN f USING (source_id, party_key) GROUP BY 1, 2
),
grid AS (
  SELECT cohort, cohort_size, CAST(unnest(range(0, datediff('month', cohort, last) + 1)) AS INTEGER) AS months_after
  FROM sz, (SELECT max(month) AS last FROM pm)
)
SELECT g.cohort, g.months_after, g.cohort_size, CAST(coalesce(a.active, 0) AS BIGINT) AS active,
       CAST(coalesce(a.active, 0) AS DOUBLE) / g.cohort_size AS share
FROM grid g LEFT JOIN act a USING (cohort, months_after)
"""

