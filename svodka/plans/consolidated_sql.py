"""Reference SQL (DuckDB dialect) for the reports on consolidated parties."""

from __future__ import annotations

from svodka.plans.parties_sql import CHANGES_CTE, CLEAN_CTE, SNAP_CTE
from svodka.plans.payments_sql import RUB_CTE, utc_month

TURNOVER_BY_PAYER_CITY_SQL = f"""
WITH {RUB_CTE}, {CLEAN_CTE}, {CHANGES_CTE},
events AS (
  SELECT source_id, party_key, updated_at AS at, city, (version, 0, 0, updated_at, batch_id, coalesce(city, '')) AS place FROM clean
  UNION ALL
  SELECT source_id, party_key, changed_at, CASE WHEN op <> 'D' THEN city END, (version, 1, change_id, changed_at, 0, '')
  FROM ch WHERE op IN ('I', 'U', 'D')
),
placed AS (
  SELECT p.pay_id, max_by(struct_pack(city := e.city), e.place) AS event
  FROM ok_rub p JOIN events e ON p.source_id = e.source_id AND p.party_key = e.party_key AND e.at <= p.txn_time
  WHERE p.party_key <> '' GROUP BY p.pay_id
)
SELECT {utc_month('txn_time')} AS month, event.city AS city, count(*) AS n_payments,
       CAST(coalesce(sum(amount_rub), 0) AS DECIMAL(22,2)) AS turnover
FROM ok_rub LEFT JOIN placed USING (pay_id) GROUP BY 1, 2
"""

CONSOLIDATED_PARTY_TURNOVER_SQL = f"""
WITH RECURSIVE {RUB_CTE}, {SNAP_CTE},
tokens AS (
  SELECT (source_id, party_key) AS node, 't' || tax_no AS token FROM snap WHERE tax_no IS NOT NULL
  UNION SELECT (source_id, party_key), 'e' || email FROM snap WHERE email IS NOT NULL
),
reach AS (
  SELECT DISTINCT node AS start, node FROM tokens
  UNION SELECT r.start, b.node FROM reach r JOIN tokens a ON a.node = r.node JOIN tokens b ON a.token = b.token
),
first_of AS (SELECT start AS node, min(node) AS first FROM reach GROUP BY start),
paid AS (
  SELECT o.*, nullif(o.party_key, '') AS payer, coalesce(f.first, (o.source_id, o.party_key)) AS first
  FROM ok_rub o LEFT JOIN first_of f ON f.node = (o.source_id, o.party_key)
)
SELECT CASE WHEN payer IS NOT NULL THEN first[1] || ':' || first[2] END AS party_id,
       count(DISTINCT CASE WHEN payer IS NOT NULL THEN (source_id, payer) END) AS n_keys, count(DISTINCT source_id) AS n_sources,
       count(*) AS n_payments, CAST(coalesce(sum(amount_rub), 0) AS DECIMAL(22,2)) AS turnover,
       min(txn_time) AS first_txn, max(txn_time) AS last_txn
FROM paid GROUP BY 1
"""

_CLOSE = f"timezone('UTC', CAST({utc_month('txn_time')} + INTERVAL 1 MONTH AS TIMESTAMP))"
_LINES_BEFORE_CLOSE = f"(SELECT * FROM payments WHERE received_at < {_CLOSE})"

_REPORTED_CTE = (RUB_CTE.replace("FROM payments", f"FROM {_LINES_BEFORE_CLOSE}")
                 .replace("cur AS", "known AS").replace("FROM cur)", "FROM known)").replace("cur_rub", "known_rub")
                 .replace("ok_rub", "known_ok").replace("rates", "known_rates").replace("fx_known_rates", "fx_rates"))

MONTH_CLOSE_RESTATEMENT_SQL = f"""
WITH {RUB_CTE}, {_REPORTED_CTE},
months AS (SELECT DISTINCT source_id, {utc_month('txn_time')} AS month FROM payments),
reported AS (SELECT source_id, {utc_month('txn_time')} AS month, sum(amount_rub) AS reported FROM known_ok GROUP BY 1, 2),
final AS (
  SELECT source_id, {utc_month('txn_time')} AS month, sum(amount_rub) AS final_turnover,
         sum(amount_rub) FILTER (pay_id NOT IN (SELECT pay_id FROM known)) AS late,
         count(*) FILTER (pay_id NOT IN (SELECT pay_id FROM known)) AS n_late
  FROM ok_rub GROUP BY 1, 2
)
SELECT source_id, month, CAST(coalesce(reported, 0) AS DECIMAL(22,2)) AS reported, CAST(coalesce(late, 0) AS DECIMAL(22,2)) AS late,
       CAST(coalesce(final_turnover, 0) - coalesce(reported, 0) - coalesce(late, 0) AS DECIMAL(22,2)) AS revised,
       CAST(coalesce(final_turnover, 0) AS DECIMAL(22,2)) AS final_turnover, coalesce(n_late, 0) AS n_late
FROM months LEFT JOIN final USING (source_id, month) LEFT JOIN reported USING (source_id, month)
"""
