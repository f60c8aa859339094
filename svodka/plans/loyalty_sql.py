"""Reference SQL (DuckDB dialect) for the funnel, for payers' lives and for what was known about parties."""

from __future__ import annotations

from svodka.plans.activity_sql import OK_PARTY
from svodka.plans.parties_sql import city_sql, phone_sql
from svodka.plans.payments_sql import CURRENT_CTE, party_key_sql

EVENT_FUNNEL_SQL = """
WITH e AS (SELECT DISTINCT * FROM events WHERE ts IS NOT NULL AND user_id IS NOT NULL AND event_type IS NOT NULL),
v AS (SELECT row_number() OVER () AS id, user_id, ts FROM e WHERE event_type = 'view'),
c AS (SELECT v.id, c.ts FROM v JOIN e c ON c.user_id = v.user_id AND c.event_type = 'click'
      AND c.ts > v.ts AND c.ts <= v.ts + INTERVAL 24 HOUR),
b AS (SELECT v.id, min(p.ts) AS ts FROM v JOIN c ON c.id = v.id
      JOIN e p ON p.user_id = v.user_id AND p.event_type = 'purchase' AND p.ts > c.ts AND p.ts <= v.ts + INTERVAL 24 HOUR GROUP BY v.id)
SELECT CAST(v.ts AS DATE) AS day, count(*) AS views, count(*) FILTER (WHERE v.id IN (SELECT id FROM c)) AS clicked,
       count(b.id) AS bought, count(DISTINCT v.user_id) FILTER (WHERE b.id IS NOT NULL) AS buyers,
       avg(CAST(epoch_us(b.ts) - epoch_us(v.ts) AS DOUBLE) / 3600000000) AS avg_hours
FROM v LEFT JOIN b ON b.id = v.id GROUP BY 1
"""

PAYER_SURVIVAL_CURVES_SQL = f"""
WITH {CURRENT_CTE},
life AS (SELECT source_id, party_key, CAST((epoch_us(max(txn_time)) - epoch_us(min(txn_time))) // 86400000000 AS INTEGER) AS days,
                max(txn_time) < TIMESTAMPTZ '2026-07-01 00:00:00+00' - INTERVAL 90 DAY AS lapsed
         FROM cur WHERE {OK_PARTY} GROUP BY 1, 2),
step AS (SELECT s.source_id, s.days, count(*) AS at_risk, count(*) FILTER (WHERE l.lapsed AND l.days = s.days) AS lapsed
         FROM (SELECT DISTINCT source_id, days FROM life WHERE lapsed) s JOIN life l ON l.source_id = s.source_id AND l.days >= s.days
         GROUP BY 1, 2)
SELECT source_id, days, at_risk, lapsed,
       product(1 - lapsed / at_risk) OVER (PARTITION BY source_id ORDER BY days) AS survival
FROM step
"""

_LINE = f"l.source_id, {party_key_sql('ext_id')} AS party_key, {city_sql('city')} AS city, {phone_sql('phone')} AS phone, version"

PARTY_STATE_AS_KNOWN_SQL = f"""
WITH line AS (
  SELECT {_LINE}, -1 AS change_id, updated_at AS t, l.batch_id, false AS gone, coalesce(b.landed_at, updated_at) AS k
  FROM party_records l LEFT JOIN load_batches b USING (batch_id)
  UNION ALL
  SELECT {_LINE}, change_id, changed_at, l.batch_id, upper(trim(op)) = 'D', coalesce(b.landed_at, changed_at)
  FROM party_changes l LEFT JOIN load_batches b USING (batch_id) WHERE upper(trim(op)) IN ('I', 'U', 'D')
),
xs AS (SELECT DISTINCT source_id, party_key, t AS x FROM line),
ks AS (SELECT *, row_number() OVER w AS i, lead(k) OVER w AS next_k FROM (SELECT DISTINCT source_id, party_key, k FROM line)
       WINDOW w AS (PARTITION BY source_id, party_key ORDER BY k)),
cell AS (
  SELECT xs.source_id, xs.party_key, x, i, arg_max(CASE WHEN gone THEN 'gone' WHEN NOT gone THEN coalesce(city, chr(1)) || chr(2) || coalesce(phone, chr(1)) END,
         (version, change_id, t, batch_id, coalesce(city, ''), coalesce(phone, ''))) AS state
  FROM xs JOIN ks USING (source_id, party_key) LEFT JOIN line
    ON line.source_id = xs.source_id AND line.party_key = xs.party_key AND line.t <= x AND line.k <= ks.k
  GROUP BY ALL
),
run AS (SELECT * FROM (SELECT *, lag(state) OVER w AS before FROM cell WINDOW w AS (PARTITION BY source_id, party_key, i ORDER BY x))
        WHERE state IS DISTINCT FROM before),
span AS (SELECT source_id, party_key, i, state, x AS valid_from, lead(x) OVER (PARTITION BY source_id, party_key, i ORDER BY x) AS valid_to FROM run),
island AS (SELECT *, i - row_number() OVER (PARTITION BY source_id, party_key, state, valid_from, valid_to ORDER BY i) AS g
           FROM span WHERE state IS NOT NULL AND state <> 'gone'),
period AS (SELECT source_id, party_key, state, valid_from, valid_to, min(i) AS first_i, max(i) AS last_i FROM island GROUP BY source_id, party_key, state, valid_from, valid_to, g)
SELECT p.source_id, p.party_key, nullif(split_part(state, chr(2), 1), chr(1)) AS city, nullif(split_part(state, chr(2), 2), chr(1)) AS phone,
       valid_from, valid_to, a.k AS known_from, b.next_k AS known_to
FROM period p JOIN ks a ON a.source_id = p.source_id AND a.party_key = p.party_key AND a.i = first_i
JOIN ks b ON b.source_id = p.source_id AND b.party_key = p.party_key AND b.i = last_i
"""
