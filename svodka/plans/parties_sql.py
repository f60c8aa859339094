"""Reference SQL (DuckDB dialect) for the party master-data jobs."""

from __future__ import annotations

from svodka.functions.clean import ORG_FORMS, TRANSLIT
from svodka.plans.payments_sql import CURRENT_CTE, party_key_sql, utc_month


def name_sql(c: str) -> str:
    v = f"replace(nfc_normalize({c}), chr(160), ' ')"
    v = f"lower(trim(regexp_replace({v}, '\\s+', ' ', 'g')))"
    return f"regexp_replace(replace({v}, 'ё', 'е'), '[«»\"]', '', 'g')"


def tax_sql(c: str) -> str:
    d = f"regexp_replace({c}, '[^0-9]', '', 'g')"
    return f"(CASE WHEN length({d}) IN (10, 12) AND NOT regexp_full_match({d}, '0+') THEN {d} END)"


def email_sql(c: str) -> str:
    return f"nullif(lower(trim({c})), '')"


def phone_sql(c: str) -> str:
    d = f"regexp_replace({c}, '[^0-9]', '', 'g')"
    d = f"(CASE WHEN length({d}) = 11 AND left({d}, 1) IN ('7', '8') THEN substr({d}, 2) ELSE {d} END)"
    return f"(CASE WHEN length({d}) = 10 THEN {d} END)"


def city_sql(c: str) -> str:
    v = f"replace(lower(regexp_replace(trim({c}), '^г\\. ', '')), 'ё', 'е')"
    return f"(CASE WHEN trim({v}) <> '' THEN {v} END)"


def kind_sql(c: str) -> str:
    return f"(CASE WHEN lower(trim({c})) IN ('person', 'org') THEN lower(trim({c})) END)"


def _balance_body(c: str) -> str:
    return f"replace(regexp_replace({c}, '[ ' || chr(160) || ']', '', 'g'), ',', '.')"


def balance_sql(c: str) -> str:
    b = _balance_body(c)
    expo = f"regexp_full_match({b}, '[-+]?([0-9]+\\.?[0-9]*|\\.[0-9]+)[eE][-+]?[0-9]+')"
    return (f"(CASE WHEN {b} = '' THEN NULL ELSE coalesce(TRY_CAST({b} AS DECIMAL(18,2)), "
            f"CASE WHEN {expo} THEN CAST(TRY_CAST({b} AS DOUBLE) AS DECIMAL(18,2)) END) END)")


def bad_balance_sql(c: str) -> str:
    return f"coalesce({_balance_body(c)} <> '' AND {balance_sql(c)} IS NULL, false)"


def compare_name_sql(c: str) -> str:
    v = c
    for src, dst in TRANSLIT.items():
        v = f"replace({v}, '{src}', '{dst}')"
    # twice, as two forms in a row share the space between them
    forms = "|".join(ORG_FORMS)
    for _ in range(2):
        v = f"regexp_replace({v}, '(^|[^\\p{{L}}\\p{{N}}])({forms})([^\\p{{L}}\\p{{N}}]|$)', '\\1 \\3', 'g')"
    v = f"regexp_replace({v}, '[^\\p{{L}}\\p{{N}} ]', ' ', 'g')"
    return f"trim(regexp_replace({v}, ' +', ' ', 'g'))"


CLEAN_CTE = f"""
clean AS (
  SELECT batch_id, source_id, {party_key_sql('ext_id')} AS party_key, {kind_sql('kind')} AS kind,
         {name_sql('full_name')} AS full_name, {tax_sql('tax_no')} AS tax_no, {email_sql('email')} AS email,
         {phone_sql('phone')} AS phone, {city_sql('city')} AS city, {balance_sql('balance_text')} AS balance,
         {bad_balance_sql('balance_text')} AS bad_balance, version, updated_at
  FROM (SELECT DISTINCT * FROM party_records)
)"""

SNAP_CTE = CLEAN_CTE + """,
nv AS (SELECT source_id, party_key, count(DISTINCT version) AS n_versions FROM clean GROUP BY 1, 2),
snap AS (
  SELECT c.source_id, c.party_key, c.kind, c.full_name, c.tax_no, c.email, c.phone, c.city, c.balance,
         c.version, c.updated_at, nv.n_versions
  FROM clean c JOIN nv USING (source_id, party_key)
  QUALIFY row_number() OVER (PARTITION BY c.source_id, c.party_key
                             ORDER BY c.version DESC, c.updated_at DESC, c.batch_id DESC) = 1
)"""

CHANGES_CTE = f"""
ch AS (
  SELECT change_id, source_id, {party_key_sql('ext_id')} AS party_key, version, upper(trim(op)) AS op,
         changed_at, {name_sql('full_name')} AS full_name, {email_sql('email')} AS email,
         {phone_sql('phone')} AS phone, {city_sql('city')} AS city, CAST(balance AS DECIMAL(18,2)) AS balance
  FROM party_changes WHERE upper(trim(op)) IN ('I', 'U', 'D')
)"""

APPLIED_CTE = SNAP_CTE + "," + CHANGES_CTE + """,
cand AS (
  SELECT source_id, party_key, full_name, email, phone, city, balance, version, 0 AS src,
         CAST(NULL AS BIGINT) AS cid, 'T' AS op FROM snap
  UNION ALL
  SELECT source_id, party_key, full_name, email, phone, city, balance, version, 1, change_id, op FROM ch
),
win AS (
  SELECT * FROM cand
  QUALIFY row_number() OVER (PARTITION BY source_id, party_key ORDER BY version DESC, src DESC, cid DESC) = 1
),
applied AS (
  SELECT w.source_id, w.party_key, s.kind, s.tax_no, w.full_name, w.email, w.phone, w.city, w.balance,
         w.version, (w.src = 1) AS from_change
  FROM win w LEFT JOIN snap s ON s.source_id = w.source_id AND s.party_key = w.party_key
  WHERE w.op <> 'D'
)"""

CLEAN_PARTY_RECORDS_SQL = f"""
WITH {CLEAN_CTE}
SELECT * FROM clean
"""

PARTY_SNAPSHOT_SQL = f"""
WITH {SNAP_CTE}
SELECT * FROM snap
"""

APPLY_PARTY_CHANGES_SQL = f"""
WITH {APPLIED_CTE}
SELECT * FROM applied
"""

_CMP = ("balance", "city", "email", "full_name", "phone")
_DIFFS = ", ".join(f"CASE WHEN l.{c} IS NOT DISTINCT FROM r.{c} THEN NULL ELSE '{c}' END" for c in _CMP)

RECONCILE_PARTY_STATE_SQL = f"""
WITH {APPLIED_CTE},
j AS (
  SELECT coalesce(l.source_id, r.source_id) AS source_id, coalesce(l.party_key, r.party_key) AS party_key,
         l.party_key IS NOT NULL AS in_l, r.party_key IS NOT NULL AS in_r,
         list_filter([{_DIFFS}], lambda x: x IS NOT NULL) AS diffs
  FROM snap l FULL OUTER JOIN applied r ON l.source_id = r.source_id AND l.party_key = r.party_key
)
SELECT source_id, party_key,
       CASE WHEN NOT in_l THEN 'added' WHEN NOT in_r THEN 'removed'
            WHEN len(diffs) > 0 THEN 'changed' ELSE 'same' END AS state,
       CASE WHEN in_l AND in_r THEN diffs ELSE CAST([] AS VARCHAR[]) END AS changed_cols
FROM j
"""

CHANGE_FEED_HEALTH_SQL = f"""
WITH c AS (
  SELECT change_id, source_id, {party_key_sql('ext_id')} AS party_key, version, upper(trim(op)) AS op,
         {utc_month('changed_at')} AS month
  FROM party_changes
),
r AS (SELECT source_id, {party_key_sql('ext_id')} AS party_key, max(version) AS rec_max FROM party_records GROUP BY 1, 2),
f AS (
  SELECT c.*, r.rec_max,
         (SELECT max(c2.version) FROM c c2 WHERE c2.source_id = c.source_id AND c2.party_key = c.party_key
                                         AND c2.change_id < c.change_id) AS prev_max,
         (SELECT count(*) FROM c c3 WHERE c3.source_id = c.source_id AND c3.party_key = c.party_key
                                      AND c3.version = c.version) AS same_version
  FROM c LEFT JOIN r ON r.source_id = c.source_id AND r.party_key = c.party_key
)
SELECT source_id, month,
       count(*) FILTER (WHERE op = 'I') AS inserts, count(*) FILTER (WHERE op = 'U') AS updates,
       count(*) FILTER (WHERE op = 'D') AS deletes,
       count(*) FILTER (WHERE greatest(prev_max, rec_max) IS NOT NULL AND version <= greatest(prev_max, rec_max)) AS stale,
       count(*) FILTER (WHERE same_version > 1) AS tied,
       count(*) FILTER (WHERE rec_max IS NULL) AS orphan
FROM f GROUP BY source_id, month
"""

SILENT_PARTIES_SQL = f"""
WITH r AS (SELECT source_id, {party_key_sql('ext_id')} AS party_key, version, updated_at FROM party_records),
latest AS (
  SELECT * FROM r QUALIFY row_number() OVER (PARTITION BY source_id, party_key ORDER BY version DESC, updated_at DESC) = 1
),
p AS (SELECT DISTINCT source_id, {party_key_sql('ext_party_id')} AS party_key FROM payments)
SELECT l.source_id, l.party_key, l.version, l.updated_at FROM latest l
WHERE l.source_id IN (SELECT source_id FROM payments)
  AND NOT EXISTS (SELECT 1 FROM p WHERE p.source_id = l.source_id AND p.party_key = l.party_key)
"""

SOURCE_OVERLAP_SQL = f"""
WITH t AS (SELECT DISTINCT source_id, {tax_sql('tax_no')} AS tax_no FROM party_records),
s AS (SELECT DISTINCT source_id FROM party_records),
sets AS (SELECT source_id, tax_no FROM t WHERE tax_no IS NOT NULL),
pairs AS (SELECT a.source_id AS source_a, b.source_id AS source_b FROM s a JOIN s b ON a.source_id < b.source_id),
m AS (
  SELECT p.source_a, p.source_b,
         (SELECT count(*) FROM sets x JOIN sets y ON x.tax_no = y.tax_no
           WHERE x.source_id = p.source_a AND y.source_id = p.source_b) AS both_n,
         (SELECT count(*) FROM sets x WHERE x.source_id = p.source_a) AS na,
         (SELECT count(*) FROM sets y WHERE y.source_id = p.source_b) AS nb
  FROM pairs p
)
SELECT source_a, source_b, both_n AS both, na - both_n AS only_a, nb - both_n AS only_b,
       CASE WHEN na + nb - both_n > 0 THEN CAST(both_n AS DOUBLE) / (na + nb - both_n) END AS jaccard
FROM m
"""

CROSS_SOURCE_CONFLICTS_SQL = f"""
WITH {SNAP_CTE},
n AS (SELECT tax_no, source_id, city, {compare_name_sql('full_name')} AS cname FROM snap WHERE tax_no IS NOT NULL),
g AS (
  SELECT tax_no, count(*) AS n_records, count(DISTINCT cname) AS n_names, count(DISTINCT city) AS n_cities,
         list_sort(list_distinct(list(source_id))) AS sources
  FROM n GROUP BY tax_no
)
SELECT tax_no, n_records, n_names, n_cities, sources FROM g
WHERE len(sources) >= 2 AND (n_names > 1 OR n_cities > 1)
"""

PARTY_MATCH_CANDIDATES_SQL = f"""
WITH {SNAP_CTE},
pairs AS (
  SELECT DISTINCT a.source_id AS source_a, a.party_key AS key_a, b.source_id AS source_b, b.party_key AS key_b
  FROM snap a JOIN snap b
    ON ((a.tax_no = b.tax_no) OR (a.email = b.email)) AND a.source_id < b.source_id
)
SELECT p.source_a, p.key_a, p.source_b, p.key_b,
       coalesce(a.tax_no = b.tax_no, false) AS same_tax, coalesce(a.email = b.email, false) AS same_email,
       coalesce(a.phone = b.phone, false) AS same_phone, coalesce(a.full_name = b.full_name, false) AS name_equal
FROM pairs p
JOIN snap a ON a.source_id = p.source_a AND a.party_key = p.key_a
JOIN snap b ON b.source_id = p.source_b AND b.party_key = p.key_b
"""

ORPHAN_PAYMENTS_SQL = f"""
WITH {CURRENT_CTE},
k AS (SELECT DISTINCT source_id, {party_key_sql('ext_id')} AS party_key FROM party_records)
SELECT c.pay_id, c.source_id, c.party_key,
       CASE WHEN c.party_key IS NULL OR c.party_key = '' THEN 'missing' ELSE 'unknown' END AS reason
FROM cur c
WHERE c.party_key IS NULL OR c.party_key = ''
   OR NOT EXISTS (SELECT 1 FROM k WHERE k.source_id = c.source_id AND k.party_key = c.party_key)
"""

ENRICH_PAYMENTS_SQL = f"""
WITH {CURRENT_CTE}, {SNAP_CTE}
SELECT c.pay_id, c.source_id, c.party_key, c.txn_time, c.amount, c.currency, c.status,
       s.code, s.kind, s.region_name, p.kind AS party_kind, p.city
FROM cur c
LEFT JOIN source_systems s ON s.source_id = c.source_id
LEFT JOIN snap p ON p.source_id = c.source_id AND p.party_key = c.party_key
"""
