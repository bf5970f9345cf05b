"""Independent SQL statements of what the warehouse queries return, for DuckDB.

Each constant is one query over the five raw tables registered as views
named payments, users, merchants, currencies and currency_rates. They are
written as plain SQL from the table definitions, independently of the Spark
code, and the test suite compares every Spark query with its statement.

Building blocks are common table expressions; a query's statement is
``WITH`` + the blocks it needs + its final ``SELECT``.
"""

from __future__ import annotations

# -- building blocks -------------------------------------------------------------------------

_TS = r"CASE WHEN regexp_full_match({c}, '\d{{4}}-\d{{2}}-\d{{2}}[ T]\d{{2}}:\d{{2}}:\d{{2}}') THEN try_strptime(replace({c}, 'T', ' '), '%Y-%m-%d %H:%M:%S') END"
_DEC = r"CASE WHEN regexp_full_match(trim({c}), '[+-]?(\d+(\.\d*)?|\.\d+)') THEN try_cast(round(try_cast(trim({c}) AS DECIMAL(38,10)), {s}) AS DECIMAL(18,{s})) END"


def _ts(c: str) -> str:
    return _TS.format(c=c)


def _dec(c: str, s: int) -> str:
    return _DEC.format(c=c, s=s)


SILVER_PAYMENTS_CTE = f"""
typed_payments AS (
  SELECT *, {_ts('created_at')} AS _created, {_ts('paid_at')} AS _paid FROM payments
),
ranked_payments AS (
  SELECT *, row_number() OVER (
    PARTITION BY payment_id
    ORDER BY _created ASC NULLS LAST, order_id ASC NULLS LAST, user_id ASC NULLS LAST,
             merchant_id ASC NULLS LAST, country_code ASC NULLS LAST, currency ASC NULLS LAST,
             amount ASC NULLS LAST, status ASC NULLS LAST, payment_method ASC NULLS LAST,
             created_at ASC NULLS LAST, paid_at ASC NULLS LAST) AS _rn
  FROM typed_payments
),
silver_payments AS (
  SELECT
    payment_id, order_id, user_id, merchant_id,
    CASE WHEN country_code IS NULL OR trim(country_code) = '' THEN 'ZZ' ELSE upper(trim(country_code)) END AS country_code,
    upper(trim(currency)) AS currency,
    coalesce({_dec('amount', 2)}, CAST(0 AS DECIMAL(18,2))) AS amount,
    coalesce(lower(trim(payment_method)), 'unknown') AS payment_method,
    CASE lower(trim(status))
      WHEN 'success' THEN 'success' WHEN 'pending' THEN 'pending'
      WHEN 'refunded' THEN 'refunded' WHEN 'refund' THEN 'refunded' WHEN 'chargeback' THEN 'refunded'
      ELSE 'failed' END AS status,
    status AS status_raw,
    (CASE lower(trim(status))
      WHEN 'success' THEN 'success' WHEN 'pending' THEN 'pending'
      WHEN 'refunded' THEN 'refunded' WHEN 'refund' THEN 'refunded' WHEN 'chargeback' THEN 'refunded'
      ELSE 'failed' END) IS DISTINCT FROM status AS status_normalized,
    _created AS created_at,
    CASE WHEN _paid < _created THEN _created ELSE _paid END AS paid_at,
    CASE WHEN _paid IS NULL THEN false ELSE _paid < _created END AS paid_at_corrected,
    country_code IS NULL OR trim(country_code) = '' AS country_filled,
    amount IS NULL AS amount_filled
  FROM ranked_payments WHERE _rn = 1
)"""

SILVER_USERS_CTE = f"""
silver_users AS (
  SELECT user_id,
    CASE WHEN country_code IS NULL OR trim(country_code) = '' THEN 'ZZ' ELSE upper(trim(country_code)) END AS country_code,
    coalesce(CASE WHEN regexp_full_match(trim(vip_level), '[+-]?\\d+') THEN try_cast(trim(vip_level) AS INTEGER) END, 0) AS vip_level,
    {_ts('registered_at')} AS registered_at,
    coalesce(lower(trim(is_active)) IN ('1', 'true'), false) AS is_active
  FROM users
)"""

SILVER_MERCHANTS_CTE = f"""
silver_merchants AS (
  SELECT merchant_id, merchant_name,
    CASE WHEN category IS NULL OR trim(category) = '' THEN 'unknown' ELSE lower(trim(category)) END AS category,
    CASE WHEN country_code IS NULL OR trim(country_code) = '' THEN 'ZZ' ELSE upper(trim(country_code)) END AS country_code,
    {_ts('created_at')} AS created_at,
    coalesce(lower(trim(is_active)) IN ('1', 'true'), false) AS is_active
  FROM merchants
)"""

SILVER_CURRENCIES_CTE = f"""
silver_currencies AS (
  SELECT upper(trim(currency_code)) AS currency_code, currency_name,
    {_dec('to_usd_rate', 6)} AS to_usd_rate, rate_strategy
  FROM currencies
)"""

SILVER_CURRENCY_RATES_CTE = r"""
silver_currency_rates AS (
  SELECT upper(trim(currency_code)) AS currency_code,
    CASE WHEN regexp_full_match(rate_date, '\d{4}-\d{2}-\d{2}') THEN try_cast(rate_date AS DATE) END AS rate_date,
    """ + _dec("to_usd_rate", 6) + """ AS to_usd_rate
  FROM currency_rates
)"""

SILVER_CTES = ",".join(
    [SILVER_PAYMENTS_CTE, SILVER_USERS_CTE, SILVER_MERCHANTS_CTE, SILVER_CURRENCIES_CTE, SILVER_CURRENCY_RATES_CTE]
)

GOLD_CTE = """
dim_user AS (
  SELECT row_number() OVER (ORDER BY user_id ASC NULLS LAST, country_code ASC NULLS LAST, vip_level ASC NULLS LAST,
                                     registered_at ASC NULLS LAST, is_active ASC NULLS LAST) AS user_key, *
  FROM silver_users
),
dim_merchant AS (
  SELECT row_number() OVER (ORDER BY merchant_id ASC NULLS LAST, merchant_name ASC NULLS LAST, category ASC NULLS LAST,
                                     country_code ASC NULLS LAST, created_at ASC NULLS LAST, is_active ASC NULLS LAST) AS merchant_key, *
  FROM silver_merchants
),
dim_currency AS (
  SELECT row_number() OVER (ORDER BY currency_code ASC NULLS LAST, currency_name ASC NULLS LAST, to_usd_rate ASC NULLS LAST) AS currency_key,
         currency_code, currency_name, to_usd_rate
  FROM silver_currencies
),
fct_unkeyed AS (
  SELECT p.payment_id, u.user_key, m.merchant_key,
    CAST(strftime(p.created_at, '%Y%m%d') AS INTEGER) AS date_key,
    c.currency_key, p.order_id, p.country_code, p.currency, p.amount,
    try_cast(round(CAST(p.amount AS DECIMAL(38,2)) * c.to_usd_rate, 2) AS DECIMAL(18,2)) AS amount_usd,
    p.status, p.payment_method, p.created_at, p.paid_at
  FROM silver_payments p
  LEFT JOIN dim_user u ON p.user_id = u.user_id
  LEFT JOIN dim_merchant m ON p.merchant_id = m.merchant_id
  LEFT JOIN dim_currency c ON p.currency = c.currency_code
),
fct_payments AS (
  SELECT row_number() OVER (ORDER BY payment_id ASC NULLS LAST, user_key ASC NULLS LAST, merchant_key ASC NULLS LAST) AS payment_key, *
  FROM fct_unkeyed
),
dim_date AS (
  SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key, CAST(d AS DATE) AS date_day,
    CAST(year(d) AS BIGINT) AS year, CAST(month(d) AS BIGINT) AS month, monthname(d) AS month_name,
    CAST(quarter(d) AS BIGINT) AS quarter, CAST(day(d) AS BIGINT) AS day_of_month,
    CAST(dayofweek(d) AS BIGINT) AS day_of_week, dayname(d) AS day_name,
    dayofweek(d) IN (0, 6) AS is_weekend, day(d) = 1 AS is_month_start,
    CAST(d AS DATE) = last_day(CAST(d AS DATE)) AS is_month_end
  FROM (SELECT min(CAST(created_at AS DATE)) AS lo, max(CAST(created_at AS DATE)) AS hi FROM silver_payments) b,
       generate_series(CAST(b.lo AS TIMESTAMP), CAST(b.hi AS TIMESTAMP), INTERVAL 1 DAY) AS g(d)
  WHERE b.lo IS NOT NULL
),
dim_currency_rate AS (
  SELECT currency_code, rate_date, to_usd_rate,
    lead(rate_date) OVER (PARTITION BY currency_code ORDER BY rate_date) AS next_rate_date
  FROM (SELECT currency_code, rate_date, max(to_usd_rate) AS to_usd_rate FROM silver_currency_rates
        WHERE currency_code IS NOT NULL AND rate_date IS NOT NULL GROUP BY 1, 2)
)"""

ALL_CTES = SILVER_CTES + "," + GOLD_CTE

_COUNTS = """count(*) AS total_payments,
    count(*) FILTER (WHERE status = 'success') AS success_payments,
    count(*) FILTER (WHERE status = 'failed') AS failed_payments,
    count(*) FILTER (WHERE status = 'refunded') AS refund_payments"""
_GMV = "CAST(round(sum(CASE WHEN status = 'success' THEN amount_usd ELSE 0 END), 2) AS DECIMAL(38,2))"
_REFUND = "CAST(round(sum(CASE WHEN status = 'refunded' THEN amount_usd ELSE 0 END), 2) AS DECIMAL(38,2))"


def _ratio(num: str, den: str, places: int = 4) -> str:
    return f"round(CAST({num} AS DOUBLE) / nullif(CAST({den} AS DOUBLE), 0), {places})"


MART_CTE = f"""
daily_payment_summary AS (
  SELECT date_day, country_code, currency, total_payments, success_payments, failed_payments, refund_payments,
    {_ratio('success_payments', 'total_payments')} AS success_rate,
    gmv_usd, refund_amount_usd, CAST(gmv_usd - refund_amount_usd AS DECIMAL(38,2)) AS net_gmv_usd
  FROM (SELECT CAST(created_at AS DATE) AS date_day, country_code, currency, {_COUNTS},
          {_GMV} AS gmv_usd, {_REFUND} AS refund_amount_usd
        FROM fct_payments GROUP BY 1, 2, 3)
),
daily_totals AS (
  SELECT CAST(created_at AS DATE) AS date_day, {_COUNTS}, {_GMV} AS gmv_usd
  FROM fct_payments GROUP BY 1
),
daily_kpi AS (
  SELECT date_day, total_payments, success_payments, failed_payments, refund_payments, gmv_usd,
    {_ratio('success_payments', 'total_payments')} AS success_rate,
    round(CAST(sum(gmv_usd) OVER w7 AS DOUBLE) / 7, 2) AS gmv_7d_avg,
    lag(gmv_usd, 1) OVER w AS gmv_prev_day,
    {_ratio('gmv_usd - lag(gmv_usd, 1) OVER w', 'lag(gmv_usd, 1) OVER w')} AS gmv_dod_pct,
    lag(gmv_usd, 7) OVER w AS gmv_prev_week,
    {_ratio('gmv_usd - lag(gmv_usd, 7) OVER w', 'lag(gmv_usd, 7) OVER w')} AS gmv_wow_pct
  FROM daily_totals
  WINDOW w AS (ORDER BY date_day ASC NULLS LAST),
         w7 AS (ORDER BY date_day ASC NULLS LAST ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
),
gmv_by_country AS (
  SELECT country_code, count(*) AS payments, {_GMV} AS gmv_usd, {_REFUND} AS refund_amount_usd,
    CAST({_GMV} - {_REFUND} AS DECIMAL(38,2)) AS net_gmv_usd
  FROM fct_payments GROUP BY 1
),
channel_failure_rate AS (
  SELECT payment_method, count(*) AS total_payments, count(*) FILTER (WHERE status = 'failed') AS failed_payments,
    {_ratio("count(*) FILTER (WHERE status = 'failed')", 'count(*)')} AS failure_rate
  FROM fct_payments GROUP BY 1
),
currency_rate_impact AS (
  SELECT 'fixed_latest' AS rate_strategy,
    CAST(round(sum(CAST(p.amount AS DECIMAL(38,2)) * c.to_usd_rate), 2) AS DECIMAL(38,2)) AS gmv_usd,
    count(*) AS success_payments
  FROM silver_payments p JOIN silver_currencies c ON p.currency = c.currency_code
  WHERE p.status = 'success' GROUP BY 1
  UNION ALL
  SELECT 'daily_rate', CAST(round(sum(CAST(p.amount AS DECIMAL(38,2)) * r.to_usd_rate), 2) AS DECIMAL(38,2)), count(*)
  FROM silver_payments p LEFT JOIN dim_currency_rate r
    ON p.currency = r.currency_code AND CAST(p.paid_at AS DATE) >= r.rate_date
   AND (r.next_rate_date IS NULL OR CAST(p.paid_at AS DATE) < r.next_rate_date)
  WHERE p.status = 'success' GROUP BY 1
),
data_quality_audit AS (
  SELECT bronze_rows, bronze_rows - ids AS duplicate_rows_removed, null_country_fixed, null_amount_filled,
    illegal_status_normalized, out_of_order_fixed, silver_rows,
    {_ratio('100 * (bronze_rows - ids)', 'bronze_rows', 3)} AS duplicate_rate_pct,
    {_ratio('100 * (null_country_fixed + null_amount_filled + illegal_status_normalized + out_of_order_fixed)', 'bronze_rows', 3)} AS dirty_rows_pct
  FROM (SELECT count(*) AS bronze_rows, count(DISTINCT payment_id) AS ids,
          count(*) FILTER (WHERE country_code IS NULL OR country_code = '') AS null_country_fixed,
          count(*) FILTER (WHERE amount IS NULL) AS null_amount_filled,
          count(*) FILTER (WHERE status IS NULL OR lower(trim(status)) NOT IN ('success', 'pending', 'failed', 'refunded')) AS illegal_status_normalized,
          count(*) FILTER (WHERE _paid < _created) AS out_of_order_fixed
        FROM typed_payments) a,
       (SELECT count(*) AS silver_rows FROM silver_payments) s
)"""

_WITH = "WITH " + ALL_CTES
_WITH_MARTS = "WITH " + ALL_CTES + "," + MART_CTE

# -- one statement per query ---------------------------------------------------------------

SILVER_PAYMENTS_SQL = "WITH " + SILVER_CTES + " SELECT * FROM silver_payments"
SILVER_USERS_SQL = "WITH " + SILVER_CTES + " SELECT * FROM silver_users"
SILVER_MERCHANTS_SQL = "WITH " + SILVER_CTES + " SELECT * FROM silver_merchants"
SILVER_CURRENCIES_SQL = "WITH " + SILVER_CTES + " SELECT * FROM silver_currencies"
SILVER_CURRENCY_RATES_SQL = "WITH " + SILVER_CTES + " SELECT * FROM silver_currency_rates"
DIM_USER_SQL = _WITH + " SELECT * FROM dim_user"
DIM_MERCHANT_SQL = _WITH + " SELECT * FROM dim_merchant"
DIM_CURRENCY_SQL = _WITH + " SELECT * FROM dim_currency"
DIM_DATE_SQL = _WITH + " SELECT * FROM dim_date"
FCT_PAYMENTS_SQL = _WITH + " SELECT * FROM fct_payments"
DIM_CURRENCY_RATE_SQL = _WITH + " SELECT * FROM dim_currency_rate"

FCT_PAYMENTS_DAILY_FX_SQL = _WITH + """
SELECT f.payment_key, f.payment_id, f.currency, f.amount, f.paid_at, r.rate_date, r.to_usd_rate AS daily_rate,
  try_cast(round(CAST(f.amount AS DECIMAL(38,2)) * r.to_usd_rate, 2) AS DECIMAL(18,2)) AS amount_usd_daily
FROM fct_payments f LEFT JOIN dim_currency_rate r
  ON f.currency = r.currency_code AND CAST(f.paid_at AS DATE) >= r.rate_date
 AND (r.next_rate_date IS NULL OR CAST(f.paid_at AS DATE) < r.next_rate_date)"""

DAILY_PAYMENT_SUMMARY_SQL = _WITH_MARTS + " SELECT * FROM daily_payment_summary"
DAILY_KPI_SQL = _WITH_MARTS + " SELECT * FROM daily_kpi"
PAYMENT_FUNNEL_SQL = _WITH + """
SELECT status, count(*) AS payments, CAST(round(sum(amount_usd), 2) AS DECIMAL(38,2)) AS amount_usd
FROM fct_payments GROUP BY 1"""
CHANNEL_FAILURE_RATE_SQL = _WITH_MARTS + " SELECT * FROM channel_failure_rate"
GMV_BY_COUNTRY_SQL = _WITH_MARTS + " SELECT * FROM gmv_by_country"
REFUND_RATE_BY_MERCHANT_CATEGORY_SQL = _WITH + f"""
SELECT m.category,
  count(*) FILTER (WHERE f.status = 'refunded') AS refund_payments,
  count(*) FILTER (WHERE f.status = 'success') AS success_payments,
  {_ratio("count(*) FILTER (WHERE f.status = 'refunded')", "count(*) FILTER (WHERE f.status = 'success')")} AS refund_rate,
  CAST(round(sum(CASE WHEN f.status = 'refunded' THEN f.amount_usd ELSE 0 END), 2) AS DECIMAL(38,2)) AS refund_amount_usd
FROM fct_payments f LEFT JOIN dim_merchant m ON f.merchant_key = m.merchant_key GROUP BY 1"""
VIP_GMV_SUMMARY_SQL = _WITH + f"""
SELECT u.vip_level, count(DISTINCT u.user_id) AS paying_users, count(*) AS payments,
  CAST(round(sum(CASE WHEN f.status = 'success' THEN f.amount_usd ELSE 0 END), 2) AS DECIMAL(38,2)) AS gmv_usd,
  {_ratio("sum(CASE WHEN f.status = 'success' THEN f.amount_usd ELSE 0 END)", 'count(DISTINCT u.user_id)', 2)} AS gmv_per_user
FROM fct_payments f LEFT JOIN dim_user u ON f.user_key = u.user_key GROUP BY 1"""
CURRENCY_RATE_IMPACT_SQL = _WITH_MARTS + " SELECT * FROM currency_rate_impact"
DATA_QUALITY_AUDIT_SQL = _WITH_MARTS + " SELECT * FROM data_quality_audit"

AVERAGE_ORDER_VALUE_SQL = _WITH + f"""
SELECT country_code, count(*) AS success_payments, CAST(round(sum(amount_usd), 2) AS DECIMAL(38,2)) AS gmv_usd,
  {_ratio('sum(amount_usd)', 'count(*)', 2)} AS avg_order_value
FROM fct_payments WHERE status = 'success' GROUP BY 1"""
DAILY_COUNTRY_GMV_SQL = _WITH_MARTS + """
SELECT date_day, country_code, CAST(sum(gmv_usd) AS DECIMAL(38,2)) AS gmv_usd FROM daily_payment_summary GROUP BY 1, 2"""
DAILY_COUNTRY_GMV_FROM_RAW_SQL = _WITH + f"""
SELECT CAST(created_at AS DATE) AS date_day, country_code, {_GMV} AS gmv_usd FROM fct_payments GROUP BY 1, 2"""
DAILY_COUNTRY_GMV_RAW_DAILY_RATE_SQL = _WITH + """
SELECT CAST(p.created_at AS DATE) AS date_day, p.country_code, count(*) AS payments,
  CAST(sum(try_cast(round(CAST(p.amount AS DECIMAL(38,2)) * r.to_usd_rate, 2) AS DECIMAL(18,2))) AS DECIMAL(38,2)) AS gmv_usd
FROM silver_payments p LEFT JOIN dim_currency_rate r
  ON p.currency = r.currency_code AND CAST(p.created_at AS DATE) >= r.rate_date
 AND (r.next_rate_date IS NULL OR CAST(p.created_at AS DATE) < r.next_rate_date)
WHERE p.status = 'success' GROUP BY 1, 2"""

GMV_BY_COUNTRY_AND_TIER_SQL = _WITH + f"""
SELECT f.country_code, u.vip_level, count(*) AS payments, count(DISTINCT u.user_id) AS paying_users,
  {_GMV.replace('status', 'f.status').replace('amount_usd', 'f.amount_usd')} AS gmv_usd,
  {_REFUND.replace('status', 'f.status').replace('amount_usd', 'f.amount_usd')} AS refund_amount_usd,
  CAST({_GMV.replace('status', 'f.status').replace('amount_usd', 'f.amount_usd')}
     - {_REFUND.replace('status', 'f.status').replace('amount_usd', 'f.amount_usd')} AS DECIMAL(38,2)) AS net_gmv_usd
FROM fct_payments f LEFT JOIN dim_user u ON f.user_key = u.user_key GROUP BY 1, 2"""

TOP_MERCHANTS_BY_GMV_SQL = _WITH + f"""
SELECT m.merchant_id, m.merchant_name, m.category, count(*) AS payments,
  {_GMV.replace('status', 'f.status').replace('amount_usd', 'f.amount_usd')} AS gmv_usd,
  {_REFUND.replace('status', 'f.status').replace('amount_usd', 'f.amount_usd')} AS refund_amount_usd,
  CAST({_GMV.replace('status', 'f.status').replace('amount_usd', 'f.amount_usd')}
     - {_REFUND.replace('status', 'f.status').replace('amount_usd', 'f.amount_usd')} AS DECIMAL(38,2)) AS net_gmv_usd
FROM fct_payments f JOIN dim_merchant m ON f.merchant_key = m.merchant_key
GROUP BY 1, 2, 3 ORDER BY gmv_usd DESC NULLS LAST, merchant_id ASC LIMIT 20"""

MONTHLY_GMV_BY_CATEGORY_SQL = _WITH + f"""
SELECT d.year, d.month, m.category, count(*) AS payments,
  count(*) FILTER (WHERE f.status = 'success') AS success_payments,
  count(*) FILTER (WHERE f.status = 'refunded') AS refund_payments,
  {_GMV.replace('status', 'f.status').replace('amount_usd', 'f.amount_usd')} AS gmv_usd,
  {_REFUND.replace('status', 'f.status').replace('amount_usd', 'f.amount_usd')} AS refund_amount_usd,
  {_ratio("count(*) FILTER (WHERE f.status = 'refunded')", "count(*) FILTER (WHERE f.status = 'success')")} AS refund_rate
FROM fct_payments f JOIN dim_date d ON f.date_key = d.date_key
LEFT JOIN dim_merchant m ON f.merchant_key = m.merchant_key GROUP BY 1, 2, 3"""

DAILY_KPI_CALENDAR_SQL = _WITH + f"""
, totals AS (
  SELECT CAST(created_at AS DATE) AS date_day, {_COUNTS}, {_GMV} AS gmv_usd
  FROM fct_payments WHERE created_at IS NOT NULL GROUP BY 1
), filled AS (
  SELECT d.date_day, coalesce(t.total_payments, 0) AS total_payments, coalesce(t.success_payments, 0) AS success_payments,
    coalesce(t.failed_payments, 0) AS failed_payments, coalesce(t.refund_payments, 0) AS refund_payments,
    CAST(CASE WHEN t.date_day IS NULL THEN 0 ELSE t.gmv_usd END AS DECIMAL(38,2)) AS gmv_usd
  FROM dim_date d LEFT JOIN totals t ON d.date_day = t.date_day
)
SELECT date_day, total_payments, success_payments, failed_payments, refund_payments, gmv_usd,
  {_ratio('success_payments', 'total_payments')} AS success_rate,
  round(CAST(sum(gmv_usd) OVER w7 AS DOUBLE) / 7, 2) AS gmv_7d_avg,
  lag(gmv_usd, 1) OVER w AS gmv_prev_day,
  {_ratio('gmv_usd - lag(gmv_usd, 1) OVER w', 'lag(gmv_usd, 1) OVER w')} AS gmv_dod_pct,
  lag(gmv_usd, 7) OVER w AS gmv_prev_week,
  {_ratio('gmv_usd - lag(gmv_usd, 7) OVER w', 'lag(gmv_usd, 7) OVER w')} AS gmv_wow_pct
FROM filled
WINDOW w AS (ORDER BY date_day), w7 AS (ORDER BY date_day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)"""

CURRENCY_RATE_IMPACT_BY_CURRENCY_SQL = _WITH + f"""
, looked AS (
  SELECT p.currency, p.amount, c.to_usd_rate AS fixed_rate, r.to_usd_rate AS daily_rate
  FROM silver_payments p
  LEFT JOIN silver_currencies c ON p.currency = c.currency_code
  LEFT JOIN dim_currency_rate r ON p.currency = r.currency_code AND CAST(p.paid_at AS DATE) >= r.rate_date
   AND (r.next_rate_date IS NULL OR CAST(p.paid_at AS DATE) < r.next_rate_date)
  WHERE p.status = 'success'
), agg AS (
  SELECT currency, count(*) AS success_payments, CAST(sum(amount) AS DECIMAL(38,2)) AS amount_local,
    CAST(round(sum(CAST(amount AS DECIMAL(38,2)) * fixed_rate), 2) AS DECIMAL(38,2)) AS gmv_fixed,
    CAST(round(sum(CAST(amount AS DECIMAL(38,2)) * daily_rate), 2) AS DECIMAL(38,2)) AS gmv_daily
  FROM looked GROUP BY 1
)
SELECT *, {_ratio('gmv_daily - gmv_fixed', 'gmv_fixed')} AS diff_pct FROM agg"""

PAYMENTS_WITHOUT_DAILY_RATE_SQL = _WITH + """
, firsts AS (SELECT currency_code, min(rate_date) AS first_date FROM dim_currency_rate GROUP BY 1)
SELECT p.payment_id, p.currency, CAST(p.paid_at AS DATE) AS paid_day,
  CASE WHEN p.paid_at IS NULL THEN 'no_paid_at'
       WHEN fi.first_date IS NULL THEN 'unknown_currency'
       WHEN CAST(p.paid_at AS DATE) < fi.first_date THEN 'before_first_snapshot'
       ELSE 'null_rate' END AS reason
FROM silver_payments p
LEFT JOIN firsts fi ON p.currency = fi.currency_code
LEFT JOIN dim_currency_rate r ON p.currency = r.currency_code AND CAST(p.paid_at AS DATE) >= r.rate_date
 AND (r.next_rate_date IS NULL OR CAST(p.paid_at AS DATE) < r.next_rate_date)
WHERE p.status = 'success' AND r.to_usd_rate IS NULL"""

ORPHAN_PAYMENT_KEYS_SQL = "WITH " + SILVER_CTES + """
SELECT payment_id, 'user' AS key_kind, user_id AS key_value FROM silver_payments p
WHERE NOT EXISTS (SELECT 1 FROM silver_users u WHERE u.user_id = p.user_id)
UNION ALL
SELECT payment_id, 'merchant', merchant_id FROM silver_payments p
WHERE NOT EXISTS (SELECT 1 FROM silver_merchants m WHERE m.merchant_id = p.merchant_id)
UNION ALL
SELECT payment_id, 'currency', currency FROM silver_payments p
WHERE NOT EXISTS (SELECT 1 FROM silver_currencies c WHERE c.currency_code = p.currency)"""

SILVER_REPAIR_COUNTS_SQL = "WITH " + SILVER_CTES + """
SELECT count(*) AS silver_rows,
  count(*) FILTER (WHERE country_filled) AS country_filled_rows,
  count(*) FILTER (WHERE amount_filled) AS amount_filled_rows,
  count(*) FILTER (WHERE status_normalized) AS status_normalized_rows,
  count(*) FILTER (WHERE paid_at_corrected) AS paid_at_corrected_rows
FROM silver_payments"""

STATUS_NORMALIZATION_BREAKDOWN_SQL = "WITH " + SILVER_CTES + """
SELECT status_raw, status, status_normalized, count(*) AS payments FROM silver_payments GROUP BY 1, 2, 3"""

DUPLICATE_PAYMENT_CONFLICTS_SQL = """
SELECT payment_id, count(*) AS copies,
  count(DISTINCT (order_id, user_id, merchant_id, country_code, currency, amount, status, payment_method, created_at, paid_at)) AS versions,
  list_filter([
    CASE WHEN count(DISTINCT order_id) > 1 OR (count(order_id) > 0 AND count(order_id) < count(*)) THEN 'order_id' END,
    CASE WHEN count(DISTINCT user_id) > 1 OR (count(user_id) > 0 AND count(user_id) < count(*)) THEN 'user_id' END,
    CASE WHEN count(DISTINCT merchant_id) > 1 OR (count(merchant_id) > 0 AND count(merchant_id) < count(*)) THEN 'merchant_id' END,
    CASE WHEN count(DISTINCT country_code) > 1 OR (count(country_code) > 0 AND count(country_code) < count(*)) THEN 'country_code' END,
    CASE WHEN count(DISTINCT currency) > 1 OR (count(currency) > 0 AND count(currency) < count(*)) THEN 'currency' END,
    CASE WHEN count(DISTINCT amount) > 1 OR (count(amount) > 0 AND count(amount) < count(*)) THEN 'amount' END,
    CASE WHEN count(DISTINCT status) > 1 OR (count(status) > 0 AND count(status) < count(*)) THEN 'status' END,
    CASE WHEN count(DISTINCT payment_method) > 1 OR (count(payment_method) > 0 AND count(payment_method) < count(*)) THEN 'payment_method' END,
    CASE WHEN count(DISTINCT created_at) > 1 OR (count(created_at) > 0 AND count(created_at) < count(*)) THEN 'created_at' END,
    CASE WHEN count(DISTINCT paid_at) > 1 OR (count(paid_at) > 0 AND count(paid_at) < count(*)) THEN 'paid_at' END
  ], lambda x: x IS NOT NULL) AS differing_columns
FROM payments GROUP BY payment_id HAVING count(*) >= 2"""

PAYMENT_TYPE_VIOLATIONS_SQL = "WITH " + SILVER_CTES + r"""
SELECT payment_id, 'amount_unparseable' AS rule, amount AS raw_value FROM payments
WHERE amount IS NOT NULL AND NOT regexp_full_match(trim(amount), '[+-]?(\d+(\.\d*)?|\.\d+)')
UNION ALL
SELECT payment_id, 'created_at_missing', created_at FROM payments WHERE created_at IS NULL
UNION ALL
SELECT payment_id, 'created_at_unparseable', created_at FROM payments
WHERE created_at IS NOT NULL AND """ + _ts("created_at") + r""" IS NULL
UNION ALL
SELECT payment_id, 'paid_at_unparseable', paid_at FROM payments
WHERE paid_at IS NOT NULL AND """ + _ts("paid_at") + r""" IS NULL
UNION ALL
SELECT payment_id, 'currency_unknown', currency FROM payments p
WHERE upper(trim(currency)) IS NULL
   OR NOT EXISTS (SELECT 1 FROM silver_currencies c WHERE c.currency_code = upper(trim(p.currency)))"""

# -- checks ----------------------------------------------------------------------------------

CHECK_UNIQUE_PAYMENT_IDS_SQL = """
SELECT payment_id, count(*) AS occurrences FROM payments WHERE payment_id IS NOT NULL
GROUP BY 1 HAVING count(*) > 1"""
CHECK_ACCEPTED_STATUS_SQL = """
SELECT status, count(*) AS raw_rows FROM payments
WHERE status IS NOT NULL AND status NOT IN ('pending', 'success', 'failed', 'refunded') GROUP BY 1"""
CHECK_NOT_NULL_AMOUNT_USD_SQL = _WITH + " SELECT payment_key, payment_id, currency FROM fct_payments WHERE amount_usd IS NULL"
CHECK_FOREIGN_KEYS_RESOLVE_SQL = _WITH + """
SELECT f.payment_id FROM fct_payments f
WHERE NOT EXISTS (SELECT 1 FROM dim_user d WHERE d.user_key = f.user_key)
   OR NOT EXISTS (SELECT 1 FROM dim_merchant d WHERE d.merchant_key = f.merchant_key)
   OR NOT EXISTS (SELECT 1 FROM dim_date d WHERE d.date_key = f.date_key)
   OR NOT EXISTS (SELECT 1 FROM dim_currency d WHERE d.currency_key = f.currency_key)"""
CHECK_AMOUNTS_NON_NEGATIVE_SQL = _WITH + """
SELECT payment_id, amount, amount_usd FROM fct_payments WHERE amount < 0 OR amount_usd < 0"""
CHECK_SUCCESS_RATE_RANGE_SQL = _WITH_MARTS + """
SELECT date_day, country_code, currency, success_rate FROM daily_payment_summary
WHERE success_rate < 0 OR success_rate > 1"""
CHECK_GMV_WOW_DROP_SQL = _WITH_MARTS + """
SELECT date_day, gmv_wow_pct FROM daily_kpi
WHERE date_day < (SELECT max(date_day) FROM daily_kpi) AND gmv_wow_pct < -0.30"""
CHECK_DIRTY_RATE_SQL = _WITH_MARTS + " SELECT * FROM data_quality_audit WHERE dirty_rows_pct > 5"

# -- reports ---------------------------------------------------------------------------------

REPORT_LAYER_COUNTS_SQL = _WITH + """
SELECT 'bronze.raw_payments' AS t, (SELECT count(*) FROM payments) AS c
UNION ALL SELECT 'gold.fct_payments', (SELECT count(*) FROM fct_payments)"""
REPORT_LATEST_KPI_SQL = _WITH_MARTS + """
SELECT date_day, gmv_usd, success_rate, gmv_wow_pct FROM daily_kpi ORDER BY date_day DESC NULLS FIRST LIMIT 3"""
REPORT_CHANNEL_FAILURES_SQL = _WITH_MARTS + """
SELECT payment_method, total_payments, failure_rate FROM channel_failure_rate ORDER BY failure_rate DESC NULLS LAST"""
REPORT_TOP_COUNTRIES_SQL = _WITH_MARTS + """
SELECT country_code, gmv_usd, net_gmv_usd FROM gmv_by_country
ORDER BY net_gmv_usd DESC NULLS LAST, country_code ASC NULLS LAST LIMIT 5"""
REPORT_AUDIT_HEADLINE_SQL = _WITH_MARTS + " SELECT bronze_rows, duplicate_rows_removed, dirty_rows_pct FROM data_quality_audit"
REPORT_FX_IMPACT_SQL = _WITH_MARTS + " SELECT rate_strategy, gmv_usd FROM currency_rate_impact ORDER BY rate_strategy"

# -- loading and refresh ---------------------------------------------------------------------

LOAD_BRONZE_SQL = """
SELECT 'raw_payments' AS table_name, 'loaded' AS status, (SELECT count(*) FROM payments) AS row_count
UNION ALL SELECT 'raw_users', 'loaded', (SELECT count(*) FROM users)
UNION ALL SELECT 'raw_merchants', 'loaded', (SELECT count(*) FROM merchants)
UNION ALL SELECT 'raw_currencies', 'loaded', (SELECT count(*) FROM currencies)
UNION ALL SELECT 'raw_currency_rates', 'loaded', (SELECT count(*) FROM currency_rates)"""

_REFRESH_TABLES = [
    ("raw_payments", "raw", "payments"),
    ("raw_users", "raw", "users"),
    ("raw_merchants", "raw", "merchants"),
    ("raw_currencies", "raw", "currencies"),
    ("raw_currency_rates", "raw", "currency_rates"),
    ("silver_payments", "silver", "silver_payments"),
    ("silver_users", "silver", "silver_users"),
    ("silver_merchants", "silver", "silver_merchants"),
    ("silver_currencies", "silver", "silver_currencies"),
    ("silver_currency_rates", "silver", "silver_currency_rates"),
    ("dim_user", "gold", "dim_user"),
    ("dim_merchant", "gold", "dim_merchant"),
    ("dim_currency", "gold", "dim_currency"),
    ("dim_date", "gold", "dim_date"),
    ("fct_payments", "gold", "fct_payments"),
    ("daily_payment_summary", "mart", "daily_payment_summary"),
    ("daily_kpi", "mart", "daily_kpi"),
    ("payment_funnel", "mart", "(SELECT DISTINCT status FROM fct_payments)"),
    ("channel_failure_rate", "mart", "channel_failure_rate"),
    ("gmv_by_country", "mart", "gmv_by_country"),
    ("refund_rate_by_merchant_category", "mart",
     "(SELECT DISTINCT m.category FROM fct_payments f LEFT JOIN dim_merchant m ON f.merchant_key = m.merchant_key)"),
    ("vip_gmv_summary", "mart", "(SELECT DISTINCT u.vip_level FROM fct_payments f LEFT JOIN dim_user u ON f.user_key = u.user_key)"),
    ("currency_rate_impact", "mart", "currency_rate_impact"),
    ("data_quality_audit", "mart", "data_quality_audit"),
]
REFRESH_WAREHOUSE_SQL = _WITH_MARTS + " " + "\nUNION ALL ".join(
    f"SELECT '{name}' AS table_name, '{layer}' AS layer, (SELECT count(*) FROM {source}) AS row_count"
    for name, layer, source in _REFRESH_TABLES
)

FACT_MONTH_PARTITIONS_SQL = _WITH + """
SELECT strftime(created_at, '%Y-%m') AS month, count(*) AS payments,
  CAST(coalesce(round(sum(CASE WHEN status = 'success' THEN amount_usd END), 2), 0) AS DECIMAL(38,2)) AS gmv_usd
FROM fct_payments GROUP BY 1"""

RAW_PAYMENTS_SQL = "SELECT * FROM payments"

STREAMING_MINUTE_GMV_SQL = "WITH " + SILVER_CTES + """
SELECT date_trunc('minute', p.created_at) AS window_start, p.currency, count(*) AS payments,
  count(*) FILTER (WHERE p.status = 'success') AS success_payments,
  CAST(coalesce(sum(CASE WHEN p.status = 'success'
    THEN try_cast(round(CAST(p.amount AS DECIMAL(38,2)) * c.to_usd_rate, 2) AS DECIMAL(18,2)) END), 0) AS DECIMAL(38,2)) AS gmv_usd
FROM silver_payments p LEFT JOIN silver_currencies c ON p.currency = c.currency_code
WHERE p.created_at IS NOT NULL GROUP BY 1, 2"""

STREAMING_CHANNEL_FAILURE_ALERT_SQL = "WITH " + SILVER_CTES + f"""
SELECT * FROM (
  SELECT time_bucket(INTERVAL 5 MINUTE, created_at) AS window_start, payment_method, count(*) AS total_payments,
    count(*) FILTER (WHERE status = 'failed') AS failed_payments,
    {_ratio("count(*) FILTER (WHERE status = 'failed')", 'count(*)')} AS failure_rate
  FROM silver_payments WHERE created_at IS NOT NULL GROUP BY 1, 2
) WHERE total_payments >= 50 AND failure_rate > 0.30"""

# -- the 52 checks ----------------------------------------------------------------------------

_UNIQUE = [
    ("silver_payments", "payment_id"), ("dim_user", "user_key"), ("dim_user", "user_id"),
    ("dim_merchant", "merchant_key"), ("dim_merchant", "merchant_id"), ("dim_date", "date_key"),
    ("dim_date", "date_day"), ("dim_currency", "currency_key"), ("dim_currency", "currency_code"),
    ("fct_payments", "payment_key"), ("fct_payments", "payment_id"), ("daily_kpi", "date_day"),
]
_NOT_NULL = [
    ("silver_payments", c) for c in ("payment_id", "amount", "status", "created_at")
] + [("dim_user", c) for c in ("user_key", "user_id", "country_code")] + [
    ("dim_merchant", c) for c in ("merchant_key", "merchant_id")
] + [("dim_date", c) for c in ("date_key", "date_day")] + [
    ("dim_currency", c) for c in ("currency_key", "currency_code", "to_usd_rate")
] + [
    ("fct_payments", c)
    for c in ("payment_key", "payment_id", "amount", "amount_usd", "status", "user_key", "merchant_key",
              "date_key", "currency_key", "country_code", "created_at")
] + [("daily_kpi", c) for c in ("date_day", "gmv_usd", "success_rate")] + [("daily_payment_summary", "total_payments")]
_RELATIONSHIPS = [("user_key", "dim_user"), ("merchant_key", "dim_merchant"), ("date_key", "dim_date"), ("currency_key", "dim_currency")]
_SINGULAR = [
    ("check_foreign_keys_resolve", "fct_payments", CHECK_FOREIGN_KEYS_RESOLVE_SQL),
    ("check_amounts_non_negative", "fct_payments", CHECK_AMOUNTS_NON_NEGATIVE_SQL),
    ("check_success_rate_range", "daily_payment_summary", CHECK_SUCCESS_RATE_RANGE_SQL),
    ("check_gmv_wow_drop", "daily_kpi", CHECK_GMV_WOW_DROP_SQL),
    ("check_dirty_rate", "data_quality_audit", CHECK_DIRTY_RATE_SQL),
]


def _without_with(sql: str) -> str:
    """The final SELECT of a statement built as WITH + blocks + SELECT over the shared blocks."""
    marker = _WITH_MARTS if sql.startswith(_WITH_MARTS) else _WITH
    return sql[len(marker):]


_CHECK_ROWS = (
    [f"SELECT 'unique' AS check_name, '{t}' AS table_name, '{c}' AS column_name, "
     f"(SELECT count(*) FROM (SELECT {c} FROM {t} WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) > 1)) AS failures"
     for t, c in _UNIQUE]
    + [f"SELECT 'not_null', '{t}', '{c}', (SELECT count(*) FROM {t} WHERE {c} IS NULL)" for t, c in _NOT_NULL]
    + [f"SELECT 'accepted_values', '{t}', 'status', (SELECT count(DISTINCT status) FROM {t} WHERE status IS NOT NULL "
       "AND status NOT IN ('pending', 'success', 'failed', 'refunded'))" for t in ("silver_payments", "fct_payments")]
    + [f"SELECT 'relationships', 'fct_payments', '{k}', (SELECT count(*) FROM fct_payments f WHERE f.{k} IS NOT NULL "
       f"AND NOT EXISTS (SELECT 1 FROM {d} d WHERE d.{k} = f.{k}))" for k, d in _RELATIONSHIPS]
    + [f"SELECT '{n}', '{t}', CAST(NULL AS VARCHAR), (SELECT count(*) FROM ({_without_with(q)}))" for n, t, q in _SINGULAR]
)
QUALITY_REPORT_SQL = (
    _WITH_MARTS
    + " SELECT check_name, table_name, column_name, CAST(failures AS BIGINT) AS failures, failures = 0 AS passed FROM ("
    + "\nUNION ALL ".join(_CHECK_ROWS)
    + ")"
)

# -- settlement and recency -------------------------------------------------------------------

MERCHANT_DAILY_SETTLEMENT_SQL = _WITH + """
SELECT m.merchant_id, CAST(f.paid_at AS DATE) AS settlement_day, f.currency,
  count(*) FILTER (WHERE f.status = 'success') AS success_payments,
  count(*) FILTER (WHERE f.status = 'refunded') AS refund_payments,
  CAST(round(sum(CASE WHEN f.status = 'success' THEN f.amount ELSE 0 END)
           - sum(CASE WHEN f.status = 'refunded' THEN f.amount ELSE 0 END), 2) AS DECIMAL(38,2)) AS net_amount_local,
  CAST(round(sum(CASE WHEN f.status = 'success' THEN f.amount_usd ELSE 0 END)
           - sum(CASE WHEN f.status = 'refunded' THEN f.amount_usd ELSE 0 END), 2) AS DECIMAL(38,2)) AS net_amount_usd
FROM fct_payments f JOIN dim_merchant m ON f.merchant_key = m.merchant_key
WHERE f.paid_at IS NOT NULL AND f.status IN ('success', 'refunded')
GROUP BY 1, 2, 3"""

USER_PAYMENT_RECENCY_SQL = _WITH + """
, rows AS (
  SELECT u.user_id, u.vip_level, CAST(f.created_at AS DATE) AS d, f.status, f.amount_usd
  FROM fct_payments f JOIN dim_user u ON f.user_key = u.user_key WHERE f.created_at IS NOT NULL
), latest AS (SELECT max(d) AS m FROM rows)
SELECT user_id, max(vip_level) AS vip_level, min(d) AS first_payment_day, max(d) AS last_payment_day,
  count(*) AS payments,
  CAST(round(sum(CASE WHEN status = 'success' THEN amount_usd ELSE 0 END), 2) AS DECIMAL(38,2)) AS gmv_usd,
  count(*) FILTER (WHERE d > (SELECT m FROM latest) - INTERVAL 30 DAY) AS recent_payments,
  CAST(round(sum(CASE WHEN d > (SELECT m FROM latest) - INTERVAL 30 DAY AND status = 'success' THEN amount_usd ELSE 0 END), 2)
       AS DECIMAL(38,2)) AS recent_gmv_usd
FROM rows GROUP BY 1"""

GMV_ANOMALY_DAYS_SQL = _WITH + f"""
, totals AS (
  SELECT CAST(created_at AS DATE) AS date_day, {_GMV} AS gmv_usd
  FROM fct_payments WHERE created_at IS NOT NULL GROUP BY 1
), filled AS (
  SELECT d.date_day, CAST(CASE WHEN t.date_day IS NULL THEN 0 ELSE t.gmv_usd END AS DECIMAL(38,2)) AS gmv_usd
  FROM dim_date d LEFT JOIN totals t ON d.date_day = t.date_day
), banded AS (
  SELECT date_day, gmv_usd,
    min(gmv_usd) OVER w AS band_low, max(gmv_usd) OVER w AS band_high, count(gmv_usd) OVER w AS weeks
  FROM filled
  WINDOW w AS (PARTITION BY dayofweek(date_day) ORDER BY date_day ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING)
)
SELECT date_day, dayname(date_day) AS day_name, gmv_usd, band_low, band_high,
  CAST(CASE WHEN gmv_usd < band_low THEN gmv_usd - band_low ELSE gmv_usd - band_high END AS DECIMAL(38,2)) AS gap_usd,
  CASE WHEN gmv_usd < band_low THEN 'below' ELSE 'above' END AS direction
FROM banded WHERE weeks = 4 AND (gmv_usd < band_low OR gmv_usd > band_high)"""

REFUND_MATCHING_SQL = _WITH + """
, links AS (
  SELECT payment_id, count(DISTINCT refunded_payment_id) AS n, min(refunded_payment_id) AS sale
  FROM refund_links WHERE refunded_payment_id IS NOT NULL GROUP BY 1
), looked AS (
  SELECT r.payment_id, CASE WHEN l.n = 1 THEN l.sale END AS sale_payment_id, r.amount AS refund_amount, s.amount AS sale_amount,
    CASE WHEN l.n IS NULL THEN 'unlinked' WHEN l.n > 1 THEN 'ambiguous' WHEN s.payment_id IS NULL THEN 'sale_missing'
      WHEN s.status IS DISTINCT FROM 'success' THEN 'not_a_sale'
      WHEN r.currency IS NULL OR s.currency IS NULL OR r.currency <> s.currency THEN 'currency_differs' END AS fault
  FROM silver_payments r LEFT JOIN links l ON r.payment_id = l.payment_id
  LEFT JOIN silver_payments s ON l.n = 1 AND s.payment_id = l.sale
  WHERE r.status = 'refunded'
), sums AS (SELECT sale_payment_id, sum(refund_amount) AS back FROM looked WHERE fault IS NULL GROUP BY 1)
SELECT k.payment_id, k.sale_payment_id, refund_amount, sale_amount,
  coalesce(fault, CASE WHEN back > sale_amount THEN 'over_refunded' ELSE 'matched' END) AS outcome
FROM looked k LEFT JOIN sums ON k.sale_payment_id = sums.sale_payment_id"""

DOUBLE_CHARGED_ORDERS_SQL = _WITH + """
, rates AS (SELECT currency_code, max(to_usd_rate) AS rate FROM silver_currencies GROUP BY 1
), paid AS (
  SELECT p.*, coalesce(round(CAST(amount AS DECIMAL(18,2)) * CAST(rate AS DECIMAL(18,6)), 2), 0) AS usd, status = 'success' AND amount > 0 AS charge
  FROM silver_payments p LEFT JOIN rates ON currency = currency_code
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY created_at NULLS LAST, payment_id) AS n FROM paid WHERE charge
)
SELECT order_id, count(*) AS charges, max(CASE WHEN n = 1 THEN payment_id END) AS first_payment_id,
  CAST(sum(CASE WHEN n > 1 THEN usd ELSE 0 END) AS DECIMAL(38,2)) AS excess_usd,
  CAST(coalesce((SELECT sum(usd) FROM paid q WHERE q.order_id = ranked.order_id AND q.status = 'refunded'), 0) AS DECIMAL(38,2)) AS refunded_usd
FROM ranked GROUP BY order_id HAVING count(*) >= 2"""

RAPID_PAYMENT_BURSTS_SQL = _WITH + """
, gaps AS (
  SELECT *, CASE WHEN created_at - lag(created_at) OVER w <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS starts
  FROM silver_payments WHERE created_at IS NOT NULL WINDOW w AS (PARTITION BY user_id ORDER BY created_at, payment_id)
), bursts AS (
  SELECT *, sum(starts) OVER (PARTITION BY user_id ORDER BY created_at, payment_id ROWS UNBOUNDED PRECEDING) AS burst FROM gaps
)
SELECT user_id, min(created_at) AS burst_start, max(created_at) AS burst_end, count(*) AS payments,
  count(*) FILTER (status = 'failed') AS failed_payments, count(DISTINCT merchant_id) AS merchants
FROM bursts GROUP BY user_id, burst HAVING count(*) >= 3"""

USER_RETENTION_COHORTS_SQL = "WITH " + SILVER_CTES + """
, weeks AS (
  SELECT DISTINCT user_id, CAST(date_trunc('week', created_at) AS DATE) AS week
  FROM silver_payments WHERE status = 'success' AND created_at IS NOT NULL
), firsts AS (SELECT user_id, min(week) AS cohort_week FROM weeks GROUP BY 1
), sizes AS (SELECT cohort_week, count(*) AS cohort_users FROM firsts GROUP BY 1
), grid AS (
  SELECT cohort_week, cohort_users, CAST(unnest(generate_series(cohort_week, (SELECT max(week) FROM weeks), INTERVAL 7 DAY)) AS DATE) AS week FROM sizes
), active AS (SELECT cohort_week, week, count(*) AS n FROM weeks JOIN firsts USING (user_id) GROUP BY 1, 2)
SELECT g.cohort_week, CAST((g.week - g.cohort_week) // 7 AS INTEGER) AS weeks_since, cohort_users, coalesce(n, 0) AS active_users,
  round(coalesce(n, 0) * 10000.0::DOUBLE / cohort_users) / 10000 AS retention_rate
FROM grid g LEFT JOIN active a ON a.cohort_week = g.cohort_week AND a.week = g.week"""


VIP_GMV_AT_PAYMENT_TIME_SQL = "WITH " + SILVER_CTES + f"""
, states AS (
  SELECT user_id, {_ts('changed_at')} AS changed_at,
    max(coalesce(CASE WHEN regexp_full_match(trim(vip_level), '[+-]?\\d+') THEN try_cast(trim(vip_level) AS INTEGER) END, 0)) AS vip_level
  FROM users_history GROUP BY 1, 2
), rates AS (SELECT currency_code, max(to_usd_rate) AS rate FROM silver_currencies GROUP BY 1
), paid AS (
  SELECT user_id, created_at, CASE WHEN status = 'success' THEN round(CAST(amount AS DECIMAL(38,2)) * rate, 2) END AS usd
  FROM silver_payments LEFT JOIN rates ON currency = currency_code
)
SELECT vip_level, count(DISTINCT p.user_id) AS paying_users, count(*) AS payments, CAST(coalesce(sum(usd), 0) AS DECIMAL(38,2)) AS gmv_usd
FROM paid p ASOF LEFT JOIN (SELECT * FROM states WHERE changed_at IS NOT NULL) s ON p.user_id = s.user_id AND p.created_at >= s.changed_at
GROUP BY 1"""

USER_VERSIONS_SQL = "WITH " + SILVER_CTES + f"""
, states AS (
  SELECT user_id, {_ts('changed_at')} AS changed_at,
    coalesce(CASE WHEN regexp_full_match(trim(vip_level), '[+-]?\\d+') THEN try_cast(trim(vip_level) AS INTEGER) END, 0) AS vip_level,
    CASE WHEN country_code IS NULL OR trim(country_code) = '' THEN 'ZZ' ELSE upper(trim(country_code)) END AS country_code
  FROM users_history
), one AS (
  SELECT * FROM states WHERE changed_at IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY user_id, changed_at ORDER BY vip_level DESC, country_code DESC) = 1
), changes AS (
  SELECT * FROM one WINDOW w AS (PARTITION BY user_id ORDER BY changed_at)
  QUALIFY lag(vip_level) OVER w IS DISTINCT FROM vip_level OR lag(country_code) OVER w IS DISTINCT FROM country_code
), versions AS (
  SELECT user_id, country_code, vip_level, changed_at FROM changes UNION ALL
  SELECT user_id, country_code, vip_level, min(registered_at) OVER (PARTITION BY user_id) FROM silver_users
  WHERE user_id NOT IN (SELECT user_id FROM one)
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY vip_level DESC, country_code DESC) = 1
)
SELECT user_id, country_code, vip_level, changed_at AS valid_from, lead(changed_at) OVER w AS valid_to,
  lead(changed_at) OVER w IS NULL AS is_current, CAST(row_number() OVER w AS INTEGER) AS version
FROM versions WINDOW w AS (PARTITION BY user_id ORDER BY changed_at)"""

PAYMENT_HISTORY_FEATURES_SQL = "WITH " + SILVER_CTES + """
, windows AS (
  SELECT payment_id, created_at,
    count(*) OVER u AS user_payments, count(*) FILTER (WHERE status = 'failed') OVER u AS user_failed, max(created_at) OVER u AS latest,
    count(*) OVER m AS merchant_payments, count(*) FILTER (WHERE status = 'failed') OVER m AS merchant_failed
  FROM silver_payments WHERE created_at IS NOT NULL
  WINDOW u AS (PARTITION BY user_id ORDER BY created_at RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 SECOND PRECEDING),
    m AS (PARTITION BY merchant_id ORDER BY created_at RANGE BETWEEN INTERVAL 604800 SECOND PRECEDING AND INTERVAL 1 SECOND PRECEDING)
)
SELECT payment_id, user_payments, user_failed, CAST(epoch(created_at - latest) AS BIGINT) AS seconds_since_last,
  merchant_payments AS merchant_payments_7d,
  CASE WHEN merchant_payments > 0 THEN round(merchant_failed * 10000.0::DOUBLE / merchant_payments) / 10000 END AS merchant_failure_rate_7d
FROM windows
UNION ALL SELECT payment_id, NULL, NULL, NULL, NULL, NULL FROM silver_payments WHERE created_at IS NULL"""

FAILED_ORDER_RECOVERY_SQL = "WITH " + SILVER_CTES + """
, rates AS (SELECT currency_code, max(to_usd_rate) AS rate FROM silver_currencies GROUP BY 1
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY created_at, payment_id) AS n,
    min(CASE WHEN status = 'success' THEN created_at END) OVER (PARTITION BY order_id) AS paid,
    coalesce(round(CAST(amount AS DECIMAL(18,2)) * CAST(rate AS DECIMAL(18,6)), 2), 0) AS usd
  FROM silver_payments LEFT JOIN rates ON currency = currency_code WHERE created_at IS NOT NULL
)
SELECT payment_method, count(*) AS failed_orders, count(paid) AS recovered_orders, round(count(paid) / count(*), 4) AS recovery_rate,
  median(date_diff('second', created_at, paid)) AS median_seconds,
  CAST(coalesce(sum(usd) FILTER (paid IS NULL), 0) AS DECIMAL(38,2)) AS lost_usd
FROM ranked WHERE n = 1 AND status = 'failed' GROUP BY 1"""

GMV_DROP_DRIVERS_SQL = _WITH_MARTS + """
, weeks AS (
  SELECT date_day, gmv_wow_pct, lag(date_day, 7) OVER (ORDER BY date_day NULLS LAST) AS before FROM daily_kpi
), drops AS (
  SELECT date_day, before FROM weeks WHERE gmv_wow_pct < -0.30 AND date_day < (SELECT max(date_day) FROM daily_kpi)
), sales AS (
  SELECT d.date_day, f.country_code, f.currency, f.payment_method, m.category, m.merchant_id,
    CASE WHEN CAST(f.created_at AS DATE) = d.date_day THEN coalesce(amount_usd, 0) ELSE 0 END AS now_usd,
    CASE WHEN CAST(f.created_at AS DATE) = d.before THEN coalesce(amount_usd, 0) ELSE 0 END AS before_usd
  FROM fct_payments f JOIN drops d ON CAST(f.created_at AS DATE) IN (d.date_day, d.before)
  LEFT JOIN dim_merchant m USING (merchant_key) WHERE f.status = 'success'
), by_value AS (
  """ + " UNION ALL ".join(
    f"SELECT date_day, '{c}' AS dimension, {c} AS value, sum(now_usd) AS a, sum(before_usd) AS b FROM sales GROUP BY ALL"
    for c in ("country_code", "currency", "payment_method", "category", "merchant_id")
) + """
), whole AS (SELECT date_day, sum(now_usd) - sum(before_usd) AS change FROM sales GROUP BY 1)
SELECT date_day, dimension, value, CAST(a AS DECIMAL(38,2)) AS gmv_usd, CAST(b AS DECIMAL(38,2)) AS gmv_prev_week,
  CAST(a - b AS DECIMAL(38,2)) AS gmv_change, round(CAST(a - b AS DOUBLE) / CAST(change AS DOUBLE), 4) AS share_of_drop
FROM by_value JOIN whole USING (date_day)"""

STREAMING_OVERDUE_PENDING_SQL = f"""
WITH cleaned AS (SELECT payment_id, lower(trim(status)) IS NOT DISTINCT FROM 'pending' AS pending, {_ts('created_at')} AS created FROM payments)
SELECT payment_id, min(created) AS pending_since FROM cleaned GROUP BY 1
HAVING bool_and(pending) AND min(created) < (SELECT max(created) FROM cleaned) - INTERVAL 24 HOUR"""
