"""SQL (DuckDB dialect) stating the results of the data-quality reports at the default as-of date."""

ORDER_VALIDATION_SQL = """
WITH o AS (SELECT * FROM member_orders),
ids AS (SELECT id, COUNT(*) AS n FROM o GROUP BY id),
dup AS (SELECT COUNT(*) AS n FROM o
        GROUP BY id, member_id, consumer_id, payable_amount, order_type, status_id, order_date_ist, loaded_at)
SELECT 'null_amount' AS "check", (SELECT COUNT(*) FROM o WHERE payable_amount IS NULL) AS failing
UNION ALL SELECT 'null_order_type', (SELECT COUNT(*) FROM o WHERE order_type IS NULL)
UNION ALL SELECT 'null_status', (SELECT COUNT(*) FROM o WHERE status_id IS NULL)
UNION ALL SELECT 'bad_order_date', (SELECT COUNT(*) FROM o WHERE order_date_ist IS NULL
      OR NOT regexp_matches(order_date_ist, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
      OR try_strptime(order_date_ist, '%Y-%m-%d') IS NULL)
UNION ALL SELECT 'after_as_of', (SELECT COUNT(*) FROM o WHERE order_date_ist > '2021-12-20')
UNION ALL SELECT 'unknown_member', (SELECT COUNT(*) FROM o WHERE member_id IS NULL
      OR member_id NOT IN (SELECT _id FROM members))
UNION ALL SELECT 'repeated_id', (SELECT COALESCE(SUM(n), 0) FROM ids WHERE n > 1)
UNION ALL SELECT 'repeated_row', (SELECT COALESCE(SUM(n), 0) FROM dup WHERE n > 1)
"""

MEMBER_VALIDATION_SQL = """
WITH ids AS (SELECT _id, COUNT(*) AS n FROM members GROUP BY _id)
SELECT 'null_type' AS "check", (SELECT COUNT(*) FROM members WHERE type IS NULL) AS failing
UNION ALL SELECT 'retailer_variant', (SELECT COUNT(*) FROM members WHERE lower(regexp_replace(type, '^\\s+|\\s+$', '', 'g')) = 'retailer' AND type <> 'retailer')
UNION ALL SELECT 'null_flag', (SELECT COUNT(*) FROM members WHERE is_member_bg IS NULL)
UNION ALL SELECT 'null_signup', (SELECT COUNT(*) FROM members WHERE date_created_ist IS NULL)
UNION ALL SELECT 'future_signup', (SELECT COUNT(*) FROM members WHERE date_created_ist > DATE '2021-12-20')
UNION ALL SELECT 'repeated_id', (SELECT COALESCE(SUM(n), 0) FROM ids WHERE n > 1)
"""

LATE_ARRIVALS_SQL = """
SELECT o.id, o.member_id, o.order_date_ist, o.loaded_at,
       CAST(DATE_DIFF('day', CAST(o.order_date_ist AS DATE), CAST(o.loaded_at AT TIME ZONE 'UTC' AS DATE)) AS INTEGER) AS lag_days
FROM member_orders o JOIN members m ON o.member_id = m._id
WHERE o.order_type IN (0, 2) AND o.status_id IN (11, 12, 14, 15, 20, 74, 75)
  AND m.type != 'retailer' AND m.is_member_bg = 0 AND o.member_id NOT IN ('123ud', '456ud')
  AND m.date_created_ist <= DATE '2021-12-20' AND o.order_date_ist <= '2021-12-20'
  AND o.loaded_at >= TIMESTAMPTZ '2021-12-21 00:00:00+00'
"""
