"""SQL (DuckDB dialect) stating the results of the history jobs, as one ranking per member."""

_RANK = ("ROW_NUMBER() OVER (PARTITION BY member_id ORDER BY created_on DESC, "
         "category DESC NULLS LAST, rfm_score DESC NULLS LAST)")


def _ranked(table: str, where: str = "TRUE") -> str:
    return f"SELECT *, {_RANK} AS rk FROM {table} WHERE {where}"


#: Each member's newest row with the category before it and the number of rows.
_NEWEST = """
SELECT *, LEAD(category) OVER newest_first AS previous_category,
       COUNT(*) OVER (PARTITION BY member_id) AS n_rows
FROM segment_history WHERE member_id IS NOT NULL
WINDOW newest_first AS (PARTITION BY member_id ORDER BY created_on DESC, category DESC NULLS LAST,
                        rfm_score DESC NULLS LAST)
QUALIFY ROW_NUMBER() OVER newest_first = 1
"""

SEGMENT_CHANGES_SQL = f"""
SELECT member_id, category, rfm_score, created_on FROM ({_NEWEST})
WHERE n_rows = 1 OR category <> previous_category
"""

CHANGED_MEMBERS_SQL = f"""
SELECT member_id, category, rfm_score, created_on, previous_category FROM ({_NEWEST})
WHERE category <> previous_category
"""

NEW_MEMBERS_SQL = """
SELECT h.member_id, h.category, h.rfm_score, h.created_on FROM segment_history h
WHERE h.member_id IN (SELECT member_id FROM segment_history WHERE member_id IS NOT NULL
                      GROUP BY member_id HAVING COUNT(*) = 1)
"""

LATEST_SNAPSHOT_SQL = f"""
SELECT member_id, category, rfm_score, created_on FROM ({_ranked('segment_history')}) r WHERE rk = 1
"""

SEGMENT_TRANSITIONS_SQL = f"""
WITH s2 AS (SELECT * FROM ({_ranked('segment_history', "created_on <= '2021-12-20' AND member_id IS NOT NULL")}) a WHERE rk = 1),
     s1 AS (SELECT * FROM ({_ranked('segment_history', "created_on <= '2021-12-13' AND member_id IS NOT NULL")}) b WHERE rk = 1)
SELECT s1.category AS from_category, s2.category AS to_category, COUNT(*) AS members
FROM s2 LEFT JOIN s1 ON s1.member_id = s2.member_id
GROUP BY s1.category, s2.category
"""

SEGMENT_AS_OF_SQL = f"""
SELECT member_id, category, rfm_score, created_on
FROM ({_ranked('segment_log', "created_on <= '2021-12-01' AND member_id IS NOT NULL")}) r WHERE rk = 1
"""

SEGMENT_TENURE_SQL = f"""
SELECT member_id, category, created_on AS since,
       CAST(DATE_DIFF('day', CAST(created_on AS DATE), DATE '2021-12-20') AS INTEGER) AS days_in_segment
FROM ({_ranked('segment_log', "created_on <= '2021-12-20' AND member_id IS NOT NULL")}) r WHERE rk = 1
"""

DAILY_CHANGE_COUNTS_SQL = """
SELECT created_on, category, COUNT(DISTINCT member_id) AS members, COUNT(*) AS rows
FROM segment_log GROUP BY created_on, category
"""

HISTORY_REPLAY_SQL = """
WITH d AS (
  SELECT member_id, created_on, category, rfm_score,
         ROW_NUMBER() OVER (PARTITION BY member_id, created_on
                            ORDER BY category DESC NULLS LAST, rfm_score DESC NULLS LAST) AS rk
  FROM segment_history WHERE member_id IS NOT NULL),
t AS (SELECT * FROM d WHERE rk = 1),
p AS (SELECT *, LAG(category) OVER (PARTITION BY member_id ORDER BY created_on) AS prev,
             ROW_NUMBER() OVER (PARTITION BY member_id ORDER BY created_on) AS n FROM t)
SELECT member_id, category, rfm_score, created_on FROM p
WHERE n = 1 OR (category IS NOT NULL AND prev IS NOT NULL AND category != prev)
"""

SEGMENT_MIGRATION_RATES_SQL = f"""
SELECT from_category, to_category, members,
       CAST(members AS DOUBLE) / SUM(members) OVER (PARTITION BY from_category) AS rate
FROM ({SEGMENT_TRANSITIONS_SQL}) t
"""

#: The best row of each member in either table; the categories of both must agree.
SEGMENT_LOG_AUDIT_SQL = """
WITH now AS (SELECT DISTINCT ON (member_id) member_id, category FROM segment_history WHERE member_id IS NOT NULL
             ORDER BY member_id, created_on DESC NULLS LAST, category DESC NULLS LAST, rfm_score DESC NULLS LAST),
     logged AS (SELECT DISTINCT ON (member_id) member_id, category FROM segment_log WHERE member_id IS NOT NULL
                ORDER BY member_id, created_on DESC NULLS LAST, category DESC NULLS LAST, rfm_score DESC NULLS LAST)
SELECT member_id, 'not_logged' AS issue, category AS current_category, NULL AS logged_category
FROM now ANTI JOIN logged USING (member_id)
UNION ALL
SELECT member_id, 'not_in_snapshot', NULL, category FROM logged ANTI JOIN now USING (member_id)
UNION ALL
SELECT member_id, 'category_differs', now.category, logged.category
FROM now JOIN logged USING (member_id) WHERE now.category <> logged.category
"""
