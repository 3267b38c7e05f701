"""SQL (DuckDB dialect) stating the results of the sync jobs at the default as-of date."""

SYNC_DELTA_SQL = """
SELECT t1.member_id, t1.category AS new_rfm FROM segment_log t1 WHERE t1.created_on = '2021-12-20'
"""
