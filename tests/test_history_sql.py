"""History jobs against SQL that states their results, plus a brute-force replay."""

import pytest

from memberlens.plans import history, history_sql
from tests.compare import assert_same, duck
from tests.conftest import data_dir

CASES = [
    ("segment_changes", history_sql.SEGMENT_CHANGES_SQL),
    ("changed_members", history_sql.CHANGED_MEMBERS_SQL),
    ("new_members", history_sql.NEW_MEMBERS_SQL),
    ("latest_snapshot", history_sql.LATEST_SNAPSHOT_SQL),
    ("segment_transitions", history_sql.SEGMENT_TRANSITIONS_SQL),
    ("segment_as_of", history_sql.SEGMENT_AS_OF_SQL),
    ("segment_tenure", history_sql.SEGMENT_TENURE_SQL),
    ("daily_change_counts", history_sql.DAILY_CHANGE_COUNTS_SQL),
    ("history_replay", history_sql.HISTORY_REPLAY_SQL),
    ("segment_migration_rates", history_sql.SEGMENT_MIGRATION_RATES_SQL),
    ("segment_log_audit", history_sql.SEGMENT_LOG_AUDIT_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_result_sql(spark, name, sql, folder):
    root = data_dir(folder)
    assert_same(getattr(history, name)(spark, root), root, sql)


def _brute_force_replay(rows):
    """Day-by-day loop over plain Python rows, as the daily job would have run."""
    key = lambda r: (r[1] is not None, r[1] or "", r[2] is not None, r[2] or "")
    days = sorted({r[3] for r in rows})
    state, logged = {}, []
    for d in days:
        today = {}
        for r in rows:
            if r[3] == d and r[0] is not None:
                if r[0] not in today or key(r) > key(today[r[0]]):
                    today[r[0]] = r
        for m, r in today.items():
            prev = state.get(m)
            if prev is None or (r[1] is not None and prev[1] is not None and r[1] != prev[1]):
                logged.append(r)
            state[m] = r
    return sorted(logged, key=repr)


def test_replay_matches_day_by_day_loop(spark):
    root = data_dir("odd")
    rows = duck(root).execute("SELECT member_id, category, rfm_score, created_on FROM segment_history").fetchall()
    got = sorted((tuple(r) for r in history.history_replay(spark, root).collect()), key=repr)
    assert got == _brute_force_replay(rows)
