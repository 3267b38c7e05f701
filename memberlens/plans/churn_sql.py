"""SQL (DuckDB dialect) stating the results of the churn jobs whose results do not depend on a fit."""

_TEXT = ["PreferredLoginDevice", "PreferredPaymentMode", "Gender", "PreferedOrderCat", "MaritalStatus"]
_NUM = ["Tenure", "CityTier", "WarehouseToHome", "HourSpendOnApp", "SatisfactionScore",
        "OrderAmountHikeFromlastYear", "CouponUsed", "OrderCount", "DaySinceLastOrder", "CashbackAmount"]
_DOUBLES = ["Tenure", "WarehouseToHome", "HourSpendOnApp", "OrderAmountHikeFromlastYear", "CouponUsed",
            "OrderCount", "DaySinceLastOrder", "CashbackAmount"]
_ALL = ["CustomerID", "Churn", "Tenure", "PreferredLoginDevice", "CityTier", "WarehouseToHome",
        "PreferredPaymentMode", "Gender", "HourSpendOnApp", "PreferedOrderCat", "SatisfactionScore",
        "MaritalStatus", "OrderAmountHikeFromlastYear", "CouponUsed", "OrderCount", "DaySinceLastOrder",
        "CashbackAmount"]


def _replace(c: str) -> str:
    return f"CASE {c} WHEN 'Mobile Phone' THEN 'Mobile' WHEN 'Credit Card' THEN 'CC' ELSE {c} END AS {c}"


def _nan_to_null(c: str) -> str:
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}"


NORMALIZE_CATEGORIES_SQL = "SELECT " + ", ".join(_replace(c) if c in _TEXT else c for c in _ALL) + \
    " FROM churn_customers"

CHURN_CLEANING_SQL = "SELECT " + ", ".join(
    _replace(c) if c in _TEXT else _nan_to_null(c) if c in _DOUBLES else c for c in _ALL) + " FROM churn_customers"

TRAIN_TEST_SPLIT_SQL = """
SELECT CustomerID,
       CASE WHEN CAST(('0x' || substr(md5('42:' || CAST(CustomerID AS VARCHAR)), 1, 8)) AS UBIGINT) % 100 < 20
            THEN 'test' ELSE 'train' END AS split
FROM churn_customers
"""

COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS \"column\", '{'categorical' if c in _TEXT else 'numeric'}' AS role, "
    f"COUNT(*) FILTER (WHERE {c} IS NULL" + (f" OR isnan({c})" if c in _DOUBLES else "") +
    ") AS missing, COUNT(*) AS rows FROM churn_customers" for c in _ALL if c != "CustomerID")

_PROFILE = ", ".join(_nan_to_null(c).split(" AS ")[0] + f" AS {c}" if c in _DOUBLES else c
                     for c in _ALL if c != "CustomerID")

DUPLICATE_CHECK_SQL = f"""
WITH g AS (SELECT COUNT(*) AS n FROM (SELECT {_PROFILE} FROM churn_customers) p
           GROUP BY {", ".join(c for c in _ALL if c != "CustomerID")})
SELECT COALESCE(SUM(n - 1), 0) > 0 AS has_duplicates, CAST(COALESCE(SUM(n - 1), 0) AS BIGINT) AS repeated_rows FROM g
"""

DUPLICATE_GROUPS_SQL = f"""
WITH p AS (SELECT CustomerID, {_PROFILE} FROM churn_customers)
SELECT MIN(CustomerID) AS first_customer_id, COUNT(*) AS copies, list_sort(list(CustomerID)) AS customer_ids
FROM p GROUP BY {", ".join(c for c in _ALL if c != "CustomerID")} HAVING COUNT(*) > 1
"""

CATEGORICAL_VALUES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS \"column\", {c} AS value, COUNT(*) AS rows FROM churn_customers GROUP BY {c}" for c in _TEXT)

CHURN_RATE_BY_LEVEL_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS \"column\", {c} AS level, COUNT(*) AS customers, "
    f"COUNT(*) FILTER (WHERE Churn = 1) AS churned, "
    f"CAST(COUNT(*) FILTER (WHERE Churn = 1) AS DOUBLE) / COUNT(*) AS churn_rate "
    f"FROM ({CHURN_CLEANING_SQL}) c GROUP BY {c}" for c in _TEXT)

TABLE_PREVIEW_SQL = "SELECT * FROM churn_customers ORDER BY CustomerID LIMIT 5"

_TRAIN = f"""
(SELECT c.* FROM ({CHURN_CLEANING_SQL}) c JOIN ({TRAIN_TEST_SPLIT_SQL}) s USING (CustomerID) WHERE s.split = 'train')
"""

PREPROCESSING_STATS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS \"column\", AVG(CAST({c} AS DOUBLE)) AS mean, "
    f"sqrt(SUM(power(COALESCE(CAST({c} AS DOUBLE), m) - m, 2)) / COUNT(*)) AS std "
    f"FROM {_TRAIN} t, (SELECT AVG(CAST({c} AS DOUBLE)) AS m FROM {_TRAIN} t2) mm" for c in _NUM)

_STATS = f"(SELECT * FROM ({PREPROCESSING_STATS_SQL}) s)"

IMPUTE_MEAN_SQL = "SELECT c.CustomerID, " + ", ".join(
    f"COALESCE(CAST(c.{col} AS DOUBLE), (SELECT mean FROM {_STATS} WHERE \"column\" = '{col}')) AS {col}"
    for col in _NUM) + f" FROM ({CHURN_CLEANING_SQL}) c"

STANDARDIZE_SQL = "SELECT i.CustomerID, " + ", ".join(
    f"CASE WHEN (SELECT std FROM {_STATS} WHERE \"column\" = '{col}') = 0 THEN 0.0 ELSE "
    f"(i.{col} - (SELECT mean FROM {_STATS} WHERE \"column\" = '{col}')) / "
    f"(SELECT std FROM {_STATS} WHERE \"column\" = '{col}') END AS {col}"
    for col in _NUM) + f" FROM ({IMPUTE_MEAN_SQL}) i"

MAJORITY_BASELINE_SQL = f"""
WITH s AS (SELECT c.Churn, t.split FROM churn_customers c JOIN ({TRAIN_TEST_SPLIT_SQL}) t USING (CustomerID)),
m AS (SELECT CASE WHEN SUM(Churn) * 2 > COUNT(*) THEN 1 ELSE 0 END AS p FROM s WHERE split = 'train')
SELECT split, COUNT(*) AS rows, (SELECT p FROM m) AS predicted_label,
       AVG(CASE WHEN Churn = (SELECT p FROM m) THEN 1.0 ELSE 0.0 END) AS accuracy
FROM s GROUP BY split
"""
