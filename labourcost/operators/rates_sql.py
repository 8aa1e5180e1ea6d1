"""Oracle SQL (DuckDB) for the rate operators in :mod:`labourcost.operators.rates`."""

from labourcost.operators.base_sql import query, rate

EMPLOYEE_MONTHS = query("SELECT * FROM emp_months")

FULL_EMPLOYEE_MONTHS = query("SELECT * FROM full_months")

BRANCH_TOTALS = query(
    """SELECT year, month, branch_id, COUNT(*) AS employees,
       CAST(SUM(salary) AS DECIMAL(28, 2)) AS salary_total, CAST(SUM(seconds) AS BIGINT) AS seconds
FROM full_months GROUP BY year, month, branch_id"""
)

BRANCH_HOURLY_RATE = query("SELECT * FROM rates")

BRANCH_HOURLY_RATE_FLOAT = query(
    """SELECT year, month, branch_id,
       CASE WHEN SUM(seconds) > 0 THEN
            round_even(coalesce(CAST(SUM(salary) AS DOUBLE), 0.0) / (CAST(SUM(seconds) AS DOUBLE) / 3600.0) * 10000.0, 0) / 10000.0
       END AS salary_per_hour
FROM full_months WHERE branch_id IS NOT NULL GROUP BY year, month, branch_id"""
)

BRANCH_HOURLY_RATE_EMPLOYMENT_RANGE = query(
    f"""SELECT year, month, branch_id, {rate('SUM(salary)', 'SUM(seconds)')} AS salary_per_hour
FROM emp_months
WHERE (join_month IS NULL OR make_date(year, month, 1) > join_month)
  AND (resign_month IS NULL OR make_date(year, month, 1) < resign_month)
GROUP BY year, month, branch_id"""
)

EMPLOYEE_MONTH_RATE = query(
    f"""SELECT employee_id, year, month, branch_id, salary, seconds,
       {rate('salary', 'seconds')} AS salary_per_hour
FROM full_months"""
)

BRANCH_YEARLY_RATE = query(
    f"""SELECT year, branch_id, {rate('SUM(salary)', 'SUM(seconds)')} AS salary_per_hour,
       COUNT(*) AS employee_months
FROM full_months GROUP BY year, branch_id"""
)

BRANCH_RATE_ROLLUP = query(
    f"""SELECT CASE GROUPING(year, month, branch_id) WHEN 0 THEN 'branch_month' WHEN 1 THEN 'month'
                WHEN 3 THEN 'year' ELSE 'all' END AS level,
       year, month, branch_id, {rate('SUM(salary)', 'SUM(seconds)')} AS salary_per_hour
FROM full_months GROUP BY ROLLUP (year, month, branch_id)"""
)

BRANCH_RATE_ROLLING_QUARTER = query(
    f"""SELECT year, month, branch_id,
       {rate('SUM(s) OVER w', 'SUM(t) OVER w')} AS salary_per_hour,
       SUM(n) OVER w AS employee_months
FROM (SELECT year, month, branch_id, SUM(salary) AS s, SUM(seconds) AS t, COUNT(*) AS n
      FROM full_months GROUP BY year, month, branch_id) m
WINDOW w AS (PARTITION BY branch_id ORDER BY year * 12 + month - 1 RANGE BETWEEN 2 PRECEDING AND CURRENT ROW)"""
)
