"""Oracle SQL (DuckDB) for :mod:`labourcost.operators.history` and :mod:`labourcost.operators.repair`."""

from labourcost.operators.base_sql import query, rate

PERIODS = """entries AS (
    SELECT employee_id, effective_date, branch_id, salary
    FROM employee_changes
    WHERE employee_id IS NOT NULL AND effective_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY employee_id, effective_date ORDER BY recorded_at DESC, change_id DESC) = 1
), starts AS (
    SELECT * FROM entries
    WINDOW w AS (PARTITION BY employee_id ORDER BY effective_date)
    QUALIFY row_number() OVER w = 1 OR branch_id IS DISTINCT FROM lag(branch_id) OVER w
        OR salary IS DISTINCT FROM lag(salary) OVER w
), periods AS (
    SELECT employee_id, effective_date AS valid_from,
           CAST(lead(effective_date) OVER (PARTITION BY employee_id ORDER BY effective_date) - INTERVAL 1 DAY AS DATE) AS valid_to,
           branch_id, salary
    FROM starts
)"""

MONTHS = f"""{PERIODS}, moved AS (
    SELECT m.employee_id, m.year, m.month, m.year * 12 + m.month AS i, m.seconds,
           CASE WHEN p.employee_id IS NULL THEN m.branch_id ELSE p.branch_id END AS branch_id,
           CASE WHEN p.employee_id IS NULL THEN m.salary ELSE p.salary END AS salary
    FROM full_months m LEFT JOIN periods p
      ON m.employee_id = p.employee_id
     AND make_date(m.year, m.month, 1) BETWEEN p.valid_from AND coalesce(p.valid_to, DATE '9999-12-31')
)"""

EMPLOYEE_HISTORY_JOB = query("SELECT * FROM periods", PERIODS)

TRANSFER_AWARE_RATE_JOB = query(
    f"""SELECT CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month, branch_id,
       {rate('SUM(salary)', 'SUM(seconds)')} AS salary_per_hour
FROM moved GROUP BY year, month, branch_id""",
    MONTHS,
)

BRANCH_RATE_CHANGE_DRIVERS = query(
    """SELECT e.year, e.month, e.branch_id, b - a AS leavers_effect, c - b AS pay_effect, d - c AS hours_effect,
       e.rate - d AS joiners_effect, e.rate - a AS change
FROM everyone e
JOIN (SELECT i, branch_id, rate AS a FROM everyone) l ON l.i = e.i - 1 AND l.branch_id IS NOT DISTINCT FROM e.branch_id
LEFT JOIN stayers s ON s.i = e.i AND s.branch_id IS NOT DISTINCT FROM e.branch_id""",
    f"""{MONTHS}, everyone AS (
    SELECT CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month, i, branch_id,
           {rate('SUM(salary)', 'SUM(seconds)')} AS rate
    FROM moved GROUP BY year, month, i, branch_id
), stayers AS (
    SELECT n.i, n.branch_id, {rate('SUM(o.salary)', 'SUM(o.seconds)')} AS b,
           {rate('SUM(n.salary)', 'SUM(o.seconds)')} AS c, {rate('SUM(n.salary)', 'SUM(n.seconds)')} AS d
    FROM moved n JOIN moved o
      ON n.employee_id = o.employee_id AND o.i = n.i - 1 AND n.branch_id IS NOT DISTINCT FROM o.branch_id
    GROUP BY n.i, n.branch_id
)""",
)

STAGING_REPAIR_JOB = """WITH latest AS (
    SELECT DISTINCT timesheet_id, employee_id, date, checkin, checkout, loaded_at
    FROM timesheets
    WHERE timesheet_id IS NOT NULL
    QUALIFY rank() OVER (PARTITION BY timesheet_id ORDER BY loaded_at DESC NULLS LAST) = 1
)
SELECT * FROM latest QUALIFY count(*) OVER (PARTITION BY timesheet_id) = 1
"""
