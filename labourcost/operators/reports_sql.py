"""Oracle SQL (DuckDB) for the reports in :mod:`labourcost.operators.reports`."""

from labourcost.operators.base_sql import blank, query, rate

_UTC_DAYS = "CAST((epoch_us(loaded_at) - ((epoch_us(loaded_at) % 86400000000 + 86400000000) % 86400000000)) // 86400000000 AS INTEGER)"

BRANCH_RATE_RANK = query(
    """SELECT year, month, branch_id, salary_per_hour,
       CAST(RANK() OVER (PARTITION BY year, month ORDER BY salary_per_hour DESC NULLS LAST) AS INTEGER) AS rank
FROM rates"""
)

BRANCH_RATE_MONTH_CHANGE = query(
    """SELECT r.year, r.month, r.branch_id, r.salary_per_hour, p.salary_per_hour AS prev_rate,
       CAST(r.salary_per_hour - p.salary_per_hour AS DECIMAL(19, 4)) AS change
FROM rates r
LEFT JOIN rates p
  ON p.branch_id IS NOT DISTINCT FROM r.branch_id
 AND make_date(p.year, p.month, 1) = make_date(r.year, r.month, 1) - INTERVAL 1 MONTH"""
)

TOP_COST_BRANCH_MONTHS = query(
    """SELECT * FROM (
    SELECT year, month, branch_id, salary_per_hour,
           CAST(RANK() OVER (ORDER BY salary_per_hour DESC) AS INTEGER) AS rank
    FROM rates WHERE salary_per_hour IS NOT NULL) q
WHERE rank <= 10"""
)

SHIFT_LENGTH_HISTOGRAM = query(
    """SELECT r.branch_id, CAST(least(floor(t.seconds / 3600), 12) AS INTEGER) AS bucket, COUNT(*) AS shifts
FROM typed t JOIN roster r USING (employee_id)
WHERE NOT t.invalid
GROUP BY r.branch_id, bucket"""
)

MISSING_CLOCK_RATE_BY_BRANCH = query(
    """SELECT r.branch_id, COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE checkin_s IS NULL) AS missing_checkin,
       COUNT(*) FILTER (WHERE checkout_s IS NULL) AS missing_checkout,
       COUNT(*) FILTER (WHERE checkin_s > checkout_s) AS reversed,
       CAST(COUNT(*) FILTER (WHERE invalid) AS DOUBLE) / COUNT(*) AS bad_share
FROM typed t JOIN roster r USING (employee_id)
GROUP BY r.branch_id"""
)

_PRESENT = """present AS (
    SELECT m.employee_id, m.year, m.month, m.tainted, r.branch_id, r.salary,
           (make_date(m.year, m.month, 1) IS NOT DISTINCT FROM r.join_month
            OR make_date(m.year, m.month, 1) IS NOT DISTINCT FROM r.resign_month) AS boundary
    FROM month_state m JOIN roster r USING (employee_id)
)"""

EXCLUDED_SALARY_SHARE = query(
    """SELECT year, month, branch_id,
       CAST(SUM(salary) AS DECIMAL(28, 2)) AS salary_present,
       CAST(SUM(salary) FILTER (WHERE NOT tainted AND NOT boundary) AS DECIMAL(28, 2)) AS salary_counted,
       CASE WHEN SUM(salary) IS NOT NULL AND SUM(salary) <> 0 THEN
            1.0 - coalesce(CAST(SUM(salary) FILTER (WHERE NOT tainted AND NOT boundary) AS DOUBLE), 0.0)
                  / CAST(SUM(salary) AS DOUBLE) END AS excluded_share
FROM present GROUP BY year, month, branch_id""",
    _PRESENT,
)

MISSING_RATE_BRANCH_MONTHS = query(
    """SELECT p.year, p.month, p.branch_id, COUNT(*) AS employee_months,
       COUNT(*) FILTER (WHERE tainted) AS tainted,
       COUNT(*) FILTER (WHERE NOT tainted AND boundary) AS boundary
FROM present p
WHERE NOT EXISTS (SELECT 1 FROM rates r WHERE r.year = p.year AND r.month = p.month
                  AND r.branch_id IS NOT DISTINCT FROM p.branch_id)
GROUP BY p.year, p.month, p.branch_id""",
    _PRESENT,
)

BRANCH_ACTIVE_EMPLOYEES = query(
    """SELECT CAST(year(t.date) AS INTEGER) AS year, CAST(month(t.date) AS INTEGER) AS month, r.branch_id,
       COUNT(DISTINCT t.employee_id) AS employees, COUNT(*) AS rows
FROM timesheets t JOIN roster r USING (employee_id)
WHERE t.date IS NOT NULL
GROUP BY 1, 2, 3"""
)

SHIFTS_OUTSIDE_EMPLOYMENT = query(
    """SELECT * FROM (
    SELECT t.timesheet_id, t.employee_id, t.date, r.join_month, r.resign_month,
           CASE WHEN date_trunc('month', t.date) < r.join_month THEN 'before_join'
                WHEN date_trunc('month', t.date) > r.resign_month THEN 'after_resign' END AS side
    FROM typed t JOIN roster r USING (employee_id)) q
WHERE side IS NOT NULL"""
)

EMPLOYEES_WITHOUT_SHIFTS = query(
    """SELECT * FROM roster r
WHERE NOT EXISTS (SELECT 1 FROM timesheets t WHERE t.employee_id = r.employee_id)"""
)

DATA_QUALITY_SUMMARY = query(
    f"""SELECT year, month, COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE employee_id IS NULL) AS null_employee,
       COUNT(*) FILTER (WHERE employee_id IS NOT NULL
                        AND NOT EXISTS (SELECT 1 FROM employees e WHERE e.employe_id = a.employee_id)) AS unknown_employee,
       COUNT(*) FILTER (WHERE {blank('checkin')} OR {blank('checkout')}) AS missing_time,
       COUNT(*) FILTER (WHERE (NOT {blank('checkin')} AND checkin_s IS NULL)
                           OR (NOT {blank('checkout')} AND checkout_s IS NULL)) AS malformed_time,
       COUNT(*) FILTER (WHERE checkin_s > checkout_s) AS reversed,
       COUNT(*) FILTER (WHERE checkin_s = checkout_s) AS zero_length,
       COUNT(*) - COUNT(DISTINCT (timesheet_id, employee_id, date, checkin, checkout, loaded_at)) AS duplicates
FROM ts_all a WHERE date IS NOT NULL
GROUP BY year, month"""
)

LATE_ARRIVALS = query(
    f"""SELECT year, month, COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE late) AS late_rows,
       COUNT(*) FILTER (WHERE late AND employee_id IS NOT NULL AND invalid) AS invalid_late,
       CAST(MAX(load_day - (date - DATE '1970-01-01')) AS INTEGER) AS max_delay_days
FROM (SELECT *, {_UTC_DAYS} AS load_day,
             epoch_us(loaded_at) >= CAST(((CAST(date_trunc('month', date) + INTERVAL 1 MONTH AS DATE) - DATE '1970-01-01') + 7) AS BIGINT) * 86400000000 AS late
      FROM ts_all WHERE date IS NOT NULL) q
GROUP BY year, month"""
)

DAILY_LOAD_VOLUME = query(
    f"""SELECT DATE '1970-01-01' + load_day AS load_date, COUNT(*) AS rows,
       COUNT(DISTINCT date_trunc('month', date)) AS months_touched,
       COUNT(*) FILTER (WHERE load_day - (date - DATE '1970-01-01') > 4) AS late_rows,
       COUNT(*) FILTER (WHERE date IS NULL) AS null_dates
FROM (SELECT *, {_UTC_DAYS} AS load_day FROM timesheets) q
GROUP BY load_day"""
)

EMPLOYEE_RATE_OUTLIERS = query(
    f"""SELECT * FROM (
    SELECT f.employee_id, f.year, f.month, f.branch_id, f.salary, f.seconds,
           {rate('f.salary', 'f.seconds')} AS salary_per_hour, r.salary_per_hour AS branch_rate,
           CAST({rate('f.salary', 'f.seconds')} AS DOUBLE) / CAST(r.salary_per_hour AS DOUBLE) AS ratio
    FROM full_months f
    JOIN rates r ON r.year = f.year AND r.month = f.month AND r.branch_id IS NOT DISTINCT FROM f.branch_id
    WHERE r.salary_per_hour > 0 AND {rate('f.salary', 'f.seconds')} IS NOT NULL) q
WHERE ratio >= 3.0 OR ratio <= 1.0 / 3.0"""
)

PAYROLL_COST_BY_BRANCH = query(
    """SELECT coalesce(p.year, c.year) AS year, coalesce(p.month, c.month) AS month,
       coalesce(p.branch_id, c.branch_id) AS branch_id,
       coalesce(p.payroll_employees, 0) AS payroll_employees, p.payroll_salary,
       coalesce(c.clocked_employees, 0) AS clocked_employees, c.clocked_salary, c.rate_salary
FROM payroll_totals p
FULL JOIN clocked_totals c
  ON p.year = c.year AND p.month = c.month AND p.branch_id IS NOT DISTINCT FROM c.branch_id""",
    _PRESENT
    + """, calendar AS (
    SELECT DISTINCT CAST(date_trunc('month', date) AS DATE) AS m FROM timesheets WHERE date IS NOT NULL
), payroll_totals AS (
    SELECT CAST(year(c.m) AS INTEGER) AS year, CAST(month(c.m) AS INTEGER) AS month, r.branch_id,
           COUNT(*) AS payroll_employees, CAST(SUM(r.salary) AS DECIMAL(28, 2)) AS payroll_salary
    FROM roster r JOIN calendar c
      ON c.m >= coalesce(r.join_month, c.m) AND c.m <= coalesce(r.resign_month, c.m)
    GROUP BY 1, 2, 3
), clocked_totals AS (
    SELECT year, month, branch_id, COUNT(*) AS clocked_employees,
           CAST(SUM(salary) AS DECIMAL(28, 2)) AS clocked_salary,
           CAST(SUM(salary) FILTER (WHERE NOT tainted AND NOT boundary) AS DECIMAL(28, 2)) AS rate_salary
    FROM present GROUP BY year, month, branch_id
)""",
)
