"""Shared building blocks of the oracle SQL (DuckDB dialect).

The oracle SQL states what the operators compute, independently of the
DataFrame code, over the staged tables registered as views under their own
names.  Tests run it in DuckDB and compare the results with Spark's.
"""

CLOCK = "[0-9]{1,2}:[0-9]{1,2}(:[0-9]{1,2})?"
ISO_DATE = "[0-9]{4}-[0-9]{2}-[0-9]{2}"


def rate(salary: str, seconds: str) -> str:
    """Exact salary * 3600 / seconds, rounded half away from zero to 4 places, as DECIMAL(18,4)."""
    return (
        f"CAST(CASE WHEN {salary} IS NOT NULL AND {seconds} > 0 THEN "
        f"CAST(sign({salary}) * ((abs(CAST({salary} * 100 AS HUGEINT)) * 720000 + {seconds}) // (2 * {seconds})) "
        f"AS DECIMAL(18, 0)) * CAST(0.0001 AS DECIMAL(5, 4)) END AS DECIMAL(18, 4))"
    )


def month_of(text: str) -> str:
    return (
        f"CAST(date_trunc('month', CASE WHEN regexp_full_match({text}, '{ISO_DATE}') "
        f"THEN TRY_CAST({text} AS DATE) END) AS DATE)"
    )


def _parts(col: str) -> str:
    return (
        f"CASE WHEN regexp_full_match(replace({col}, '\"', ''), '{CLOCK}') "
        f"THEN list_transform(string_split(replace({col}, '\"', ''), ':'), lambda x: CAST(x AS INTEGER)) END"
    )


def _seconds(parts: str) -> str:
    return (
        f"CASE WHEN {parts}[1] <= 23 AND {parts}[2] <= 59 AND coalesce({parts}[3], 0) <= 59 "
        f"THEN {parts}[1] * 3600 + {parts}[2] * 60 + coalesce({parts}[3], 0) END"
    )


def blank(col: str) -> str:
    return f"coalesce(replace({col}, '\"', '') = '', true)"


CTES = f"""
ts_parts AS (
    SELECT *, {_parts('checkin')} AS _ci, {_parts('checkout')} AS _co
    FROM timesheets
), ts_clock AS (
    SELECT timesheet_id, employee_id, date, checkin, checkout, loaded_at,
           CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
           {_seconds('_ci')} AS checkin_s, {_seconds('_co')} AS checkout_s
    FROM ts_parts
), ts_all AS (
    SELECT *, CAST(checkout_s - checkin_s AS BIGINT) AS seconds,
           (checkin_s IS NULL OR checkout_s IS NULL OR checkin_s > checkout_s) AS invalid
    FROM ts_clock
), typed AS (
    SELECT * FROM ts_all WHERE employee_id IS NOT NULL AND date IS NOT NULL
), typed_emp AS (
    SELECT employe_id AS employee_id, branch_id, salary,
           {month_of('join_date')} AS join_month, {month_of('resign_date')} AS resign_month
    FROM employees
), roster AS (
    SELECT employee_id, any_value(branch_id) AS branch_id, any_value(salary) AS salary,
           any_value(join_month) AS join_month, any_value(resign_month) AS resign_month
    FROM typed_emp
    WHERE employee_id IS NOT NULL
    GROUP BY employee_id
    HAVING count(*) = 1
), month_state AS (
    SELECT employee_id, year, month, CAST(SUM(seconds) AS BIGINT) AS seconds, COUNT(*) AS shifts,
           bool_or(invalid) AS tainted
    FROM typed
    GROUP BY employee_id, year, month
), hours AS (
    SELECT employee_id, year, month, seconds, shifts FROM month_state WHERE NOT tainted
), emp_months AS (
    SELECT h.employee_id, h.year, h.month, r.branch_id, r.salary, h.seconds, r.join_month, r.resign_month
    FROM hours h JOIN roster r ON h.employee_id = r.employee_id
), full_months AS (
    SELECT * FROM emp_months
    WHERE make_date(year, month, 1) IS DISTINCT FROM join_month
      AND make_date(year, month, 1) IS DISTINCT FROM resign_month
), rates AS (
    SELECT CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month, CAST(branch_id AS BIGINT) AS branch_id,
           {rate('SUM(salary)', 'SUM(seconds)')} AS salary_per_hour
    FROM full_months
    GROUP BY year, month, branch_id
)"""


def query(body: str, extra_ctes: str = "") -> str:
    """A full statement: the shared CTEs, optional extra CTEs, then ``body``."""
    extra = f", {extra_ctes}" if extra_ctes else ""
    return f"WITH {CTES}{extra}\n{body}\n"
