"""Oracle SQL (DuckDB) for the clock-record operators in :mod:`labourcost.operators.shifts`."""

from labourcost.operators.base_sql import blank, query

TYPED_TIMESHEETS = query(
    "SELECT timesheet_id, employee_id, date, year, month, checkin_s, checkout_s, seconds, invalid FROM typed"
)

INVALID_SHIFTS = query(
    """SELECT timesheet_id, employee_id, date, checkin, checkout,
       CASE WHEN checkin_s IS NULL OR checkout_s IS NULL THEN 'missing' ELSE 'reversed' END AS reason
FROM typed WHERE invalid"""
)

MONTHLY_HOURS = query("SELECT * FROM hours")

UNTAINTED_SHIFTS = query(
    """SELECT t.timesheet_id, t.employee_id, t.date, t.year, t.month, t.seconds
FROM typed t JOIN month_state m USING (employee_id, year, month) WHERE NOT m.tainted"""
)

TAINTED_EMPLOYEE_MONTHS = query(
    """SELECT employee_id, year, month, COUNT(*) AS shifts,
       COUNT(*) FILTER (WHERE checkin_s IS NULL OR checkout_s IS NULL) AS missing,
       COUNT(*) FILTER (WHERE checkin_s > checkout_s) AS reversed,
       CAST(coalesce(SUM(seconds) FILTER (WHERE NOT invalid), 0) AS BIGINT) AS valid_seconds
FROM typed GROUP BY employee_id, year, month HAVING bool_or(invalid)"""
)

ATTENDANCE_DAYS = query(
    """SELECT t.employee_id, t.year, t.month, COUNT(DISTINCT t.date) AS days, COUNT(*) AS shifts,
       CAST(SUM(t.seconds) AS BIGINT) AS seconds
FROM typed t JOIN month_state m USING (employee_id, year, month) WHERE NOT m.tainted
GROUP BY t.employee_id, t.year, t.month"""
)

TIMESHEET_QUARANTINE = query(
    f"""SELECT * FROM (
    SELECT timesheet_id, employee_id, date, checkin, checkout, loaded_at,
           CASE WHEN employee_id IS NULL THEN 'no_employee'
                WHEN date IS NULL THEN 'no_date'
                WHEN NOT {blank('checkin')} AND checkin_s IS NULL THEN 'malformed_checkin'
                WHEN NOT {blank('checkout')} AND checkout_s IS NULL THEN 'malformed_checkout'
                WHEN {blank('checkin')} THEN 'missing_checkin'
                WHEN {blank('checkout')} THEN 'missing_checkout'
                WHEN checkin_s > checkout_s THEN 'reversed' END AS reason
    FROM ts_all) q
WHERE reason IS NOT NULL"""
)

MALFORMED_CLOCK_TIMES = query(
    f"""SELECT timesheet_id, employee_id, date, 'checkin' AS side, checkin AS value
FROM ts_all WHERE NOT {blank('checkin')} AND checkin_s IS NULL
UNION ALL
SELECT timesheet_id, employee_id, date, 'checkout' AS side, checkout AS value
FROM ts_all WHERE NOT {blank('checkout')} AND checkout_s IS NULL"""
)

DUPLICATE_TIMESHEET_ROWS = query(
    """SELECT timesheet_id, employee_id, date, checkin, checkout, loaded_at, COUNT(*) AS copies
FROM timesheets GROUP BY ALL HAVING COUNT(*) > 1"""
)

CONFLICTING_TIMESHEET_IDS = query(
    """SELECT timesheet_id, COUNT(*) AS rows,
       COUNT(DISTINCT (employee_id, date, checkin, checkout, loaded_at)) AS versions,
       MIN(loaded_at) AS first_loaded_at, MAX(loaded_at) AS last_loaded_at,
       COUNT(DISTINCT coalesce(checkout, chr(0) || 'null')) > 1 AS checkout_changed
FROM timesheets GROUP BY timesheet_id
HAVING COUNT(DISTINCT (employee_id, date, checkin, checkout, loaded_at)) > 1"""
)

UNKNOWN_EMPLOYEE_SHIFTS = query(
    """SELECT employee_id, COUNT(*) AS rows, MIN(date) AS first_date, MAX(date) AS last_date
FROM timesheets t
WHERE employee_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM employees e WHERE e.employe_id = t.employee_id)
GROUP BY employee_id"""
)

OVERLAPPING_SHIFTS = query(
    """SELECT d.employee_id, d.date, d.shifts, p.overlaps, d.total_seconds, c.covered_seconds
FROM (SELECT employee_id, date, COUNT(*) AS shifts, CAST(SUM(seconds) AS BIGINT) AS total_seconds
      FROM valid GROUP BY employee_id, date) d
JOIN (SELECT a.employee_id, a.date, COUNT(*) AS overlaps
      FROM valid a JOIN valid b
        ON a.employee_id = b.employee_id AND a.date = b.date AND a.rid < b.rid
       AND greatest(a.checkin_s, b.checkin_s) < least(a.checkout_s, b.checkout_s)
      GROUP BY a.employee_id, a.date) p USING (employee_id, date)
JOIN (SELECT employee_id, date, CAST(SUM(hi - lo) AS BIGINT) AS covered_seconds
      FROM (SELECT employee_id, date, island, MIN(a) AS lo, MAX(b) AS hi
            FROM (SELECT *, SUM(starts) OVER (PARTITION BY employee_id, date ORDER BY a, b
                                              ROWS UNBOUNDED PRECEDING) AS island
                  FROM (SELECT employee_id, date, a, b,
                               CASE WHEN a >= coalesce(MAX(b) OVER (PARTITION BY employee_id, date ORDER BY a, b
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), -1) THEN 1 ELSE 0 END AS starts
                        FROM (SELECT employee_id, date, checkin_s AS a, checkout_s AS b
                              FROM valid WHERE checkout_s > checkin_s) s) m) i
            GROUP BY employee_id, date, island) g
      GROUP BY employee_id, date) c USING (employee_id, date)""",
    "valid AS (SELECT row_number() OVER () AS rid, * FROM typed WHERE NOT invalid)",
)
