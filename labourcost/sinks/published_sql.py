"""Oracle SQL (DuckDB) for the loads and comparisons in :mod:`labourcost.sinks.published`
and the jobs in :mod:`labourcost.plans.jobs`, over the staged tables and the
published table ``salary_per_hour`` as given."""

from labourcost.operators.base_sql import ISO_DATE, blank, query

_KEY = """t.year IS NOT DISTINCT FROM b.year AND t.month IS NOT DISTINCT FROM b.month
 AND t.branch_id IS NOT DISTINCT FROM b.branch_id"""

OVERWRITE_LOAD = query("SELECT * FROM rates")

FULL_REFRESH_JOB = OVERWRITE_LOAD

APPEND_LOAD = query(
    """SELECT year, month, branch_id, salary_per_hour FROM salary_per_hour
UNION ALL
SELECT year, month, branch_id, salary_per_hour FROM rates"""
)

UPDATE_LOAD = query(
    f"""SELECT t.year, t.month, t.branch_id,
       CASE WHEN b.matched THEN b.salary_per_hour ELSE t.salary_per_hour END AS salary_per_hour
FROM salary_per_hour t
LEFT JOIN (SELECT *, true AS matched FROM rates) b ON {_KEY}"""
)

UPSERT_LOAD = query(
    f"""SELECT t.year, t.month, t.branch_id,
       CASE WHEN b.matched THEN b.salary_per_hour ELSE t.salary_per_hour END AS salary_per_hour
FROM salary_per_hour t
LEFT JOIN (SELECT *, true AS matched FROM rates) b ON {_KEY}
UNION ALL
SELECT b.year, b.month, b.branch_id, b.salary_per_hour FROM rates b
WHERE NOT EXISTS (SELECT 1 FROM salary_per_hour t WHERE {_KEY})"""
)

INCREMENTAL_REFRESH_JOB = query(
    f"""SELECT t.year, t.month, t.branch_id,
       CASE WHEN b.matched THEN b.salary_per_hour ELSE t.salary_per_hour END AS salary_per_hour
FROM salary_per_hour t
LEFT JOIN (SELECT *, true AS matched FROM batch) b ON {_KEY}
UNION ALL
SELECT b.year, b.month, b.branch_id, b.salary_per_hour FROM batch b
WHERE NOT EXISTS (SELECT 1 FROM salary_per_hour t WHERE {_KEY})""",
    """batch AS (
    SELECT * FROM rates r WHERE EXISTS (
        SELECT 1 FROM timesheets s
        WHERE s.date IS NOT NULL AND epoch_us(s.loaded_at) >= epoch_us(TIMESTAMPTZ '2021-09-01 00:00:00+00')
          AND year(s.date) = r.year AND month(s.date) = r.month))""",
)

LOAD_ACTIONS = query(
    f"""SELECT b.year, b.month, b.branch_id, b.salary_per_hour,
       CASE WHEN COUNT(t.one) > 0 THEN 'update' ELSE 'insert' END AS action,
       COUNT(t.one) AS published_rows
FROM rates b LEFT JOIN (SELECT *, 1 AS one FROM salary_per_hour) t ON {_KEY}
GROUP BY b.year, b.month, b.branch_id, b.salary_per_hour"""
)

STALE_TARGET_KEYS = query(
    f"""SELECT year, month, branch_id, COUNT(*) AS rows FROM salary_per_hour t
WHERE NOT EXISTS (SELECT 1 FROM rates b WHERE {_KEY})
GROUP BY year, month, branch_id"""
)

RATE_CHANGES_VS_PUBLISHED = query(
    f"""SELECT coalesce(t.year, b.year) AS year, coalesce(t.month, b.month) AS month,
       CASE WHEN t.n IS NOT NULL THEN t.branch_id ELSE b.branch_id END AS branch_id,
       coalesce(t.n, 0) AS published_rows,
       CASE WHEN t.n = 1 THEN t.lo END AS published_rate,
       b.salary_per_hour AS computed_rate,
       CASE WHEN t.n IS NULL THEN 'new'
            WHEN b.present IS NULL THEN 'stale'
            WHEN b.salary_per_hour IS NULL AND t.rated = 0 THEN 'same'
            WHEN b.salary_per_hour IS NOT NULL AND t.rated = t.n AND t.lo = b.salary_per_hour
                 AND t.hi = b.salary_per_hour THEN 'same'
            ELSE 'changed' END AS status
FROM (SELECT year, month, branch_id, COUNT(*) AS n, MIN(salary_per_hour) AS lo, MAX(salary_per_hour) AS hi,
             COUNT(salary_per_hour) AS rated
      FROM salary_per_hour GROUP BY year, month, branch_id) t
FULL OUTER JOIN (SELECT *, true AS present FROM rates) b ON {_KEY}"""
)

STRICT_FULL_REFRESH_JOB = query(
    """SELECT year, month, branch_id, salary_per_hour FROM salary_per_hour WHERE EXISTS (SELECT 1 FROM bad)
UNION ALL
SELECT year, month, branch_id, salary_per_hour FROM rates WHERE NOT EXISTS (SELECT 1 FROM bad)""",
    f"""bad AS (
    SELECT timesheet_id AS id FROM ts_all
    WHERE (NOT {blank('checkin')} AND checkin_s IS NULL) OR (NOT {blank('checkout')} AND checkout_s IS NULL)
    UNION ALL
    SELECT employe_id AS id FROM employees
    WHERE (join_date <> '' AND NOT (regexp_full_match(join_date, '{ISO_DATE}') AND TRY_CAST(join_date AS DATE) IS NOT NULL))
       OR (resign_date <> '' AND NOT (regexp_full_match(resign_date, '{ISO_DATE}') AND TRY_CAST(resign_date AS DATE) IS NOT NULL)))""",
)
