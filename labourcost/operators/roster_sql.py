"""Oracle SQL (DuckDB) for the roster operators in :mod:`labourcost.operators.roster`
and the typing step of :mod:`labourcost.operators.typed`."""

from labourcost.operators.base_sql import ISO_DATE, query

TYPED_EMPLOYEES = query("SELECT * FROM typed_emp")

CLEAN_ROSTER = query("SELECT * FROM roster")

REPEATED_EMPLOYEE_IDS = query(
    """SELECT employe_id, copies, len(differing) = 0 AS identical, differing
FROM (
    SELECT employe_id, COUNT(*) AS copies,
           list_filter([
               CASE WHEN COUNT(DISTINCT branch_id) + (COUNT(*) > COUNT(branch_id))::INT > 1 THEN 'branch_id' END,
               CASE WHEN COUNT(DISTINCT salary) + (COUNT(*) > COUNT(salary))::INT > 1 THEN 'salary' END,
               CASE WHEN COUNT(DISTINCT join_date) + (COUNT(*) > COUNT(join_date))::INT > 1 THEN 'join_date' END,
               CASE WHEN COUNT(DISTINCT resign_date) + (COUNT(*) > COUNT(resign_date))::INT > 1 THEN 'resign_date' END
           ], lambda x: x IS NOT NULL) AS differing
    FROM employees
    WHERE employe_id IS NOT NULL
    GROUP BY employe_id
    HAVING COUNT(*) > 1
) q"""
)

ROSTER_QUARANTINE = query(
    """SELECT e.employe_id, e.branch_id, e.salary, e.join_date, e.resign_date,
       CASE WHEN e.employe_id IS NULL THEN 'no_id' ELSE 'repeated_id' END AS reason,
       CASE WHEN e.employe_id IS NOT NULL THEN c.n END AS copies
FROM employees e
LEFT JOIN (SELECT employe_id, COUNT(*) AS n FROM employees GROUP BY employe_id) c ON e.employe_id = c.employe_id
WHERE e.employe_id IS NULL OR c.n > 1"""
)

MALFORMED_ROSTER_DATES = query(
    f"""SELECT employe_id, 'join_date' AS side, join_date AS value FROM employees
WHERE join_date IS NOT NULL AND join_date <> ''
  AND NOT (regexp_full_match(join_date, '{ISO_DATE}') AND TRY_CAST(join_date AS DATE) IS NOT NULL)
UNION ALL
SELECT employe_id, 'resign_date' AS side, resign_date AS value FROM employees
WHERE resign_date IS NOT NULL AND resign_date <> ''
  AND NOT (regexp_full_match(resign_date, '{ISO_DATE}') AND TRY_CAST(resign_date AS DATE) IS NOT NULL)"""
)
