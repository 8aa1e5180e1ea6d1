"""Rates that reveal no small group's pay, also not through totals.

Every year is a table of months and branches with totals along both sides.  A
hidden salary follows from shown ones by adding and subtracting exactly if it is
the only unknown of some set of rows and columns.  With months and branches (and
the totals) as nodes and hidden cells as links between them, that is a link on no
circle.  So for every cell that must be hidden the cheapest circle through it is
hidden too, and cells that no circle needs are shown again.

Only cells, one per branch and month, are looked at year by year; employees and
clock records are aggregated before.
"""

from collections.abc import Hashable, Iterable
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labourcost.functions.rates import exact_hourly_rate
from labourcost.operators.rates import full_employee_months

Cell = tuple[Hashable, Hashable]
LEAST_EMPLOYEES = 5
CELL_KEYS = ["year", "month", "branch_id", "all_branches"]
TOTAL = "total"


def cell_totals(timesheets: DataFrame, employees: DataFrame) -> DataFrame:
    """Employees with a known salary, seconds and salary of every branch-month, month, branch-year and year.

    Each employee belongs to one branch, so totals over branches are sums of branches.
    """
    months = full_employee_months(timesheets, employees)
    paid = F.when(F.col("salary").isNotNull(), F.col("employee_id"))
    branches = months.groupingSets([["year", "month", "branch_id"], ["year", "branch_id"]], "year", "month", "branch_id").agg(
        F.count_distinct(paid).alias("employees"), F.sum("seconds").alias("seconds"), F.sum("salary").alias("salary")
    )
    sums = [F.sum(c).alias(c) for c in ("employees", "seconds", "salary")]
    every = branches.groupBy("year", "month").agg(*sums).withColumns(
        {"branch_id": F.lit(None).cast("bigint"), "all_branches": F.lit(True)}
    )
    return branches.withColumn("all_branches", F.lit(False)).unionByName(every).select(
        *CELL_KEYS, "employees", F.col("seconds").cast("bigint"), F.col("salary").cast("decimal(28,2)")
    )


def _neighbours(cells: Iterable[Cell]) -> dict[tuple, dict[tuple, Cell]]:
    near: dict[tuple, dict[tuple, Cell]] = {}
    for cell in cells:
        row, column = ("row", cell[0]), ("column", cell[1])
        near.setdefault(row, {})[column] = cell
        near.setdefault(column, {})[row] = cell
    return near


def exposed_cells(hidden: set[Cell]) -> set[Cell]:
    """Hidden cells whose value follows from the shown ones: the links on no circle."""
    near, order, lowest, exposed = _neighbours(hidden), {}, {}, set()
    for root in near:
        if root in order:
            continue
        order[root] = lowest[root] = len(order)
        path = [(root, None, iter(near[root].items()))]
        while path:
            node, came_by, rest = path[-1]
            for other, cell in rest:
                if cell == came_by:
                    continue
                if other in order:
                    lowest[node] = min(lowest[node], order[other])
                    continue
                order[other] = lowest[other] = len(order)
                path.append((other, cell, iter(near[other].items())))
                break
            else:
                path.pop()
                if path:
                    before = path[-1][0]
                    lowest[before] = min(lowest[before], lowest[node])
                    if lowest[node] > order[before]:
                        exposed.add(came_by)
    return exposed


def _circle(cell: Cell, near: dict[tuple, dict[tuple, Cell]], hidden: set[Cell], employees: dict[Cell, int]) -> list[Cell]:
    """The other cells of the circle through ``cell`` for which the fewest employees' cells are hidden in addition."""
    start, goal = ("row", cell[0]), ("column", cell[1])
    queue, came, count = [(0, 0, start, None, None)], {}, 0
    while queue:
        cost, _, node, before, by = heappop(queue)
        if node in came:
            continue
        came[node] = before, by
        if node == goal:
            break
        for other, link in near[node].items():
            if other not in came and link != cell:
                count += 1
                heappush(queue, (cost + (0 if link in hidden else employees[link]), count, other, node, link))
    found, node = [], goal
    while came[node][0] is not None:
        node, by = came[node]
        found.append(by)
    return found


def cells_to_hide(employees: dict[Cell, int], least: int = LEAST_EMPLOYEES) -> set[Cell]:
    """Cells of one year, by (month, branch) with totals, that must not be shown.

    ``employees`` has the number of employees per cell.  Cells of 1 to ``least - 1`` are hidden,
    and further ones such that none can be worked out; showing any of those again would allow it.
    Cells without employees are known to be zero and protect nothing.
    """
    usable = {cell for cell, n in employees.items() if n > 0}
    small = {cell for cell in usable if employees[cell] < least}
    near, hidden = _neighbours(usable), set(small)
    exposed = exposed_cells(hidden)
    for cell in sorted(exposed, key=lambda c: (employees[c], repr(c))):
        if cell in exposed:
            circle = _circle(cell, near, hidden, employees)
            hidden.update(circle)
            exposed.difference_update(circle)
    for cell in sorted(hidden - small, key=lambda c: (-employees[c], repr(c))):
        if cell in hidden:
            fewer = hidden - {cell}
            exposed = exposed_cells(fewer)
            if not exposed & small:
                hidden = fewer - exposed
    return hidden


def confidential_rates(timesheets: DataFrame, employees: DataFrame, least: int = LEAST_EMPLOYEES) -> DataFrame:
    """Salary and salary per hour per branch-month, month, branch-year and year, NULL where hidden.

    ``month`` is NULL in yearly cells, ``all_branches`` marks totals over branches; a NULL
    branch is one of its own elsewhere.  Numbers of employees and seconds are always shown.
    """
    cells = cell_totals(timesheets, employees)

    def judge(year: pa.Table) -> pa.Table:
        keys = [
            (TOTAL if month is None else month, TOTAL if every else branch)
            for month, branch, every in zip(*(year[c].to_pylist() for c in CELL_KEYS[1:]), strict=True)
        ]
        hidden = cells_to_hide(dict(zip(keys, year["employees"].to_pylist(), strict=True)), least)
        return year.append_column("hidden", pa.array([key in hidden for key in keys], pa.bool_()))

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in cells.schema.fields) + ", hidden boolean"
    salary = F.when(~F.col("hidden"), F.col("salary"))
    return cells.groupBy("year").applyInArrow(judge, schema).select(
        *CELL_KEYS,
        "employees",
        "seconds",
        salary.alias("salary"),
        exact_hourly_rate(salary, F.col("seconds")).alias("salary_per_hour"),
    )
