"""No report plans a cartesian product, a nested-loop join or row-at-a-time Python."""

import inspect

import pytest

from labourcost import runs

WRITES = {"seed_published_copy"}
READ_ONLY = sorted(
    name
    for name, fn in inspect.getmembers(runs, inspect.isfunction)
    if fn.__module__ == "labourcost.runs"
    and not name.startswith("_")
    and name not in WRITES
    and not name.endswith(("_job", "_load"))
)


@pytest.mark.parametrize("name", READ_ONLY)
def test_plan_has_no_pairing_or_python(spark, small_dir, name):
    plan = getattr(runs, name)(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan, f"{name} plans {bad}"
