"""Payroll labour-cost analytics on Apache Spark.

From an employee roster and daily clock records the library works out what an
hour of labour costs at each branch in each month, sets aside ambiguous
employees and months with unreliable clock times, and publishes the result by
full refresh or keyed upsert.  Every step is a DataFrame transformation built
from Spark's own expressions, so Catalyst prunes columns, pushes filters into
the Parquet scan and plans partial aggregation before each shuffle.
"""

__all__ = ["functions", "operators", "sources", "sinks", "plans", "streaming"]
