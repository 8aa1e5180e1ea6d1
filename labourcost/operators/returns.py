"""People who seem to have come back under a new employee id.

Someone who joins a branch within a year of another id's leaving it, on the same salary, may be
the same person.  Leavers and joiners are matched one to one, the shortest absence first.

No pair needs to be tried for that.  In order of time, the shortest absence left is always that of
a leaver followed directly by a joiner, so the two match like brackets: each joiner takes the
latest leaver not yet taken.  How many leavers are open at the start of a day follows from daily
counts.  Numbered like the places of a stack, a joiner belongs to the last leaver put in their place.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from labourcost.functions.calendar import strict_date

MOST_DAYS_AWAY = 365
POST = ["branch_id", "salary"]


def arrivals_and_departures(employees: DataFrame) -> DataFrame:
    """``branch_id``, ``salary``, ``day``, ``leaves`` and ``employee_id`` of every join and resign date.

    Ids on several roster rows are left out, as are employees without a branch or salary and those
    who would have left before they joined.
    """
    dates = [strict_date(F.col(f"{side}_date")).alias(side) for side in ("join", "resign")]
    roster = employees.where("employe_id is not null").select(F.col("employe_id").alias("employee_id"), *POST, *dates)
    values = [F.any_value(c).alias(c) for c in (*POST, "join", "resign")]
    people = roster.groupBy("employee_id").agg(F.count(F.lit(1)).alias("copies"), *values).where("copies = 1")
    people = people.where("branch_id is not null and salary is not null and not coalesce(join > resign, false)")
    sides = F.array(
        F.struct(F.col("join").alias("day"), F.lit(False).alias("leaves")),
        F.struct(F.col("resign").alias("day"), F.lit(True).alias("leaves")),
    )
    return people.select("employee_id", *POST, F.inline(sides)).where("day is not null")


def matched_returns(moves: DataFrame) -> DataFrame:
    """Each joiner of ``moves`` with the leaver they match, whatever the time between.

    On one day people join before others leave, so nobody returns on the day they left.
    """
    days = moves.groupBy(*POST, "day").agg(F.count_if("leaves").alias("left"), F.count_if(~F.col("leaves")).alias("joined"))
    so_far = Window.partitionBy(*POST).orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    days = days.withColumn("after", F.sum(F.col("left") - F.col("joined")).over(so_far))
    days = days.withColumn("lowest", F.least(F.lit(0), F.min(F.col("after") - F.col("left")).over(so_far)))
    in_order = Window.partitionBy(*POST).orderBy("day")
    days = days.select(
        *POST,
        "day",
        F.lag(F.col("after") - F.col("lowest"), 1, 0).over(in_order).alias("open"),
        (F.col("after") - F.col("left") - F.col("lowest")).alias("still_open"),
    )
    same_day = Window.partitionBy(*POST, "day", "leaves").orderBy("employee_id")
    placed = moves.withColumn("nth", F.row_number().over(same_day)).join(days, [*POST, "day"])
    place = F.when(F.col("leaves"), F.col("still_open") + F.col("nth")).otherwise(F.col("open") - F.col("nth") + 1)
    placed = placed.withColumn("place", place).where("place > 0")
    in_place = Window.partitionBy(*POST, "place").orderBy("day", "leaves")
    return placed.select(
        *POST,
        "leaves",
        F.lag("employee_id").over(in_place).alias("left_id"),
        F.lag("day").over(in_place).alias("left_on"),
        F.col("employee_id").alias("returned_id"),
        F.col("day").alias("returned_on"),
    ).where("not leaves").drop("leaves")


def returned_employees(timesheets: DataFrame, employees: DataFrame) -> DataFrame:
    """Pairs of ids that may belong to one person, with the days between them.

    No id is in two pairs as the one that left, nor as the one that returned.  ``clocks_overlap``
    is true if the old id was still used on or after the new one's first day on the clock, which
    speaks against the pair; it is NULL if either never clocked.
    """
    away = F.date_diff("returned_on", "left_on")
    pairs = matched_returns(arrivals_and_departures(employees)).withColumn("days_away", away)
    pairs = pairs.where(F.col("days_away") <= MOST_DAYS_AWAY)
    clocked = timesheets.where("employee_id is not null").groupBy("employee_id")
    clocked = clocked.agg(F.min("date").alias("first_day"), F.max("date").alias("last_day"))
    old = clocked.select(F.col("employee_id").alias("left_id"), "last_day")
    new = clocked.select(F.col("employee_id").alias("returned_id"), "first_day")
    return pairs.join(old, "left_id", "left").join(new, "returned_id", "left").select(
        "left_id",
        "returned_id",
        *POST,
        "left_on",
        "returned_on",
        "days_away",
        (F.col("last_day") >= F.col("first_day")).alias("clocks_overlap"),
    )
