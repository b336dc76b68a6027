"""How many boats of each class are out at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bosun.sources.tables import Booking


def peak_fleet_use(db: Booking) -> DataFrame:
    """The greatest number of boats of each class out on one day, with every unbroken run of such days.

    Trips of a boat that touch or overlap become one absence.  Absences
    become a step up on the first day and down after the last, which are added
    up by class and day before they are put in order, so what one class sends
    to a task is bounded by the calendar and not by its trips.
    """
    boat = ["boat_country", "cni"]
    trips = db.trips.filter("takeoff <= arrival").groupBy(*boat, "takeoff").agg(F.max("arrival").alias("arrival"))
    by_takeoff = Window.partitionBy(*boat).orderBy("takeoff")
    reach = F.max("arrival").over(by_takeoff.rowsBetween(Window.unboundedPreceding, -1))
    trips = trips.withColumn("_starts", F.coalesce(F.col("takeoff") > F.date_add(reach, 1), F.lit(True)).cast("int"))
    absences = trips.withColumn("_absence", F.sum("_starts").over(by_takeoff)).groupBy(*boat, "_absence")
    absences = absences.agg(F.min("takeoff").alias("first"), F.max("arrival").alias("last"))

    classes = db.boats.select(F.col("country").alias("boat_country"), "cni", "boat_class").distinct()
    steps = F.array(
        F.struct(F.unix_date("first").alias("day"), F.lit(1).alias("step")),
        F.struct((F.unix_date("last") + 1).alias("day"), F.lit(-1).alias("step")),
    )
    steps = absences.join(classes, boat).select("boat_class", F.explode(steps).alias("s")).groupBy("boat_class", "s.day")
    steps = steps.agg(F.sum("s.step").alias("step")).filter("step <> 0")  # without a change the run goes on

    by_day = Window.partitionBy("boat_class").orderBy("day")
    runs = steps.select("boat_class", "day", F.sum("step").over(by_day).alias("boats_out"), F.lead("day").over(by_day).alias("next"))
    peaks = runs.withColumn("_peak", F.max("boats_out").over(Window.partitionBy("boat_class")))
    return peaks.filter("boats_out = _peak").select(
        "boat_class", "boats_out", F.date_from_unix_date("day").alias("first_day"), F.date_from_unix_date(F.col("next") - 1).alias("last_day")
    )


PEAK_FLEET_USE_SQL = """
WITH out AS (
  SELECT DISTINCT b.boat_class, t.boat_country, t.cni,
    CAST(unnest(generate_series(CAST(t.takeoff AS TIMESTAMP), CAST(t.arrival AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS day
  FROM trips t JOIN boats b ON b.country = t.boat_country AND b.cni = t.cni WHERE t.takeoff <= t.arrival),
days AS (SELECT boat_class, day, count(*) AS boats_out FROM out GROUP BY ALL),
peaks AS (
  SELECT *, day - CAST(row_number() OVER (PARTITION BY boat_class ORDER BY day) AS INTEGER) AS run FROM days d
  WHERE boats_out = (SELECT max(boats_out) FROM days m WHERE m.boat_class = d.boat_class))
SELECT boat_class, boats_out, min(day) AS first_day, max(day) AS last_day FROM peaks GROUP BY boat_class, boats_out, run
"""
