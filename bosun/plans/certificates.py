"""Which certificate a skipper sailed on, and how long renewals were late."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bosun.model import RK_TRIP
from bosun.sources.tables import Booking

TRIP = [*RK_TRIP, "takeoff", "arrival", "skipper"]


def trips_by_class(db: Booking) -> DataFrame:
    """Distinct trips of known boats with the boat's class."""
    classes = db.boats.select(F.col("country").alias("boat_country"), "cni", "boat_class").distinct()
    return db.trips.select(*TRIP).distinct().join(classes, ["boat_country", "cni"])


def certificate_in_force(db: Booking) -> DataFrame:
    """The latest certificate for the boat's class that each skipper held at takeoff, and whether it lasted.

    Certificates and trips of one skipper and class are put in order of issue
    and takeoff, and each trip takes the last certificate before it.  So trips
    are neither paired with certificates nor looked up again.
    """
    person = ["skipper", "boat_class"]
    certificate = F.struct("issue_date", "expiry_date")
    held = db.certificates.select(F.col("sailor").alias("skipper"), "boat_class", "issue_date", "expiry_date").dropna(subset=[*person, "issue_date"])
    held = held.select(*person, F.to_date("issue_date").alias("_day"), certificate.alias("_issued"))
    trips = trips_by_class(db).withColumn("_day", F.col("takeoff"))
    in_order = Window.partitionBy(*person).orderBy("_day", F.col("_issued").asc_nulls_last())
    latest = F.last("_issued", ignorenulls=True).over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    found = trips.unionByName(held, allowMissingColumns=True).withColumn("_latest", latest).filter("_issued is null")
    status = (
        F.when(F.col("issue_date").isNull(), "none").when(F.to_date("expiry_date") >= F.col("arrival"), "valid").otherwise("expired")
    )
    return found.select(*TRIP, "_latest.*").withColumn("status", status)


CERTIFICATE_IN_FORCE_SQL = """
WITH sailed AS (
  SELECT DISTINCT t.reservation_start_date, t.reservation_end_date, t.boat_country, t.cni, t.takeoff, t.arrival, t.skipper, b.boat_class
  FROM trips t JOIN boats b ON b.country = t.boat_country AND b.cni = t.cni),
latest AS (
  SELECT s.*, max(c.issue_date) AS issue_date
  FROM sailed s LEFT JOIN certificates c
    ON c.sailor = s.skipper AND c.boat_class = s.boat_class AND CAST(c.issue_date AS DATE) <= s.takeoff
  GROUP BY ALL)
SELECT DISTINCT l.* EXCLUDE (boat_class, issue_date), l.issue_date, c.expiry_date,
  CASE WHEN l.issue_date IS NULL THEN 'none' WHEN CAST(c.expiry_date AS DATE) >= l.arrival THEN 'valid' ELSE 'expired' END AS status
FROM latest l LEFT JOIN certificates c ON c.sailor = l.skipper AND c.issue_date = l.issue_date AND c.boat_class = l.boat_class
"""


def certificate_renewals(db: Booking) -> DataFrame:
    """Gaps between certificates of one sailor and class, with the trips skippered in them.

    Certificates of a sailor and class are taken in order of issue; a gap opens
    where one is issued more than a day after all before it have ended.
    """
    person = ["sailor", "boat_class"]
    held = db.certificates.filter("expiry_date > issue_date").groupBy(*person, F.to_date("issue_date").alias("renewed_on"))
    held = held.agg(F.to_date(F.max("expiry_date")).alias("_end"))
    before = Window.partitionBy(*person).orderBy("renewed_on").rowsBetween(Window.unboundedPreceding, -1)
    gaps = held.withColumn("expired_on", F.max("_end").over(before))
    gaps = gaps.withColumn("gap_days", (F.date_diff("renewed_on", "expired_on") - 1).cast("long")).filter("gap_days > 0").drop("_end")
    trips = trips_by_class(db).filter("takeoff <= arrival").withColumnRenamed("skipper", "sailor")
    inside = (F.col("arrival") > F.col("expired_on")) & (F.col("takeoff") < F.col("renewed_on"))
    sailed = trips.join(gaps, person).filter(inside).groupBy(*person, "expired_on").agg(F.count(F.lit(1)).alias("trips"))
    return gaps.join(sailed, [*person, "expired_on"], "left").select(
        *person, "expired_on", "renewed_on", "gap_days", F.coalesce("trips", F.lit(0)).alias("trips")
    )


CERTIFICATE_RENEWALS_SQL = """
WITH covered AS (
  SELECT DISTINCT sailor, boat_class, CAST(unnest(generate_series(
    CAST(CAST(issue_date AS DATE) AS TIMESTAMP), CAST(CAST(expiry_date AS DATE) AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS day
  FROM certificates WHERE expiry_date > issue_date),
gaps AS (
  SELECT sailor, boat_class, day AS expired_on, lead(day) OVER (PARTITION BY sailor, boat_class ORDER BY day) AS renewed_on FROM covered),
sailed AS (
  SELECT DISTINCT t.reservation_start_date, t.reservation_end_date, t.boat_country, t.cni, t.takeoff, t.arrival, t.skipper, b.boat_class
  FROM trips t JOIN boats b ON b.country = t.boat_country AND b.cni = t.cni WHERE t.takeoff <= t.arrival)
SELECT sailor, boat_class, expired_on, renewed_on, renewed_on - expired_on - 1 AS gap_days,
  (SELECT count(*) FROM sailed s WHERE s.skipper = g.sailor AND s.boat_class = g.boat_class
     AND s.arrival > g.expired_on AND s.takeoff < g.renewed_on) AS trips
FROM gaps g WHERE renewed_on - expired_on > 1
"""
