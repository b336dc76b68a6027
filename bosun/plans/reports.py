"""Per-entity profile reports.

Each report aggregates the large tables per key first (partial aggregation
absorbs hot keys such as the club account that skippers many trips) and
then left-joins the one-row-per-key results to the entity, so no join ever
multiplies rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bosun.functions import days_between, haversine_m
from bosun.model import RK_AUTHORISATION, RK_RESERVATION, RK_TRIP
from bosun.plans.listings import sailor_types, with_type
from bosun.plans.rules import NAUTICAL_MILE_M
from bosun.sources.tables import Booking


def _zero(*cols: str) -> list:
    return [F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in cols]


def boat_utilisation(db: Booking) -> DataFrame:
    """Per boat: reservations, distinct trips and days sailed (0 when none)."""
    boats = db.boats.select("country", "cni").distinct()
    res = db.reservations.groupBy("country", "cni").agg(F.count(F.lit(1)).alias("reservations"))
    trips = (
        db.trips.distinct()
        .groupBy(F.col("boat_country").alias("country"), "cni")
        .agg(F.count(F.lit(1)).alias("trips"), F.sum(days_between("takeoff", "arrival")).alias("sailed_days"))
    )
    return (
        boats.join(res, ["country", "cni"], "left")
        .join(trips, ["country", "cni"], "left")
        .select("country", "cni", *_zero("reservations", "trips", "sailed_days"))
    )


BOAT_UTILISATION_SQL = """
WITH b AS (SELECT DISTINCT country, cni FROM boats),
r AS (SELECT country, cni, count(*) AS n FROM reservations GROUP BY country, cni),
t AS (SELECT boat_country, cni, count(*) AS n, sum(date_diff('day', takeoff, arrival)) AS d
      FROM (SELECT DISTINCT * FROM trips) GROUP BY boat_country, cni)
SELECT b.country, b.cni, CAST(coalesce(r.n, 0) AS BIGINT) AS reservations,
       CAST(coalesce(t.n, 0) AS BIGINT) AS trips, CAST(coalesce(t.d, 0) AS BIGINT) AS sailed_days
FROM b LEFT JOIN r ON r.country = b.country AND r.cni = b.cni
       LEFT JOIN t ON t.boat_country = b.country AND t.cni = b.cni
"""


def sailor_summary(db: Booking) -> DataFrame:
    """One profile row per sailor e-mail: type and counts of certificates,
    reservations led, crew places and trips skippered."""
    emails = db.sailors.select("email").distinct()
    certs = db.certificates.groupBy(F.col("sailor").alias("email")).agg(F.count(F.lit(1)).alias("certificates"))
    led = db.reservations.groupBy(F.col("responsible").alias("email")).agg(F.count(F.lit(1)).alias("responsible_for"))
    crew = (
        db.authorisations.distinct()
        .groupBy(F.col("sailor").alias("email"))
        .agg(F.count(F.lit(1)).alias("crew_places"))
    )
    skipped = (
        db.trips.distinct().groupBy(F.col("skipper").alias("email")).agg(F.count(F.lit(1)).alias("trips_skippered"))
    )
    out = (
        emails.join(certs, "email", "left")
        .join(led, "email", "left")
        .join(crew, "email", "left")
        .join(skipped, "email", "left")
    )
    return with_type(out, "email", sailor_types(db)).select(
        "email", "sailor_type", *_zero("certificates", "responsible_for", "crew_places", "trips_skippered")
    )


SAILOR_SUMMARY_SQL = """
WITH e AS (SELECT DISTINCT email FROM sailors),
c AS (SELECT sailor, count(*) AS n FROM certificates GROUP BY sailor),
r AS (SELECT responsible, count(*) AS n FROM reservations GROUP BY responsible),
a AS (SELECT sailor, count(*) AS n FROM (SELECT DISTINCT * FROM authorisations) GROUP BY sailor),
t AS (SELECT skipper, count(*) AS n FROM (SELECT DISTINCT * FROM trips) GROUP BY skipper)
SELECT e.email,
       CASE WHEN EXISTS (SELECT 1 FROM sailor_grades g WHERE g.email = e.email AND g.grade = 'junior') THEN 'Junior'
            WHEN EXISTS (SELECT 1 FROM sailor_grades g WHERE g.email = e.email AND g.grade = 'senior') THEN 'Senior'
            ELSE '—' END AS sailor_type,
       CAST(coalesce(c.n, 0) AS BIGINT) AS certificates, CAST(coalesce(r.n, 0) AS BIGINT) AS responsible_for,
       CAST(coalesce(a.n, 0) AS BIGINT) AS crew_places, CAST(coalesce(t.n, 0) AS BIGINT) AS trips_skippered
FROM e LEFT JOIN c ON c.sailor = e.email LEFT JOIN r ON r.responsible = e.email
       LEFT JOIN a ON a.sailor = e.email LEFT JOIN t ON t.skipper = e.email
"""


def reservation_overview(db: Booking) -> DataFrame:
    """One row per reservation: boat name, crew size, trips and days sailed."""
    boats = db.boats.select("country", "cni", F.col("name").alias("boat_name")).distinct()
    crew = (
        db.authorisations.select(*[F.col(a).alias(b) for a, b in zip(RK_AUTHORISATION, RK_RESERVATION)], "sailor")
        .distinct()
        .groupBy(*RK_RESERVATION)
        .agg(F.count(F.lit(1)).alias("crew"))
    )
    trips = (
        db.trips.distinct()
        .groupBy(*[F.col(a).alias(b) for a, b in zip(RK_TRIP, RK_RESERVATION)])
        .agg(F.count(F.lit(1)).alias("trips"), F.sum(days_between("takeoff", "arrival")).alias("sailed_days"))
    )
    return (
        db.reservations.select(*RK_RESERVATION)
        .join(boats, ["country", "cni"], "left")
        .join(crew, list(RK_RESERVATION), "left")
        .join(trips, list(RK_RESERVATION), "left")
        .select(*RK_RESERVATION, "boat_name", *_zero("crew", "trips", "sailed_days"))
    )


RESERVATION_OVERVIEW_SQL = """
WITH b AS (SELECT DISTINCT country, cni, name FROM boats),
a AS (SELECT start_date, end_date, boat_country, cni, count(DISTINCT sailor) AS n
      FROM authorisations GROUP BY start_date, end_date, boat_country, cni),
t AS (SELECT reservation_start_date, reservation_end_date, boat_country, cni, count(*) AS n,
             sum(date_diff('day', takeoff, arrival)) AS d
      FROM (SELECT DISTINCT * FROM trips)
      GROUP BY reservation_start_date, reservation_end_date, boat_country, cni)
SELECT r.start_date, r.end_date, r.country, r.cni, b.name AS boat_name,
       CAST(coalesce(a.n, 0) AS BIGINT) AS crew, CAST(coalesce(t.n, 0) AS BIGINT) AS trips,
       CAST(coalesce(t.d, 0) AS BIGINT) AS sailed_days
FROM reservations r
LEFT JOIN b ON b.country = r.country AND b.cni = r.cni
LEFT JOIN a ON a.start_date = r.start_date AND a.end_date = r.end_date AND a.boat_country = r.country AND a.cni = r.cni
LEFT JOIN t ON t.reservation_start_date = r.start_date AND t.reservation_end_date = r.end_date
           AND t.boat_country = r.country AND t.cni = r.cni
"""


def _days_by_month(periods: DataFrame, name: str) -> DataFrame:
    """Days of each boat and month that lie in at least one of ``periods`` (country, cni, first, last)."""
    months = F.sequence(F.trunc("first", "month"), F.trunc("last", "month"), F.expr("interval 1 month"))
    pieces = (
        periods.filter("first <= last")
        .distinct()
        .withColumn("month", F.explode(months))
        .withColumns({"first": F.greatest("first", "month"), "last": F.least("last", F.last_day("month"))})
    )
    # going by first day, a piece adds the days after those already covered
    earlier = Window.partitionBy("country", "cni", "month").orderBy("first", "last").rowsBetween(Window.unboundedPreceding, -1)
    covered = F.greatest(F.date_sub("first", 1), F.max("last").over(earlier))
    return (
        pieces.withColumn("days", F.greatest(F.lit(0), F.datediff("last", covered)))
        .groupBy("country", "cni", "month")
        .agg(F.sum("days").alias(name))
    )


def boat_occupancy(db: Booking) -> DataFrame:
    """Reserved and sailed days per boat and month; a day in several reservations or trips counts once."""
    reserved = db.reservations.select("country", "cni", F.col("start_date").alias("first"), F.col("end_date").alias("last"))
    sailed = db.trips.select(
        F.col("boat_country").alias("country"), "cni", F.col("takeoff").alias("first"), F.col("arrival").alias("last")
    )
    key = ["country", "cni", "month"]
    both = _days_by_month(reserved, "reserved_days").join(_days_by_month(sailed, "sailed_days"), key, "full")
    return both.select(*key, *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("reserved_days", "sailed_days")])


BOAT_OCCUPANCY_SQL = """
WITH days AS (
  SELECT country, cni, 'r' AS kind, unnest(generate_series(start_date, end_date, INTERVAL 1 DAY)) AS day FROM reservations
  UNION
  SELECT boat_country, cni, 's', unnest(generate_series(takeoff, arrival, INTERVAL 1 DAY)) FROM trips)
SELECT country, cni, CAST(date_trunc('month', day) AS DATE) AS month,
       count(*) FILTER (WHERE kind = 'r') AS reserved_days, count(*) FILTER (WHERE kind = 's') AS sailed_days
FROM days GROUP BY ALL
"""


def boat_free_periods(
    db: Booking, first_day: dt.date = dt.date(2026, 1, 1), last_day: dt.date = dt.date(2026, 12, 31)
) -> DataFrame:
    """The unbroken runs of days from ``first_day`` to ``last_day`` on which a boat has no reservation.

    The days before and after the season are taken as reserved, so every free
    period lies between two reservations.
    """
    boats = db.boats.select("country", "cni").distinct()
    edges = F.array(*[F.lit(d) for d in (first_day - dt.timedelta(1), last_day + dt.timedelta(1))])
    outside = boats.withColumn("start_date", F.explode(edges)).withColumn("end_date", F.col("start_date"))
    reserved = (
        db.reservations.filter(F.col("start_date") <= F.col("end_date"))
        .filter((F.col("start_date") <= F.lit(last_day)) & (F.col("end_date") >= F.lit(first_day)))
        .select("country", "cni", "start_date", "end_date")
        .join(boats, ["country", "cni"], "left_semi")
    )
    earlier = Window.partitionBy("country", "cni").orderBy("start_date", "end_date").rowsBetween(Window.unboundedPreceding, -1)
    return (
        # an early start is cut, so that the day before the season stays the first row
        reserved.withColumn("start_date", F.greatest("start_date", F.lit(first_day)))
        .unionByName(outside)
        .withColumn("free_from", F.date_add(F.max("end_date").over(earlier), 1))
        .withColumn("free_to", F.date_sub("start_date", 1))
        .filter("free_from <= free_to")
        .select(
            "country", "cni", "free_from", "free_to", (F.datediff("free_to", "free_from") + 1).cast("bigint").alias("days")
        )
    )


BOAT_FREE_PERIODS_SQL = """
WITH season AS (SELECT CAST(unnest(generate_series(DATE '2026-01-01', DATE '2026-12-31', INTERVAL 1 DAY)) AS DATE) AS day),
free AS (
  SELECT country, cni, day FROM (SELECT DISTINCT country, cni FROM boats) CROSS JOIN season
  EXCEPT
  SELECT country, cni, CAST(unnest(generate_series(
    greatest(start_date, DATE '2026-01-01'), least(end_date, DATE '2026-12-31'), INTERVAL 1 DAY)) AS DATE)
  FROM reservations WHERE start_date <= end_date),
runs AS (SELECT *, day - CAST(row_number() OVER (PARTITION BY country, cni ORDER BY day) AS INTEGER) AS run FROM free)
SELECT country, cni, min(day) AS free_from, max(day) AS free_to, count(*) AS days FROM runs GROUP BY country, cni, run
"""


def reservation_readiness(db: Booking) -> DataFrame:
    """Per reservation, its crew and how many of them hold one certificate for the boat that lasts the whole period."""
    rk = list(RK_RESERVATION)
    crew = db.authorisations.select("start_date", "end_date", F.col("boat_country").alias("country"), "cni", "sailor").distinct()
    classes = db.boats.select("country", "cni", "boat_class").distinct()
    qualified = (
        crew.join(classes, ["country", "cni"])
        .join(db.certificates.select("sailor", "boat_class", "issue_date", "expiry_date"), ["sailor", "boat_class"])
        .filter((F.to_date("issue_date") <= F.col("start_date")) & (F.to_date("expiry_date") >= F.col("end_date")))
        .select(*rk, "sailor")
        .distinct()
        .groupBy(*rk)
        .agg(F.count("sailor").alias("qualified"))
    )
    sizes = crew.groupBy(*rk).agg(F.count("sailor").alias("crew"))
    found = db.reservations.select(*rk).distinct().join(sizes, rk, "left").join(qualified, rk, "left")
    return found.select(*rk, *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("crew", "qualified")])


RESERVATION_READINESS_SQL = """
SELECT r.start_date, r.end_date, r.country, r.cni, count(DISTINCT a.sailor) AS crew,
       count(DISTINCT a.sailor) FILTER (WHERE EXISTS (
         SELECT 1 FROM certificates c JOIN boats b ON b.boat_class = c.boat_class
         WHERE c.sailor = a.sailor AND b.country = r.country AND b.cni = r.cni
           AND CAST(c.issue_date AS DATE) <= r.start_date AND CAST(c.expiry_date AS DATE) >= r.end_date)) AS qualified
FROM (SELECT DISTINCT start_date, end_date, country, cni FROM reservations) r
LEFT JOIN authorisations a
  ON a.start_date = r.start_date AND a.end_date = r.end_date AND a.boat_country = r.country AND a.cni = r.cni
GROUP BY ALL
"""


def skipper_logbook(db: Booking) -> DataFrame:
    """Per skipper and year of takeoff: trips, different days at sea, and nautical miles between the endpoints.

    Days are removed as duplicates one by one, so a skipper with very many
    trips leaves at most a row for each day and task before the shuffle.  Of trips
    that start on one day only the longest is spread over its days.
    """
    ends = ["from_latitude", "from_longitude", "to_latitude", "to_longitude"]
    log = ["skipper", F.year("takeoff").alias("year")]
    trips = db.trips.filter("takeoff <= arrival")
    miles = haversine_m(*[F.col(c) for c in ends]) / F.lit(NAUTICAL_MILE_M)
    sailed = trips.select(*RK_TRIP, "takeoff", "arrival", "skipper", *ends).distinct()
    sailed = sailed.groupBy(*log).agg(F.count(F.lit(1)).alias("trips"), F.coalesce(F.sum(miles), F.lit(0.0)).alias("miles"))
    longest = trips.groupBy("skipper", "takeoff").agg(F.max("arrival").alias("arrival"))
    days = longest.select(*log, F.explode(F.sequence("takeoff", "arrival")).alias("day")).distinct()
    days = days.groupBy("skipper", "year").agg(F.count("day").alias("sea_days"))
    # added up instead of joined, which keeps trips without a skipper
    both = sailed.unionByName(days, allowMissingColumns=True).groupBy("skipper", "year")
    return both.agg(F.sum("trips").alias("trips"), F.sum("sea_days").alias("sea_days"), F.sum("miles").alias("miles"))


SKIPPER_LOGBOOK_SQL = """
WITH t AS (
  SELECT DISTINCT reservation_start_date, reservation_end_date, boat_country, cni, takeoff, arrival, skipper,
    from_latitude, from_longitude, to_latitude, to_longitude FROM trips WHERE takeoff <= arrival),
legs AS (
  SELECT *, radians(CAST(from_latitude AS DOUBLE)) AS a, radians(CAST(to_latitude AS DOUBLE)) AS b,
    radians(CAST(to_longitude AS DOUBLE)) - radians(CAST(from_longitude AS DOUBLE)) AS turn FROM t),
days AS (
  SELECT DISTINCT skipper, year(takeoff) AS year,
    unnest(generate_series(CAST(takeoff AS TIMESTAMP), CAST(arrival AS TIMESTAMP), INTERVAL 1 DAY)) AS day FROM t)
SELECT skipper, CAST(year(takeoff) AS INTEGER) AS year, count(*) AS trips,
  any_value(sea_days) AS sea_days,
  coalesce(sum(2 * 6371008.8 / 1852 * asin(sqrt(least(1.0, pow(sin((b - a) / 2), 2) + cos(a) * cos(b) * pow(sin(turn / 2), 2))))), 0) AS miles
FROM legs JOIN (SELECT skipper AS who, year, count(*) AS sea_days FROM days GROUP BY ALL) d
  ON who IS NOT DISTINCT FROM skipper AND d.year = year(takeoff)
GROUP BY skipper, year(takeoff)
"""
