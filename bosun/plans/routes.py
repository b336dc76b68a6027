"""Recorded routes: the waters each trip crossed, and whether its skipper was certified for them.

A route is all crossings with one reservation key and takeoff.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bosun.model import RK_TRIP
from bosun.sources.tables import Booking

ROUTE = [*RK_TRIP, "takeoff"]
FINDING = ["rule", *ROUTE, "sequence_no", "jurisdiction"]


def route_clearance(db: Booking) -> DataFrame:
    """Per trip with a route: the jurisdictions crossed, those the skipper had no valid certificate for, and the first.

    Different certificates may clear different jurisdictions.  Trips whose
    boat is unknown are left out.  Uncleared crossings are found by an anti
    join, so a skipper with many certificates adds no rows.
    """
    trip = [*ROUTE, "arrival", "skipper"]
    classes = db.boats.groupBy(F.col("country").alias("boat_country"), "cni").agg(F.collect_set("boat_class").alias("classes"))
    sailed = db.trips.select(*trip).distinct().join(classes, ["boat_country", "cni"])
    route = db.trip_crossings.groupBy(*ROUTE, "jurisdiction").agg(F.min("sequence_no").alias("position"))
    crossed = sailed.join(route, ROUTE)

    permits = db.certificates.join(db.certificate_jurisdictions, ["sailor", "issue_date"]).select(
        F.col("sailor").alias("skipper"),
        "jurisdiction",
        "boat_class",
        F.to_date("issue_date").alias("valid_from"),
        F.to_date("expiry_date").alias("valid_to"),
    )
    c, p = crossed.alias("c"), permits.alias("p")
    uncleared = c.join(
        p,
        (F.col("c.skipper") == F.col("p.skipper"))
        & (F.col("c.jurisdiction") == F.col("p.jurisdiction"))
        & F.array_contains("c.classes", F.col("p.boat_class"))
        & (F.col("p.valid_from") <= F.col("c.takeoff"))
        & (F.col("p.valid_to") >= F.col("c.arrival")),
        "left_anti",
    )
    rows = crossed.withColumn("missing", F.lit(False)).unionByName(uncleared.withColumn("missing", F.lit(True)))
    first = F.min(F.when(F.col("missing") & F.col("jurisdiction").isNotNull(), F.struct("position", "jurisdiction")))
    return (
        rows.groupBy(*trip)
        .agg(
            F.count(F.when(~F.col("missing"), F.col("jurisdiction"))).alias("jurisdictions"),
            F.count(F.when(F.col("missing"), F.col("jurisdiction"))).alias("uncleared"),
            first.alias("first"),
        )
        .select(*RK_TRIP, "takeoff", "arrival", "skipper", "jurisdictions", "uncleared", F.col("first.jurisdiction").alias("first_uncleared"))
    )


ROUTE_CLEARANCE_SQL = """
WITH sailed AS (
  SELECT DISTINCT reservation_start_date, reservation_end_date, boat_country, cni, takeoff, arrival, skipper
  FROM trips t WHERE EXISTS (SELECT 1 FROM boats b WHERE b.country = t.boat_country AND b.cni = t.cni)
), judged AS (
  SELECT s.*, x.jurisdiction, min(x.sequence_no) AS position, x.jurisdiction IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM certificates c
    JOIN certificate_jurisdictions j ON j.sailor = c.sailor AND j.issue_date = c.issue_date
    JOIN boats b ON b.boat_class = c.boat_class
    WHERE c.sailor = s.skipper AND j.jurisdiction = x.jurisdiction AND b.country = s.boat_country AND b.cni = s.cni
      AND CAST(c.issue_date AS DATE) <= s.takeoff AND CAST(c.expiry_date AS DATE) >= s.arrival) AS missing
  FROM sailed s JOIN trip_crossings x USING (reservation_start_date, reservation_end_date, boat_country, cni, takeoff)
  GROUP BY ALL
)
SELECT reservation_start_date, reservation_end_date, boat_country, cni, takeoff, arrival, skipper,
  count(jurisdiction) AS jurisdictions, count(*) FILTER (WHERE missing) AS uncleared,
  first(jurisdiction ORDER BY position, jurisdiction) FILTER (WHERE missing) AS first_uncleared
FROM judged GROUP BY ALL
"""


def audit_routes(db: Booking) -> DataFrame:
    """What is wrong with routes and jurisdictions, one row per finding.

    ``trip``: a route of no known trip.  ``position``: one with several
    jurisdictions.  ``gap``: the first position a route lacks.
    ``jurisdiction``: a crossing of unknown waters.  ``country``:
    international waters with a country, or others without a known one.
    Columns that do not apply to a rule are null.
    """
    crossings, jurisdictions = db.trip_crossings, db.jurisdictions
    places = crossings.groupBy(*ROUTE, "sequence_no").agg(F.count_distinct("jurisdiction").alias("n"))

    # In the sorted positions of a route, those before the first gap equal their rank.
    rank = F.row_number().over(Window.partitionBy(*ROUTE).orderBy("sequence_no"))
    ranked = crossings.filter("sequence_no >= 1").select(*ROUTE, "sequence_no").distinct().withColumn("rank", rank)
    gaps = ranked.groupBy(*ROUTE).agg(
        (F.count_if(F.col("sequence_no") == F.col("rank")) + 1).alias("lacking"), F.max("sequence_no").alias("last")
    )

    names = jurisdictions.select(F.col("name").alias("jurisdiction"))
    international = F.coalesce(F.col("type") == "International Waters", F.lit(False))
    countries = db.countries.select(F.col("name").alias("country_name"))
    findings = {
        "trip": crossings.select(*ROUTE).distinct().join(db.trips, ROUTE, "left_anti"),
        "position": places.filter("n > 1").drop("n"),
        "gap": gaps.filter("lacking < last").select(*ROUTE, F.col("lacking").alias("sequence_no")),
        "jurisdiction": crossings.join(names, "jurisdiction", "left_anti").distinct(),
        "country": jurisdictions.filter(international & F.col("country_name").isNotNull())
        .select("name")
        .union(jurisdictions.filter(~international).join(countries, "country_name", "left_anti").select("name"))
        .distinct()
        .toDF("jurisdiction"),
    }
    parts = [found.withColumn("rule", F.lit(rule)) for rule, found in findings.items()]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts).select(*FINDING)


AUDIT_ROUTES_SQL = """
WITH x AS (SELECT DISTINCT * FROM trip_crossings),
route AS (
  SELECT reservation_start_date, reservation_end_date, boat_country, cni, takeoff, max(sequence_no) AS last,
    list(sequence_no) AS positions
  FROM x GROUP BY ALL
)
SELECT 'trip' AS rule, reservation_start_date, reservation_end_date, boat_country, cni, takeoff,
  CAST(NULL AS BIGINT) AS sequence_no, CAST(NULL AS VARCHAR) AS jurisdiction
FROM route r WHERE NOT EXISTS (
  SELECT 1 FROM trips t WHERE t.reservation_start_date = r.reservation_start_date AND t.boat_country = r.boat_country
    AND t.reservation_end_date = r.reservation_end_date AND t.cni = r.cni AND t.takeoff = r.takeoff)
UNION ALL
SELECT 'position', reservation_start_date, reservation_end_date, boat_country, cni, takeoff, sequence_no, NULL
FROM x GROUP BY ALL HAVING count(DISTINCT jurisdiction) > 1
UNION ALL
SELECT 'gap', reservation_start_date, reservation_end_date, boat_country, cni, takeoff,
  list_min(list_filter(range(1, last), lambda i: NOT list_contains(positions, i))), NULL
FROM route WHERE len(list_filter(range(1, last), lambda i: NOT list_contains(positions, i))) > 0
UNION ALL
SELECT 'jurisdiction', reservation_start_date, reservation_end_date, boat_country, cni, takeoff, sequence_no, jurisdiction
FROM x WHERE NOT EXISTS (SELECT 1 FROM jurisdictions j WHERE j.name = x.jurisdiction)
UNION ALL
SELECT DISTINCT 'country', CAST(NULL AS DATE), CAST(NULL AS DATE), NULL, NULL, CAST(NULL AS DATE), CAST(NULL AS BIGINT), name
FROM jurisdictions WHERE CASE WHEN type = 'International Waters' THEN country_name IS NOT NULL
  ELSE NOT EXISTS (SELECT 1 FROM countries c WHERE c.name = country_name) END
"""
