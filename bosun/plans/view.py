"""The denormalised trip view and what is computed from it.

``trip_info`` joins every trip to its two locations, its boat and the three
countries involved.  Locations and boats are reduced to one row per key
before the joins (rows equal in their key are copies), so the view has one
row per qualifying trip row.  Countries and boat classes are tiny and fixed;
Spark broadcasts them on its own size estimate, so no hint is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bosun.sources.tables import Booking

TRIP_INFO_VIEW = "trip_info"


def trip_info(db: Booking, register: bool = True) -> DataFrame:
    """One row per trip with origin, destination and flag countries.

    With ``register`` the result is also registered as the temporary view
    ``trip_info``, so it can be read whole or by column from SQL.
    """
    locs = db.locations.select("latitude", "longitude", "name", "country_name").distinct()
    countries = db.countries.select("name", "iso_code")
    boats = db.boats.select("country", "cni").distinct()

    def located(prefix: str) -> DataFrame:
        return locs.join(countries, F.col("country_name") == countries["name"]).select(
            F.col("latitude").alias(f"{prefix}_latitude"),
            F.col("longitude").alias(f"{prefix}_longitude"),
            locs["name"].alias(f"loc_name_{prefix}"),
            F.col("iso_code").alias(f"country_iso_{prefix}"),
            countries["name"].alias(f"country_name_{prefix}"),
        )

    flag = boats.join(countries, F.col("country") == countries["name"]).select(
        F.col("country").alias("boat_country"),
        F.col("cni").alias("cni"),
        F.col("iso_code").alias("country_iso_boat"),
        countries["name"].alias("country_name_boat"),
    )
    origin = located("origin").withColumnRenamed("origin_latitude", "from_latitude").withColumnRenamed(
        "origin_longitude", "from_longitude"
    )
    dest = located("dest").withColumnRenamed("dest_latitude", "to_latitude").withColumnRenamed(
        "dest_longitude", "to_longitude"
    )
    trips = db.trips.select(
        "takeoff", "from_latitude", "from_longitude", "to_latitude", "to_longitude", "boat_country", "cni"
    )
    view = (
        trips.join(origin, ["from_latitude", "from_longitude"])
        .join(dest, ["to_latitude", "to_longitude"])
        .join(flag, ["boat_country", "cni"])
        .select(
            "country_iso_origin",
            "country_name_origin",
            "country_iso_dest",
            "country_name_dest",
            "loc_name_origin",
            "loc_name_dest",
            F.col("cni").alias("cni_boat"),
            "country_iso_boat",
            "country_name_boat",
            F.col("takeoff").alias("trip_start_date"),
        )
    )
    if register:
        view.createOrReplaceTempView(TRIP_INFO_VIEW)
    return view


TRIP_INFO_SQL = """
SELECT co.iso_code AS country_iso_origin, co.name AS country_name_origin,
       cd.iso_code AS country_iso_dest, cd.name AS country_name_dest,
       lo.name AS loc_name_origin, ld.name AS loc_name_dest,
       t.cni AS cni_boat, cb.iso_code AS country_iso_boat, cb.name AS country_name_boat,
       t.takeoff AS trip_start_date
FROM trips t
JOIN (SELECT DISTINCT * FROM locations) lo ON lo.latitude = t.from_latitude AND lo.longitude = t.from_longitude
JOIN (SELECT DISTINCT * FROM locations) ld ON ld.latitude = t.to_latitude AND ld.longitude = t.to_longitude
JOIN (SELECT DISTINCT country, cni FROM boats) b ON b.country = t.boat_country AND b.cni = t.cni
JOIN countries co ON co.name = lo.country_name
JOIN countries cd ON cd.name = ld.country_name
JOIN countries cb ON cb.name = b.country
"""


def country_trip_flows(db: Booking) -> DataFrame:
    """Trips between each origin and destination country, from the trip view."""
    return (
        trip_info(db, register=False)
        .groupBy("country_name_origin", "country_name_dest")
        .agg(F.count(F.lit(1)).alias("trips"))
    )


COUNTRY_TRIP_FLOWS_SQL = f"""
SELECT country_name_origin, country_name_dest, count(*) AS trips
FROM ({TRIP_INFO_SQL}) v
GROUP BY country_name_origin, country_name_dest
"""
