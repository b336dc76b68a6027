"""Analytical queries over the booking tables.

Semi and anti joins, arg-max with ties, and relational division.  Each query
is a function of a ``Booking`` and returns a lazy DataFrame; the ``*_SQL``
constant beside it states the same result declaratively (DuckDB dialect,
tables as views under their own names) and is what the tests compare with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bosun.functions import days_between, full_name
from bosun.model import RK_AUTHORISATION, RK_RESERVATION, RK_TRIP
from bosun.operators import argmax_groups, divide
from bosun.sources.tables import Booking


def _as_trip_key(df: DataFrame, names: tuple[str, ...]) -> DataFrame:
    """Rename a reservation key spelled ``names`` to the trip spelling."""
    return df.select(*[F.col(a).alias(b) for a, b in zip(names, RK_TRIP)])


def sailed_reservations(db: Booking) -> DataFrame:
    """Distinct reservation keys (trip spelling) that have a trip and a reservation row.

    Reducing trips to distinct keys first shrinks the largest table before it
    is shuffled, and the join then reuses that partitioning.
    """
    sailed = db.trips.select(*RK_TRIP).distinct()
    return sailed.join(_as_trip_key(db.reservations, RK_RESERVATION), list(RK_TRIP), "left_semi")


def _boats(db: Booking, *cols: str) -> DataFrame:
    """Distinct boats with the given columns besides the key.

    Rows equal in (country, cni) are copies, so a projected ``distinct`` (a
    hash aggregate) gives one row per boat.
    """
    return db.boats.select("country", "cni", *cols).distinct()


def boats_used(db: Booking) -> DataFrame:
    """Names of boats that have at least one reservation with a trip."""
    used = sailed_reservations(db).select(F.col("boat_country").alias("country"), "cni").distinct()
    return _boats(db, "name").join(used, ["country", "cni"], "left_semi").select("name").distinct()


BOATS_USED_SQL = """
SELECT DISTINCT b.name
FROM boats b
WHERE EXISTS (
  SELECT 1 FROM reservations r JOIN trips t
    ON t.reservation_start_date = r.start_date AND t.reservation_end_date = r.end_date
   AND t.boat_country = r.country AND t.cni = r.cni
  WHERE r.country = b.country AND r.cni = b.cni)
"""


def boats_unused(db: Booking) -> DataFrame:
    """The reservation-level reading of "boats not used in any trip".

    One row per reservation of a boat that has no trip, plus one row per boat
    that was never reserved; the output is the boat's name, so it repeats.
    """
    boats = _boats(db, "name")
    res = db.reservations.select(*RK_RESERVATION)
    sailed = db.trips.select(*[F.col(a).alias(b) for a, b in zip(RK_TRIP, RK_RESERVATION)]).distinct()
    unsailed = res.join(sailed, list(RK_RESERVATION), "left_anti").select("country", "cni")
    with_unsailed = boats.join(unsailed, ["country", "cni"], "inner").select("name")
    never_reserved = boats.join(res.select("country", "cni"), ["country", "cni"], "left_anti").select("name")
    return with_unsailed.unionByName(never_reserved)


BOATS_UNUSED_SQL = """
WITH boat AS (SELECT country, cni, name FROM (SELECT DISTINCT * FROM boats)),
idle AS (
  SELECT country, cni FROM reservations ANTI JOIN (
    SELECT reservation_start_date AS start_date, reservation_end_date AS end_date, boat_country AS country, cni FROM trips)
  USING (start_date, end_date, country, cni))
SELECT name FROM boat JOIN idle USING (country, cni)
UNION ALL
SELECT name FROM boat ANTI JOIN reservations USING (country, cni)
"""


def boats_unused_strict(db: Booking) -> DataFrame:
    """Boats none of whose reservations has a trip (never-reserved boats included)."""
    used = sailed_reservations(db).select(F.col("boat_country").alias("country"), "cni").distinct()
    return _boats(db, "name").join(used, ["country", "cni"], "left_anti").select("country", "cni", "name")


BOATS_UNUSED_STRICT_SQL = """
SELECT DISTINCT b.country, b.cni, b.name
FROM boats b
WHERE NOT EXISTS (
  SELECT 1 FROM reservations r JOIN trips t
    ON t.reservation_start_date = r.start_date AND t.reservation_end_date = r.end_date
   AND t.boat_country = r.country AND t.cni = r.cni
  WHERE r.country = b.country AND r.cni = b.cni)
"""


def boats_by_responsible(db: Booking, iso: str | None = None, suffix: str = "ri") -> DataFrame:
    """Names of boats flagged ``iso`` with a reservation whose responsible's
    surname ends with ``suffix`` (byte for byte).

    Without ``iso`` the least ISO code of ``countries`` is used; it is found
    by a one-row aggregate joined in, not by collecting to the driver.
    """
    countries = db.countries.select("name", "iso_code")
    if iso is None:
        target = countries.agg(F.min("iso_code").alias("_iso"))
        flags = countries.join(F.broadcast(target), F.col("iso_code") == F.col("_iso"))
    else:
        flags = countries.filter(F.col("iso_code") == F.lit(iso))
    flags = flags.select(F.col("name").alias("country"))
    responsible = (
        db.sailors.filter(F.col("surname").endswith(F.lit(suffix))).select(F.col("email").alias("responsible")).distinct()
    )
    led = db.reservations.select("country", "cni", "responsible").join(responsible, "responsible", "left_semi")
    return (
        _boats(db, "name")
        .join(flags, "country", "left_semi")
        .join(led.select("country", "cni"), ["country", "cni"], "left_semi")
        .select("name")
        .distinct()
    )


BOATS_BY_RESPONSIBLE_SQL = """
SELECT DISTINCT b.name
FROM boats b
WHERE b.country IN (SELECT name FROM countries WHERE iso_code = (SELECT min(iso_code) FROM countries))
  AND EXISTS (
    SELECT 1 FROM reservations r JOIN sailors s ON s.email = r.responsible
    WHERE r.country = b.country AND r.cni = b.cni AND suffix(s.surname, 'ri'))
"""


def uncertified_skippers(db: Booking) -> DataFrame:
    """Full names of skippers with a trip on a boat of a class they hold no certificate for."""
    trips = db.trips.select(*RK_TRIP, "skipper").join(
        _as_trip_key(db.reservations, RK_RESERVATION), list(RK_TRIP), "left_semi"
    )
    classes = _boats(db, "boat_class").withColumnRenamed("country", "boat_country")
    sailed = trips.join(classes, ["boat_country", "cni"]).select("skipper", "boat_class").distinct()
    held = db.certificates.select(F.col("sailor").alias("skipper"), "boat_class")
    uncovered = sailed.join(held, ["skipper", "boat_class"], "left_anti").select("skipper").distinct()
    names = db.sailors.select(F.col("email").alias("skipper"), full_name("firstname", "surname").alias("full_name"))
    return uncovered.join(names, "skipper").select("full_name").distinct()


UNCERTIFIED_SKIPPERS_SQL = """
SELECT DISTINCT s.firstname || ' ' || s.surname AS full_name
FROM trips t
JOIN reservations r
  ON r.start_date = t.reservation_start_date AND r.end_date = t.reservation_end_date
 AND r.country = t.boat_country AND r.cni = t.cni
JOIN boats b ON b.country = r.country AND b.cni = r.cni
JOIN sailors s ON s.email = t.skipper
WHERE NOT EXISTS (SELECT 1 FROM certificates c WHERE c.sailor = t.skipper AND c.boat_class = b.boat_class)
"""


def countries_most_boats(db: Booking) -> DataFrame:
    """Flag countries tied for the most distinct boats."""
    counts = _boats(db).groupBy("country").agg(F.count(F.lit(1)).alias("n"))
    return argmax_groups(counts, "n").select("country")


COUNTRIES_MOST_BOATS_SQL = """
WITH c AS (SELECT country, count(*) AS n FROM (SELECT DISTINCT country, cni FROM boats) GROUP BY country)
SELECT country FROM c WHERE n = (SELECT max(n) FROM c)
"""


def multi_certified_sailors(db: Booking, n: int = 2) -> DataFrame:
    """Sailors holding at least ``n`` certificates, expired or same-class ones included."""
    return (
        db.certificates.groupBy("sailor")
        .agg(F.count(F.lit(1)).alias("_n"))
        .filter(F.col("_n") >= n)
        .select("sailor")
    )


MULTI_CERTIFIED_SAILORS_SQL = """
SELECT sailor FROM certificates GROUP BY sailor HAVING count(*) >= 2
"""


def skippered_endpoints(db: Booking) -> DataFrame:
    """(email, latitude, longitude) for both endpoints of every trip, by skipper."""
    ends = F.explode(
        F.array(
            F.struct(F.col("from_latitude").alias("latitude"), F.col("from_longitude").alias("longitude")),
            F.struct(F.col("to_latitude").alias("latitude"), F.col("to_longitude").alias("longitude")),
        )
    )
    return db.trips.select(F.col("skipper").alias("email"), ends.alias("_p")).select(
        "email", "_p.latitude", "_p.longitude"
    )


def sailed_every_location(db: Booking, country: str | None = None) -> DataFrame:
    """Sailors who skippered a trip from or to every location of ``country``.

    Division by counting: distinct (sailor, location) endpoints, kept when the
    location is required, counted per sailor and compared with the number of
    required locations.  Without ``country`` the least country name is used.
    """
    locations = db.locations.select("latitude", "longitude", "country_name")
    if country is None:
        target = db.countries.agg(F.min("name").alias("_c"))
        required = locations.join(F.broadcast(target), F.col("country_name") == F.col("_c"))
    else:
        required = locations.filter(F.col("country_name") == F.lit(country))
    required = required.select("latitude", "longitude")
    return divide(skippered_endpoints(db), required, "email", ["latitude", "longitude"], db.sailors.select("email"))


SAILED_EVERY_LOCATION_SQL = """
WITH required AS (
  SELECT DISTINCT latitude, longitude FROM locations
  WHERE country_name IN (SELECT min(name) FROM countries)),
visits AS (
  SELECT skipper AS email, from_latitude AS latitude, from_longitude AS longitude FROM trips
  UNION
  SELECT skipper, to_latitude, to_longitude FROM trips),
visited AS (
  SELECT email, count(*) AS places FROM visits SEMI JOIN required USING (latitude, longitude) GROUP BY email)
SELECT DISTINCT email FROM sailors LEFT JOIN visited USING (email)
WHERE coalesce(places, 0) = (SELECT count(*) FROM required)
"""


def most_skipped_trips(db: Booking) -> DataFrame:
    """Sailors tied for the most authorisations on reservations that had no trip."""
    sailed = db.trips.select(*[F.col(a).alias(b) for a, b in zip(RK_TRIP, RK_AUTHORISATION)]).distinct()
    unsailed = db.authorisations.distinct().join(sailed, list(RK_AUTHORISATION), "left_anti")
    counts = unsailed.groupBy("sailor").agg(F.count(F.lit(1)).alias("n"))
    return argmax_groups(counts, "n").select("sailor")


MOST_SKIPPED_TRIPS_SQL = """
WITH c AS (
  SELECT sailor, count(*) AS n FROM (SELECT DISTINCT * FROM authorisations) a
  WHERE NOT EXISTS (
    SELECT 1 FROM trips t
    WHERE t.reservation_start_date = a.start_date AND t.reservation_end_date = a.end_date
      AND t.boat_country = a.boat_country AND t.cni = a.cni)
  GROUP BY sailor)
SELECT sailor FROM c WHERE n = (SELECT max(n) FROM c)
"""


def longest_total_duration(db: Booking) -> DataFrame:
    """(Skipper, reservation) groups tied for the largest summed trip days."""
    groups = (
        db.trips.repartition("skipper", *RK_TRIP)  # one shuffle serves both steps
        .distinct()
        .groupBy("skipper", *RK_TRIP)
        .agg(F.sum(days_between("takeoff", "arrival")).cast("bigint").alias("total_duration"))
    )
    return argmax_groups(groups, "total_duration").select("skipper", *RK_TRIP, "total_duration")


LONGEST_TOTAL_DURATION_SQL = """
WITH g AS (
  SELECT skipper, reservation_start_date, reservation_end_date, boat_country, cni,
         CAST(sum(date_diff('day', takeoff, arrival)) AS BIGINT) AS total_duration
  FROM (SELECT DISTINCT * FROM trips)
  GROUP BY skipper, reservation_start_date, reservation_end_date, boat_country, cni)
SELECT * FROM g WHERE total_duration = (SELECT max(total_duration) FROM g)
"""
