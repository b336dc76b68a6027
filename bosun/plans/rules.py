"""Table-wide integrity checks.

Every check returns all violating rows (an empty result is a pass) instead
of stopping at the first one.  The declared rules (keys, widths, required
columns, references, row conditions) are read from ``bosun.model``; the
others are written out below.  Interval and distance checks avoid pairing
all rows of a group: overlaps use an equi-join on (key, day) and location
spacing an equi-join on neighbouring grid cells, so the work grows with the
data plus the number of real findings.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bosun.functions import haversine_m, key_text, unit_vector
from bosun.model import (
    BOOKING_TABLES,
    REFERENCES,
    RK_AUTHORISATION,
    RK_RESERVATION,
    RK_TRIP,
    ROW_RULES,
    TABLES,
    Reference,
)
from bosun.operators import span_point_join
from bosun.sources.tables import Booking


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def _types(table: str) -> dict[str, T.DataType]:
    return {f.name: f.dataType for f in TABLES[table].schema.fields}


def _key_text_of(table: str, cols: tuple[str, ...]) -> Column:
    types = _types(table)
    return key_text([(F.col(c), types[c]) for c in cols])


def _sql_text(col: str, dtype: T.DataType) -> str:
    if isinstance(dtype, T.TimestampNTZType):
        return f"coalesce(strftime({col}, '%Y-%m-%d %H:%M:%S'), '')"
    return f"coalesce(CAST({col} AS VARCHAR), '')"


def _sql_key_text(table: str, cols: tuple[str, ...]) -> str:
    types = _types(table)
    return "concat_ws('|', " + ", ".join(_sql_text(c, types[c]) for c in cols) + ")"


# ------------------------------------------------------------ declared rules


def check_primary_keys(db: Booking) -> DataFrame:
    """Key values held by two or more rows, or with a NULL part, per table."""
    frames = []
    for name in BOOKING_TABLES:
        key = TABLES[name].key
        counted = db[name].groupBy(*key).agg(F.count(F.lit(1)).alias("n_rows"))
        bad = counted.filter((F.col("n_rows") > 1) | reduce(lambda a, b: a | b, [F.col(c).isNull() for c in key]))
        frames.append(bad.select(F.lit(name).alias("table_name"), _key_text_of(name, key).alias("key_text"), "n_rows"))
    return _union(frames)


def _primary_keys_sql() -> str:
    parts = []
    for name in BOOKING_TABLES:
        key = TABLES[name].key
        nulls = " OR ".join(f"{c} IS NULL" for c in key)
        parts.append(
            f"SELECT '{name}' AS table_name, {_sql_key_text(name, key)} AS key_text, count(*) AS n_rows "
            f"FROM {name} GROUP BY {', '.join(key)} HAVING count(*) > 1 OR bool_or({nulls})"
        )
    return "\nUNION ALL\n".join(parts)


CHECK_PRIMARY_KEYS_SQL = _primary_keys_sql()


def _per_column_counts(db: Booking, condition: Callable[[str, T.StructField], Column | None]) -> DataFrame:
    """Per table and column, the number of rows where ``condition`` holds; zero counts dropped.

    One aggregate per table: a single scan with no shuffle but the merge of
    one-row partial results, then the counts are turned into rows.
    """
    frames = []
    for name in BOOKING_TABLES:
        conds = [(f.name, condition(name, f)) for f in TABLES[name].schema.fields]
        conds = [(c, cond) for c, cond in conds if cond is not None]
        if not conds:
            continue
        counts = db[name].agg(*[F.count_if(cond).alias(c) for c, cond in conds])
        cells = F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("n_rows")) for c, _ in conds])
        )
        frames.append(
            counts.select(cells.alias("_c")).select(F.lit(name).alias("table_name"), "_c.column_name", "_c.n_rows")
        )
    return _union(frames).filter(F.col("n_rows") > 0)


def check_not_null(db: Booking) -> DataFrame:
    """NULL counts of every required column (all columns of the booking tables are)."""
    return _per_column_counts(db, lambda table, f: F.col(f.name).isNull())


CHECK_NOT_NULL_SQL = "\nUNION ALL\n".join(
    f"SELECT * FROM (SELECT '{name}' AS table_name, '{f.name}' AS column_name, "
    f"count(*) FILTER (WHERE {f.name} IS NULL) AS n_rows FROM {name}) WHERE n_rows > 0"
    for name in BOOKING_TABLES
    for f in TABLES[name].schema.fields
)


def width_violation(table: str, column: str) -> Column | None:
    """Condition for a value longer than its declared width, or None if the column has none."""
    width = TABLES[table].widths.get(column)
    return None if width is None else F.char_length(F.col(column)) > width


def check_column_widths(db: Booking) -> DataFrame:
    """Counts of strings longer, in characters, than their declared width."""
    return _per_column_counts(db, lambda table, f: width_violation(table, f.name))


CHECK_COLUMN_WIDTHS_SQL = "\nUNION ALL\n".join(
    f"SELECT * FROM (SELECT '{name}' AS table_name, '{c}' AS column_name, "
    f"count(*) FILTER (WHERE length({c}) > {w}) AS n_rows FROM {name}) WHERE n_rows > 0"
    for name in BOOKING_TABLES
    for c, w in TABLES[name].widths.items()
)


def check_foreign_keys(db: Booking, references: Sequence[Reference] = REFERENCES) -> DataFrame:
    """Reference values that match no row of the referenced table, per reference.

    Child rows are first counted per reference value (partial aggregation
    shrinks the largest tables before any shuffle), then anti-joined with the
    distinct parent keys.  A reference with a NULL part passes.
    """
    frames = []
    for ref in references:
        cols = list(ref.child_cols)
        child = (
            db[ref.child]
            .select(*cols)
            .dropna(subset=cols)
            .groupBy(*cols)
            .agg(F.count(F.lit(1)).alias("n_rows"))
        )
        parent = db[ref.parent]
        if ref.parent_filter:
            parent = parent.filter(F.expr(ref.parent_filter))
        parent = parent.select(*[F.col(p).alias(c) for p, c in zip(ref.parent_cols, cols)]).distinct()
        orphans = child.join(parent, cols, "left_anti")
        frames.append(
            orphans.select(
                F.lit(ref.name).alias("reference"), _key_text_of(ref.child, ref.child_cols).alias("key_text"), "n_rows"
            )
        )
    return _union(frames)


def _foreign_keys_sql() -> str:
    parts = []
    for ref in REFERENCES:
        cols = ref.child_cols
        match = " AND ".join(f"p.{p} = c.{c}" for p, c in zip(ref.parent_cols, cols))
        if ref.parent_filter:
            match += f" AND p.{ref.parent_filter}"
        notnull = " AND ".join(f"c.{c} IS NOT NULL" for c in cols)
        types = _types(ref.child)
        kt = "concat_ws('|', " + ", ".join(_sql_text(f"c.{c}", types[c]) for c in cols) + ")"
        parts.append(
            f"SELECT '{ref.name}' AS reference, {kt} AS key_text, count(*) AS n_rows "
            f"FROM {ref.child} c WHERE {notnull} AND NOT EXISTS (SELECT 1 FROM {ref.parent} p WHERE {match}) "
            f"GROUP BY {', '.join(f'c.{c}' for c in cols)}"
        )
    return "\nUNION ALL\n".join(parts)


CHECK_FOREIGN_KEYS_SQL = _foreign_keys_sql()


def check_row_rules(db: Booking) -> DataFrame:
    """Rows where a declared row condition is false (a NULL operand passes), per key."""
    frames = []
    for rule in ROW_RULES:
        key = TABLES[rule.table].key
        failing = db[rule.table].filter(F.coalesce(~F.expr(rule.condition), F.lit(False)))
        counted = failing.groupBy(*key).agg(F.count(F.lit(1)).alias("n_rows"))
        frames.append(
            counted.select(F.lit(rule.name).alias("rule"), _key_text_of(rule.table, key).alias("key_text"), "n_rows")
        )
    return _union(frames)


CHECK_ROW_RULES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{r.name}' AS rule, {_sql_key_text(r.table, TABLES[r.table].key)} AS key_text, count(*) AS n_rows "
    f"FROM {r.table} WHERE NOT ({r.condition}) GROUP BY {', '.join(TABLES[r.table].key)}"
    for r in ROW_RULES
)


# ------------------------------------------------------------ subtypes and codes


def check_unique_iso_codes(db: Booking) -> DataFrame:
    """ISO codes held by two or more distinct country names."""
    return (
        db.countries.filter(F.col("iso_code").isNotNull())
        .groupBy("iso_code")
        .agg(F.count_distinct("name").alias("n_countries"))
        .filter(F.col("n_countries") >= 2)
    )


CHECK_UNIQUE_ISO_CODES_SQL = """
SELECT iso_code, count(DISTINCT name) AS n_countries FROM countries
WHERE iso_code IS NOT NULL GROUP BY iso_code HAVING count(DISTINCT name) >= 2
"""


def check_disjoint_grades(db: Booking) -> DataFrame:
    """E-mails graded both junior and senior."""
    return (
        db.sailor_grades.groupBy("email")
        .agg(F.count_if(F.col("grade") == "junior").alias("_j"), F.count_if(F.col("grade") == "senior").alias("_s"))
        .filter((F.col("_j") > 0) & (F.col("_s") > 0))
        .select("email")
    )


CHECK_DISJOINT_GRADES_SQL = """
SELECT email FROM sailor_grades GROUP BY email
HAVING count(*) FILTER (WHERE grade = 'junior') > 0 AND count(*) FILTER (WHERE grade = 'senior') > 0
"""


def check_total_grades(db: Booking) -> DataFrame:
    """Sailor e-mails with neither a junior nor a senior grade."""
    graded = db.sailor_grades.filter(F.col("grade").isin("junior", "senior")).select("email")
    return db.sailors.select("email").distinct().join(graded, "email", "left_anti")


CHECK_TOTAL_GRADES_SQL = """
SELECT DISTINCT email FROM sailors s
WHERE NOT EXISTS (SELECT 1 FROM sailor_grades g WHERE g.email = s.email AND g.grade IN ('junior', 'senior'))
"""


# ------------------------------------------------------------ reservations and crews


def _res_key_from_auth() -> list[Column]:
    return [F.col(a).alias(b) for a, b in zip(RK_AUTHORISATION, RK_RESERVATION)]


def check_responsible_in_crew(db: Booking) -> DataFrame:
    """Reservations whose (non-null) responsible is not among its crew."""
    crew = db.authorisations.select(*_res_key_from_auth(), F.col("sailor").alias("responsible"))
    return (
        db.reservations.filter(F.col("responsible").isNotNull())
        .select(*RK_RESERVATION, "responsible")
        .join(crew, list(RK_RESERVATION) + ["responsible"], "left_anti")
        .select(*RK_RESERVATION, "responsible")
    )


CHECK_RESPONSIBLE_IN_CREW_SQL = """
SELECT start_date, end_date, country, cni, responsible FROM reservations r
WHERE responsible IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM authorisations a WHERE a.start_date = r.start_date AND a.end_date = r.end_date
    AND a.boat_country = r.country AND a.cni = r.cni AND a.sailor = r.responsible)
"""


def check_reservation_has_crew(db: Booking) -> DataFrame:
    """Reservations with nobody authorised."""
    crew = db.authorisations.select(*_res_key_from_auth())
    return db.reservations.select(*RK_RESERVATION).join(crew, list(RK_RESERVATION), "left_anti")


CHECK_RESERVATION_HAS_CREW_SQL = """
SELECT start_date, end_date, country, cni FROM reservations r
WHERE NOT EXISTS (SELECT 1 FROM authorisations a WHERE a.start_date = r.start_date AND a.end_date = r.end_date
                    AND a.boat_country = r.country AND a.cni = r.cni)
"""


def check_responsible_senior(db: Booking) -> DataFrame:
    """Reservations whose (non-null) responsible has no senior grade."""
    seniors = db.sailor_grades.filter(F.col("grade") == "senior").select(F.col("email").alias("responsible"))
    return (
        db.reservations.filter(F.col("responsible").isNotNull())
        .select(*RK_RESERVATION, "responsible")
        .join(seniors, "responsible", "left_anti")
        .select(*RK_RESERVATION, "responsible")
    )


CHECK_RESPONSIBLE_SENIOR_SQL = """
SELECT start_date, end_date, country, cni, responsible FROM reservations r
WHERE responsible IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM sailor_grades g WHERE g.email = r.responsible AND g.grade = 'senior')
"""


def check_boat_double_booking(db: Booking) -> DataFrame:
    """Pairs of overlapping reservations of one boat (days inclusive), each pair once.

    For a pair ordered by (start, end), either the later start falls on a day
    after the earlier start and up to its end (found by joining the later
    start to the days of the earlier reservation), or both start on one day
    (an equi-join on boat and start, every such pair being a real overlap).
    """
    boat = ["country", "cni"]
    res = db.reservations.filter(F.col("start_date") <= F.col("end_date")).select(*RK_RESERVATION).distinct()
    a = res.select(*boat, F.col("start_date").alias("start_a"), F.col("end_date").alias("end_a"))
    b = res.select(*boat, F.col("start_date").alias("start_b"), F.col("end_date").alias("end_b"))
    later = span_point_join(a, b, boat, F.date_add("start_a", 1), F.col("end_a"), "start_b")
    same_day = (
        a.join(b.withColumnRenamed("start_b", "start_a"), [*boat, "start_a"])
        .filter(F.col("end_a") < F.col("end_b"))
        .withColumn("start_b", F.col("start_a"))
    )
    cols = [*boat, "start_a", "end_a", "start_b", "end_b"]
    return later.select(*cols).unionByName(same_day.select(*cols))


CHECK_BOAT_DOUBLE_BOOKING_SQL = """
WITH r AS (SELECT DISTINCT start_date, end_date, country, cni FROM reservations WHERE start_date <= end_date)
SELECT a.country, a.cni, a.start_date AS start_a, a.end_date AS end_a, b.start_date AS start_b, b.end_date AS end_b
FROM r a JOIN r b ON a.country = b.country AND a.cni = b.cni
WHERE (a.start_date < b.start_date OR (a.start_date = b.start_date AND a.end_date < b.end_date))
  AND a.start_date <= b.end_date AND b.start_date <= a.end_date
"""


# ------------------------------------------------------------ trips


def check_trip_overlap(db: Booking) -> DataFrame:
    """Pairs of trips of one reservation where b leaves strictly inside a.

    a.takeoff < b.takeoff < a.arrival: b's takeoff is joined to the interior
    days of a, so only overlapping pairs are formed.
    """
    trips = db.trips.select(*RK_TRIP, "takeoff", "arrival").distinct()
    a = trips.select(*RK_TRIP, F.col("takeoff").alias("takeoff_a"), F.col("arrival").alias("arrival_a"))
    b = trips.select(*RK_TRIP, F.col("takeoff").alias("takeoff_b"), F.col("arrival").alias("arrival_b"))
    pairs = span_point_join(a, b, RK_TRIP, F.date_add("takeoff_a", 1), F.date_sub("arrival_a", 1), "takeoff_b")
    return pairs.select(*RK_TRIP, "takeoff_a", "arrival_a", "takeoff_b", "arrival_b")


CHECK_TRIP_OVERLAP_SQL = """
WITH t AS (SELECT DISTINCT reservation_start_date, reservation_end_date, boat_country, cni, takeoff, arrival FROM trips)
SELECT a.reservation_start_date, a.reservation_end_date, a.boat_country, a.cni,
       a.takeoff AS takeoff_a, a.arrival AS arrival_a, b.takeoff AS takeoff_b, b.arrival AS arrival_b
FROM t a JOIN t b
  ON a.reservation_start_date = b.reservation_start_date AND a.reservation_end_date = b.reservation_end_date
 AND a.boat_country = b.boat_country AND a.cni = b.cni
WHERE a.takeoff < b.takeoff AND b.takeoff < a.arrival
"""


def check_skipper_authorised(db: Booking) -> DataFrame:
    """Distinct (reservation, takeoff, skipper) of trips whose skipper is not in the crew."""
    crew = db.authorisations.select(
        *[F.col(a).alias(b) for a, b in zip(RK_AUTHORISATION, RK_TRIP)], F.col("sailor").alias("skipper")
    )
    return (
        db.trips.select(*RK_TRIP, "takeoff", "skipper")
        .distinct()
        .join(crew, list(RK_TRIP) + ["skipper"], "left_anti")
        .select(*RK_TRIP, "takeoff", "skipper")
    )


CHECK_SKIPPER_AUTHORISED_SQL = """
SELECT DISTINCT reservation_start_date, reservation_end_date, boat_country, cni, takeoff, skipper FROM trips t
WHERE NOT EXISTS (SELECT 1 FROM authorisations a
                  WHERE a.start_date = t.reservation_start_date AND a.end_date = t.reservation_end_date
                    AND a.boat_country = t.boat_country AND a.cni = t.cni AND a.sailor = t.skipper)
"""


def check_period_order(db: Booking) -> DataFrame:
    """Reservations ending before they start, and trips arriving before takeoff."""
    res = db.reservations.filter(F.col("start_date") > F.col("end_date")).select(
        F.lit("reservations").alias("table_name"),
        *RK_RESERVATION,
        F.lit(None).cast("date").alias("takeoff"),
        F.lit(None).cast("date").alias("arrival"),
    )
    trips = (
        db.trips.filter(F.col("takeoff") > F.col("arrival"))
        .select(
            F.lit("trips").alias("table_name"),
            *[F.col(a).alias(b) for a, b in zip(RK_TRIP, RK_RESERVATION)],
            "takeoff",
            "arrival",
        )
        .distinct()
    )
    return res.unionByName(trips)


CHECK_PERIOD_ORDER_SQL = """
SELECT 'reservations' AS table_name, start_date, end_date, country, cni,
       CAST(NULL AS DATE) AS takeoff, CAST(NULL AS DATE) AS arrival
FROM reservations WHERE start_date > end_date
UNION ALL
SELECT DISTINCT 'trips', reservation_start_date, reservation_end_date, boat_country, cni, takeoff, arrival
FROM trips WHERE takeoff > arrival
"""


def check_distinct_endpoints(db: Booking) -> DataFrame:
    """Distinct (reservation, takeoff) of trips that start and end at one location."""
    same = (F.col("from_latitude") == F.col("to_latitude")) & (F.col("from_longitude") == F.col("to_longitude"))
    return db.trips.filter(same).select(*RK_TRIP, "takeoff").distinct()


CHECK_DISTINCT_ENDPOINTS_SQL = """
SELECT DISTINCT reservation_start_date, reservation_end_date, boat_country, cni, takeoff FROM trips
WHERE from_latitude = to_latitude AND from_longitude = to_longitude
"""


def check_trip_within_reservation(db: Booking) -> DataFrame:
    """Trips leaving before or arriving after their reservation period (bounds inclusive)."""
    outside = (F.col("takeoff") < F.col("reservation_start_date")) | (F.col("arrival") > F.col("reservation_end_date"))
    return db.trips.filter(outside).select(*RK_TRIP, "takeoff", "arrival").distinct()


CHECK_TRIP_WITHIN_RESERVATION_SQL = """
SELECT DISTINCT reservation_start_date, reservation_end_date, boat_country, cni, takeoff, arrival FROM trips
WHERE takeoff < reservation_start_date OR arrival > reservation_end_date
"""


# ------------------------------------------------------------ boats and locations


def check_boat_length(db: Booking) -> DataFrame:
    """Boats longer than their (known) class maximum."""
    classes = db.boat_classes.select(F.col("name").alias("boat_class"), "max_length").distinct()
    return (
        db.boats.select("country", "cni", "boat_class", "length")
        .distinct()
        .join(classes, "boat_class")
        .filter(F.col("length") > F.col("max_length"))
        .select("country", "cni", "boat_class", "length", "max_length")
    )


CHECK_BOAT_LENGTH_SQL = """
SELECT DISTINCT b.country, b.cni, b.boat_class, b.length, c.max_length
FROM boats b JOIN boat_classes c ON c.name = b.boat_class WHERE b.length > c.max_length
"""


def check_country_has_location(db: Booking) -> DataFrame:
    """Flag countries of boats that name no location's country."""
    located = db.locations.select(F.col("country_name").alias("country"))
    return db.boats.select("country").distinct().join(located, "country", "left_anti")


CHECK_COUNTRY_HAS_LOCATION_SQL = """
SELECT DISTINCT country FROM boats b
WHERE NOT EXISTS (SELECT 1 FROM locations l WHERE l.country_name = b.country)
"""

NAUTICAL_MILE_M = 1852.0

# Neighbouring grid cells in three dimensions: the cell itself and the 26 around it.
_NEIGHBOURS = [(dx, dy, dz) for dx in (-1, 0, 1) for dy in (-1, 0, 1) for dz in (-1, 0, 1)]


def check_location_spacing(db: Booking, min_metres: float = NAUTICAL_MILE_M) -> DataFrame:
    """Pairs of distinct locations closer than ``min_metres`` (haversine), each pair once.

    Points are placed in Earth-centred x, y, z cells of side ``min_metres``.
    Two points closer than that along the surface are closer still in a
    straight line, so they lie in the same or neighbouring cells, also across
    longitude +-180 and at the poles.  One side is expanded to its 27
    neighbouring cells and equi-joined on the cell; only points that are
    already near each other are compared.
    """
    pts = db.locations.select("latitude", "longitude").distinct()
    x, y, z = unit_vector(F.col("latitude"), F.col("longitude"))
    R = 6_371_008.8
    cell = [F.floor(c * F.lit(R) / F.lit(float(min_metres))).cast("long") for c in (x, y, z)]
    home = pts.select(
        F.col("latitude").alias("lat_b"),
        F.col("longitude").alias("lon_b"),
        cell[0].alias("cx"),
        cell[1].alias("cy"),
        cell[2].alias("cz"),
    )
    offsets = F.explode(
        F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy"), F.lit(dz).alias("dz")) for dx, dy, dz in _NEIGHBOURS])
    )
    around = (
        pts.select(
            F.col("latitude").alias("lat_a"),
            F.col("longitude").alias("lon_a"),
            cell[0].alias("_x"),
            cell[1].alias("_y"),
            cell[2].alias("_z"),
            offsets.alias("_o"),
        )
        .select(
            "lat_a",
            "lon_a",
            (F.col("_x") + F.col("_o.dx")).alias("cx"),
            (F.col("_y") + F.col("_o.dy")).alias("cy"),
            (F.col("_z") + F.col("_o.dz")).alias("cz"),
        )
    )
    ordered = (F.col("lat_a") < F.col("lat_b")) | ((F.col("lat_a") == F.col("lat_b")) & (F.col("lon_a") < F.col("lon_b")))
    return (
        around.join(home, ["cx", "cy", "cz"])
        .filter(ordered)
        .select(
            "lat_a",
            "lon_a",
            "lat_b",
            "lon_b",
            haversine_m(F.col("lat_a"), F.col("lon_a"), F.col("lat_b"), F.col("lon_b")).alias("distance_m"),
        )
        .filter(F.col("distance_m") < F.lit(float(min_metres)))
    )


CHECK_LOCATION_SPACING_SQL = """
WITH p AS (SELECT DISTINCT latitude, longitude FROM locations),
d AS (
  SELECT a.latitude AS lat_a, a.longitude AS lon_a, b.latitude AS lat_b, b.longitude AS lon_b,
         2 * 6371008.8 * asin(sqrt(least(1.0,
           pow(sin((radians(CAST(b.latitude AS DOUBLE)) - radians(CAST(a.latitude AS DOUBLE))) / 2), 2)
           + cos(radians(CAST(a.latitude AS DOUBLE))) * cos(radians(CAST(b.latitude AS DOUBLE)))
             * pow(sin((radians(CAST(b.longitude AS DOUBLE)) - radians(CAST(a.longitude AS DOUBLE))) / 2), 2)))) AS distance_m
  FROM p a, p b
  WHERE a.latitude < b.latitude OR (a.latitude = b.latitude AND a.longitude < b.longitude))
SELECT * FROM d WHERE distance_m < 1852
"""


# ------------------------------------------------------------ certificates


def check_certificate_has_scope(db: Booking) -> DataFrame:
    """Certificates valid in no country."""
    scoped = db.certificate_scopes.select("sailor", "issue_date")
    return db.certificates.select("sailor", "issue_date").distinct().join(scoped, ["sailor", "issue_date"], "left_anti")


CHECK_CERTIFICATE_HAS_SCOPE_SQL = """
SELECT DISTINCT sailor, issue_date FROM certificates c
WHERE NOT EXISTS (SELECT 1 FROM certificate_scopes s WHERE s.sailor = c.sailor AND s.issue_date = c.issue_date)
"""


def _with_class(trips: DataFrame, db: Booking) -> DataFrame:
    """``trips`` whose boat is known, with its class."""
    classes = db.boats.select(F.col("country").alias("boat_country"), "cni", "boat_class").distinct()
    return trips.join(classes, ["boat_country", "cni"])


def check_expired_certificate(db: Booking) -> DataFrame:
    """Trips whose skipper holds the boat's class only on certificates expiring before arrival.

    Certificates are reduced to the latest expiry per (sailor, class) before
    the join, so each trip meets at most one row.
    """
    latest = (
        db.certificates.filter(F.col("expiry_date").isNotNull())
        .groupBy(F.col("sailor").alias("skipper"), "boat_class")
        .agg(F.max("expiry_date").alias("latest_expiry"))
        # dealt anew, so that the join can split a skipper with very many trips over several tasks
        .hint("rebalance")
    )
    trips = _with_class(db.trips, db).select(*RK_TRIP, "takeoff", "arrival", "skipper", "boat_class").distinct()
    return (
        trips.join(latest, ["skipper", "boat_class"])
        .filter(F.col("latest_expiry") < F.col("arrival").cast("timestamp_ntz"))
        .select(*RK_TRIP, "takeoff", "arrival", "skipper", "boat_class", "latest_expiry")
    )


CHECK_EXPIRED_CERTIFICATE_SQL = """
WITH t AS (
  SELECT DISTINCT t.reservation_start_date, t.reservation_end_date, t.boat_country, t.cni, t.takeoff, t.arrival,
         t.skipper, b.boat_class
  FROM trips t JOIN (SELECT DISTINCT country, cni, boat_class FROM boats) b ON b.country = t.boat_country AND b.cni = t.cni),
c AS (SELECT sailor, boat_class, max(expiry_date) AS latest_expiry FROM certificates
      WHERE expiry_date IS NOT NULL GROUP BY sailor, boat_class)
SELECT t.reservation_start_date, t.reservation_end_date, t.boat_country, t.cni, t.takeoff, t.arrival,
       t.skipper, t.boat_class, c.latest_expiry
FROM t JOIN c ON c.sailor = t.skipper AND c.boat_class = t.boat_class
WHERE c.latest_expiry < CAST(t.arrival AS TIMESTAMP)
"""


def check_certificate_coverage(db: Booking) -> DataFrame:
    """(Trip, endpoint country) pairs that no certificate of the boat's class covers.

    A certificate covers a pair when its sailor is the skipper, its class is
    the boat's, it has a scope row for the country, it was issued on or before
    the takeoff day and expires on or after the arrival day.  The pairs are
    anti-joined with the certificates on (sailor, class, country), with the
    date window as the join's residual condition.
    """
    locs = db.locations.select("latitude", "longitude", "country_name").distinct()
    origin = locs.select(
        F.col("latitude").alias("from_latitude"), F.col("longitude").alias("from_longitude"),
        F.col("country_name").alias("_from_country"),
    )
    dest = locs.select(
        F.col("latitude").alias("to_latitude"), F.col("longitude").alias("to_longitude"),
        F.col("country_name").alias("_to_country"),
    )
    # boats come last: what is joined by boat needs no other shuffle to become distinct
    trips = _with_class(db.trips.join(origin, ["from_latitude", "from_longitude"]).join(dest, ["to_latitude", "to_longitude"]), db)
    pairs = trips.select(
        *RK_TRIP, "takeoff", "arrival", "skipper", "boat_class",
        F.explode(F.array_distinct(F.array("_from_country", "_to_country"))).alias("country_name"),
    ).distinct()
    cover = (
        db.certificates.filter(F.col("expiry_date").isNotNull())
        .join(db.certificate_scopes.select("sailor", "issue_date", "country_name").distinct(), ["sailor", "issue_date"])
        .select(
            F.col("sailor").alias("skipper"),
            "boat_class",
            "country_name",
            F.to_date("issue_date").alias("_issued"),
            F.to_date("expiry_date").alias("_expires"),
        )
    )
    keys = ["skipper", "boat_class", "country_name"]
    cond = [pairs[k] == cover[k] for k in keys] + [
        cover["_issued"] <= pairs["takeoff"],
        cover["_expires"] >= pairs["arrival"],
    ]
    return pairs.join(cover, cond, "left_anti").select(*RK_TRIP, "takeoff", "arrival", "skipper", "country_name")


CHECK_CERTIFICATE_COVERAGE_SQL = """
WITH l AS (SELECT DISTINCT latitude, longitude, country_name FROM locations),
t AS (
  SELECT DISTINCT t.reservation_start_date, t.reservation_end_date, t.boat_country, t.cni, t.takeoff, t.arrival,
         t.skipper, b.boat_class, lf.country_name AS c1, lt.country_name AS c2
  FROM trips t
  JOIN (SELECT DISTINCT country, cni, boat_class FROM boats) b ON b.country = t.boat_country AND b.cni = t.cni
  JOIN l lf ON lf.latitude = t.from_latitude AND lf.longitude = t.from_longitude
  JOIN l lt ON lt.latitude = t.to_latitude AND lt.longitude = t.to_longitude),
p AS (
  SELECT reservation_start_date, reservation_end_date, boat_country, cni, takeoff, arrival, skipper, boat_class, c1 AS country_name FROM t
  UNION
  SELECT reservation_start_date, reservation_end_date, boat_country, cni, takeoff, arrival, skipper, boat_class, c2 FROM t)
SELECT DISTINCT reservation_start_date, reservation_end_date, boat_country, cni, takeoff, arrival, skipper, country_name
FROM p
WHERE NOT EXISTS (
  SELECT 1 FROM certificates c JOIN certificate_scopes s ON s.sailor = c.sailor AND s.issue_date = c.issue_date
  WHERE c.sailor = p.skipper AND c.boat_class = p.boat_class AND s.country_name = p.country_name
    AND CAST(c.issue_date AS DATE) <= p.takeoff AND CAST(c.expiry_date AS DATE) >= p.arrival)
"""


# Every check, by name, with its default parameters.
def check_certificate_issue_order(db: Booking) -> DataFrame:
    """Pairs of certificates of one sailor and class of which the second is issued while the first is valid.

    Certificates that do not expire after their issue have no validity and
    are left out.  Renewals at the moment of expiry do not overlap.
    """
    held = db.certificates.filter("expiry_date > issue_date").select("sailor", "boat_class", "issue_date", "expiry_date")
    a, b = (held.distinct().withColumnsRenamed({"issue_date": f"issue_{x}", "expiry_date": f"expiry_{x}"}) for x in "ab")
    b = b.withColumn("_issued", F.to_date("issue_b"))
    pairs = span_point_join(a, b, ["sailor", "boat_class"], F.to_date("issue_a"), F.to_date("expiry_a"), "_issued")
    return pairs.filter("issue_a < issue_b AND issue_b < expiry_a").select(
        "sailor", "boat_class", "issue_a", "expiry_a", "issue_b", "expiry_b"
    )


CHECK_CERTIFICATE_ISSUE_ORDER_SQL = """
WITH c AS (SELECT DISTINCT sailor, boat_class, issue_date, expiry_date FROM certificates WHERE expiry_date > issue_date)
SELECT sailor, boat_class, a.issue_date AS issue_a, a.expiry_date AS expiry_a, b.issue_date AS issue_b, b.expiry_date AS expiry_b
FROM c a JOIN c b USING (sailor, boat_class)
WHERE a.issue_date < b.issue_date AND b.issue_date < a.expiry_date
"""


CHECKS: dict[str, Callable[[Booking], DataFrame]] = {
    "check_primary_keys": check_primary_keys,
    "check_unique_iso_codes": check_unique_iso_codes,
    "check_not_null": check_not_null,
    "check_foreign_keys": check_foreign_keys,
    "check_row_rules": check_row_rules,
    "check_column_widths": check_column_widths,
    "check_disjoint_grades": check_disjoint_grades,
    "check_total_grades": check_total_grades,
    "check_trip_overlap": check_trip_overlap,
    "check_skipper_authorised": check_skipper_authorised,
    "check_responsible_in_crew": check_responsible_in_crew,
    "check_reservation_has_crew": check_reservation_has_crew,
    "check_period_order": check_period_order,
    "check_distinct_endpoints": check_distinct_endpoints,
    "check_boat_length": check_boat_length,
    "check_country_has_location": check_country_has_location,
    "check_responsible_senior": check_responsible_senior,
    "check_location_spacing": check_location_spacing,
    "check_expired_certificate": check_expired_certificate,
    "check_boat_double_booking": check_boat_double_booking,
    "check_certificate_coverage": check_certificate_coverage,
    "check_trip_within_reservation": check_trip_within_reservation,
    "check_certificate_has_scope": check_certificate_has_scope,
    "check_certificate_issue_order": check_certificate_issue_order,
}

CHECK_SQL: dict[str, str] = {
    "check_primary_keys": CHECK_PRIMARY_KEYS_SQL,
    "check_unique_iso_codes": CHECK_UNIQUE_ISO_CODES_SQL,
    "check_not_null": CHECK_NOT_NULL_SQL,
    "check_foreign_keys": CHECK_FOREIGN_KEYS_SQL,
    "check_row_rules": CHECK_ROW_RULES_SQL,
    "check_column_widths": CHECK_COLUMN_WIDTHS_SQL,
    "check_disjoint_grades": CHECK_DISJOINT_GRADES_SQL,
    "check_total_grades": CHECK_TOTAL_GRADES_SQL,
    "check_trip_overlap": CHECK_TRIP_OVERLAP_SQL,
    "check_skipper_authorised": CHECK_SKIPPER_AUTHORISED_SQL,
    "check_responsible_in_crew": CHECK_RESPONSIBLE_IN_CREW_SQL,
    "check_reservation_has_crew": CHECK_RESERVATION_HAS_CREW_SQL,
    "check_period_order": CHECK_PERIOD_ORDER_SQL,
    "check_distinct_endpoints": CHECK_DISTINCT_ENDPOINTS_SQL,
    "check_boat_length": CHECK_BOAT_LENGTH_SQL,
    "check_country_has_location": CHECK_COUNTRY_HAS_LOCATION_SQL,
    "check_responsible_senior": CHECK_RESPONSIBLE_SENIOR_SQL,
    "check_location_spacing": CHECK_LOCATION_SPACING_SQL,
    "check_expired_certificate": CHECK_EXPIRED_CERTIFICATE_SQL,
    "check_boat_double_booking": CHECK_BOAT_DOUBLE_BOOKING_SQL,
    "check_certificate_coverage": CHECK_CERTIFICATE_COVERAGE_SQL,
    "check_trip_within_reservation": CHECK_TRIP_WITHIN_RESERVATION_SQL,
    "check_certificate_has_scope": CHECK_CERTIFICATE_HAS_SCOPE_SQL,
    "check_certificate_issue_order": CHECK_CERTIFICATE_ISSUE_ORDER_SQL,
}


def scope_length_mismatches(db: Booking) -> DataFrame:
    """Certificate scopes whose max_length differs from the maximum of the certificate's class.

    A scope row says up to which boat length a certificate is valid in one
    country; it is expected to repeat the class maximum.  Scopes of unknown
    certificates or classes are left out (check_foreign_keys reports them).
    One row per distinct scope row.
    """
    certs = db.certificates.select("sailor", "issue_date", "boat_class").distinct()
    classes = db.boat_classes.select(F.col("name").alias("boat_class"), F.col("max_length").alias("class_max_length"))
    return (
        db.certificate_scopes.distinct()
        .join(certs, ["sailor", "issue_date"])
        .join(classes, "boat_class")
        .filter(F.col("max_length") != F.col("class_max_length"))
        .select("sailor", "issue_date", "country_name", "boat_class", "max_length", "class_max_length")
    )


SCOPE_LENGTH_MISMATCHES_SQL = """
SELECT DISTINCT s.sailor, s.issue_date, s.country_name, c.boat_class, s.max_length, b.max_length AS class_max_length
FROM certificate_scopes s
JOIN certificates c ON c.sailor = s.sailor AND c.issue_date = s.issue_date
JOIN boat_classes b ON b.name = c.boat_class
WHERE s.max_length <> b.max_length
"""
