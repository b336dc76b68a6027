"""Declared model of the booking tables.

Each table carries its Spark schema, its primary key, the widths its string
columns may hold, and the references and row conditions that its rows are
meant to satisfy.  Parquet enforces none of these; the integrity checks in
``bosun.plans.rules`` and the loader in ``bosun.sources.loading`` read them
from here, so a rule is declared once and used everywhere.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

STR = T.StringType()
DATE = T.DateType()
TS = T.TimestampNTZType()
LAT = T.DecimalType(8, 6)
LON = T.DecimalType(9, 6)
LENGTH = T.DecimalType(5, 2)

# Column names of the reservation key (RK) as each table spells it.
RK_RESERVATION = ("start_date", "end_date", "country", "cni")
RK_AUTHORISATION = ("start_date", "end_date", "boat_country", "cni")
RK_TRIP = ("reservation_start_date", "reservation_end_date", "boat_country", "cni")


@dataclass(frozen=True)
class Table:
    name: str
    schema: T.StructType
    key: tuple[str, ...]
    widths: dict[str, int] = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


# Declared string widths, in characters: country names 70 wherever they
# appear, iso_code 3, flag 100, location name 80, e-mail 100 (50 where a
# reservation, authorisation or trip refers to a sailor), first and last
# name 60, class name 50 (20 in boats), cni 17, boat name 30, insurance 50.
TABLES: dict[str, Table] = {
    t.name: t
    for t in [
        Table(
            "countries",
            _schema(("name", STR), ("iso_code", STR), ("flag", STR)),
            ("name",),
            {"name": 70, "iso_code": 3, "flag": 100},
        ),
        Table(
            "boat_classes",
            _schema(("name", STR), ("max_length", LENGTH)),
            ("name",),
            {"name": 50},
        ),
        Table(
            "locations",
            _schema(("latitude", LAT), ("longitude", LON), ("name", STR), ("country_name", STR)),
            ("latitude", "longitude"),
            {"name": 80, "country_name": 70},
        ),
        Table(
            "sailors",
            _schema(("email", STR), ("firstname", STR), ("surname", STR)),
            ("email",),
            {"email": 100, "firstname": 60, "surname": 60},
        ),
        Table(
            "sailor_grades",
            _schema(("email", STR), ("grade", STR)),
            ("email", "grade"),
            {"email": 100},
        ),
        Table(
            "certificates",
            _schema(("issue_date", TS), ("expiry_date", TS), ("sailor", STR), ("boat_class", STR)),
            ("sailor", "issue_date"),
            {"sailor": 100, "boat_class": 50},
        ),
        Table(
            "certificate_scopes",
            _schema(("country_name", STR), ("max_length", LENGTH), ("sailor", STR), ("issue_date", TS)),
            ("country_name", "sailor", "issue_date"),
            {"country_name": 70, "sailor": 100},
        ),
        Table(
            "boats",
            _schema(
                ("country", STR),
                ("year", T.IntegerType()),
                ("cni", STR),
                ("name", STR),
                ("length", LENGTH),
                ("boat_class", STR),
            ),
            ("country", "cni"),
            {"country": 70, "cni": 17, "name": 30, "boat_class": 20},
        ),
        Table(
            "reservations",
            _schema(("start_date", DATE), ("end_date", DATE), ("country", STR), ("cni", STR), ("responsible", STR)),
            RK_RESERVATION,
            {"country": 70, "cni": 17, "responsible": 50},
        ),
        Table(
            "authorisations",
            _schema(("start_date", DATE), ("end_date", DATE), ("boat_country", STR), ("cni", STR), ("sailor", STR)),
            RK_AUTHORISATION + ("sailor",),
            {"boat_country": 70, "cni": 17, "sailor": 50},
        ),
        Table(
            "trips",
            _schema(
                ("takeoff", DATE),
                ("arrival", DATE),
                ("insurance", STR),
                ("from_latitude", LAT),
                ("from_longitude", LON),
                ("to_latitude", LAT),
                ("to_longitude", LON),
                ("skipper", STR),
                ("reservation_start_date", DATE),
                ("reservation_end_date", DATE),
                ("boat_country", STR),
                ("cni", STR),
            ),
            ("takeoff",) + RK_TRIP,
            {"insurance": 50, "skipper": 50, "boat_country": 70, "cni": 17},
        ),
        Table(
            "date_interval",
            _schema(("start_date", DATE), ("end_date", DATE)),
            ("start_date", "end_date"),
        ),
        Table(
            "jurisdictions",
            _schema(("name", STR), ("type", STR), ("country_name", STR)),
            ("name",),
        ),
        Table(
            "certificate_jurisdictions",
            _schema(("jurisdiction", STR), ("sailor", STR), ("issue_date", TS)),
            ("jurisdiction", "sailor", "issue_date"),
        ),
        Table(
            "trip_crossings",
            _schema(
                ("takeoff", DATE),
                ("reservation_start_date", DATE),
                ("reservation_end_date", DATE),
                ("boat_country", STR),
                ("cni", STR),
                ("sequence_no", T.LongType()),
                ("jurisdiction", STR),
            ),
            ("takeoff",) + RK_TRIP + ("sequence_no",),
        ),
        Table(
            "change_requests",
            _schema(
                ("request_id", T.LongType()),
                ("submitted_at", TS),
                ("page", STR),
                ("action", STR),
                ("email", STR),
                ("firstname", STR),
                ("surname", STR),
                ("stype", STR),
                ("start_date", STR),
                ("end_date", STR),
                ("boat_key", STR),
                ("responsible", STR),
                ("rkey", STR),
                ("sailor", STR),
                ("takeoff", STR),
                ("arrival", STR),
                ("insurance", STR),
                ("skipper", STR),
                ("from_loc", STR),
                ("to_loc", STR),
            ),
            ("request_id",),
        ),
    ]
}

# The eleven tables that hold the booking data proper (the request log is
# input to the change operations, and the interval table is maintained from
# the reservations; neither is checked as booking data).
BOOKING_TABLES = [
    "countries",
    "boat_classes",
    "locations",
    "sailors",
    "sailor_grades",
    "certificates",
    "certificate_scopes",
    "boats",
    "reservations",
    "authorisations",
    "trips",
]


@dataclass(frozen=True)
class Reference:
    """A foreign key: child columns that must match a row of the parent.

    ``name`` is the child table and its first column.  ``parent_filter`` is
    an SQL condition on the parent, for references to a subset of it.
    """

    name: str
    child: str
    child_cols: tuple[str, ...]
    parent: str
    parent_cols: tuple[str, ...]
    parent_filter: str | None = None


REFERENCES: list[Reference] = [
    Reference("locations.country_name", "locations", ("country_name",), "countries", ("name",)),
    Reference("certificate_scopes.country_name", "certificate_scopes", ("country_name",), "countries", ("name",)),
    Reference("boats.country", "boats", ("country",), "countries", ("name",)),
    Reference("certificates.boat_class", "certificates", ("boat_class",), "boat_classes", ("name",)),
    Reference("boats.boat_class", "boats", ("boat_class",), "boat_classes", ("name",)),
    Reference("sailor_grades.email", "sailor_grades", ("email",), "sailors", ("email",)),
    Reference("certificates.sailor", "certificates", ("sailor",), "sailors", ("email",)),
    Reference("authorisations.sailor", "authorisations", ("sailor",), "sailors", ("email",)),
    Reference("trips.skipper", "trips", ("skipper",), "sailors", ("email",)),
    Reference(
        "reservations.responsible",
        "reservations",
        ("responsible",),
        "sailor_grades",
        ("email",),
        "grade = 'senior'",
    ),
    Reference(
        "certificate_scopes.sailor",
        "certificate_scopes",
        ("sailor", "issue_date"),
        "certificates",
        ("sailor", "issue_date"),
    ),
    Reference("reservations.country", "reservations", ("country", "cni"), "boats", ("country", "cni")),
    Reference("authorisations.start_date", "authorisations", RK_AUTHORISATION, "reservations", RK_RESERVATION),
    Reference("trips.reservation_start_date", "trips", RK_TRIP, "reservations", RK_RESERVATION),
    Reference("trips.from_latitude", "trips", ("from_latitude", "from_longitude"), "locations", ("latitude", "longitude")),
    Reference("trips.to_latitude", "trips", ("to_latitude", "to_longitude"), "locations", ("latitude", "longitude")),
]


@dataclass(frozen=True)
class RowRule:
    """A declared row condition; a row fails when it is false (NULL passes)."""

    name: str
    table: str
    condition: str


ROW_RULES: list[RowRule] = [
    RowRule("class_length", "boat_classes", "max_length > 0"),
    RowRule("boat_length", "boats", "length > 0"),
    RowRule("boat_year", "boats", "year >= 1900"),
    RowRule("reservation_period", "reservations", "end_date >= start_date"),
    RowRule("trip_period", "trips", "arrival >= takeoff"),
    RowRule("certificate_period", "certificates", "expiry_date > issue_date"),
    RowRule("trip_start", "trips", "takeoff >= reservation_start_date"),
]
