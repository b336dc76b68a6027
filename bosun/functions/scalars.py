"""Scalar column expressions shared by the queries.

All are built from ``pyspark.sql.functions``, so they run inside whole-stage
code generation; none is a Python UDF.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Characters stripped from both ends of a form field: blanks, tabs and line breaks.
FIELD_BLANKS = " \t\r\n"

# The label of a sailor without a grade (U+2014, em dash).
NO_TYPE_LABEL = "—"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def full_name(first: str | Column, last: str | Column) -> Column:
    """First name, one space, surname; NULL if either is NULL."""
    return F.concat(col(first), F.lit(" "), col(last))


def days_between(start: str | Column, end: str | Column) -> Column:
    """Whole days from ``start`` to ``end`` (same day 0, negative if end is earlier), as bigint."""
    return F.datediff(col(end), col(start)).cast("bigint")


def value_text(c: Column, data_type: T.DataType) -> Column:
    """A key part as text: dates YYYY-MM-DD, timestamps YYYY-MM-DD HH:MM:SS,
    decimals with all their scale digits, NULL as the empty string."""
    if isinstance(data_type, T.TimestampNTZType | T.TimestampType):
        text = F.substring(c.cast("string"), 1, 19)  # date_format would shift a zoneless value
    else:
        text = c.cast("string")
    return F.coalesce(text, F.lit(""))


def key_text(cols: Iterable[tuple[Column, T.DataType]]) -> Column:
    """Key parts joined by '|' in the given order (see ``value_text``)."""
    return F.concat_ws("|", *[value_text(c, t) for c, t in cols])


def any_null(cols: Iterable[str | Column]) -> Column:
    cond = F.lit(False)
    for c in cols:
        cond = cond | col(c).isNull()
    return cond


def all_not_null(cols: Iterable[str | Column]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & col(c).isNotNull()
    return cond


def clean_field(c: str | Column) -> Column:
    """Trim blanks, tabs and line breaks from both ends; an empty field is missing."""
    trimmed = F.btrim(col(c), F.lit(FIELD_BLANKS))
    return F.when(trimmed != "", trimmed)


def split_parts(c: str | Column, n: int) -> Column:
    """Split at '||' into exactly ``n`` trimmed, non-empty parts; NULL otherwise."""
    parts = F.transform(F.split(col(c), r"\|\|", -1), lambda p: F.btrim(p, F.lit(FIELD_BLANKS)))
    ok = (F.size(parts) == n) & F.forall(parts, lambda p: p != "")
    return F.when(ok, parts)


def strict_date(c: str | Column) -> Column:
    """A real calendar date written exactly as YYYY-MM-DD, else NULL."""
    c = col(c)
    return F.when(c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(c, "yyyy-MM-dd"))


def decimal_or_null(c: str | Column, precision: int, scale: int) -> Column:
    """Parse a number, rounded half up to ``scale`` digits; NULL if it is not a
    number or does not fit ``decimal(precision, scale)``."""
    return col(c).try_cast(T.DecimalType(precision, scale))


EARTH_RADIUS_M = 6_371_008.8


def haversine_m(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in metres between two points given in degrees."""
    p1, p2 = F.radians(lat1.cast("double")), F.radians(lat2.cast("double"))
    dphi = p2 - p1
    dlmb = F.radians(lon2.cast("double")) - F.radians(lon1.cast("double"))
    h = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return F.lit(2 * EARTH_RADIUS_M) * F.asin(F.sqrt(F.least(F.lit(1.0), h)))


def unit_vector(lat: Column, lon: Column) -> tuple[Column, Column, Column]:
    """Earth-centred x, y, z of a point on the unit sphere."""
    phi = F.radians(lat.cast("double"))
    lmb = F.radians(lon.cast("double"))
    return F.cos(phi) * F.cos(lmb), F.cos(phi) * F.sin(lmb), F.sin(phi)
