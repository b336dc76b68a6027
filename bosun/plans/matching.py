"""Records that probably mean the same place or the same person."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bosun.operators.components import connected_components
from bosun.plans.rules import NAUTICAL_MILE_M, check_location_spacing
from bosun.sources.tables import Booking


def location_clusters(db: Booking, min_metres: float = NAUTICAL_MILE_M) -> DataFrame:
    """Every location with its group: those closer than ``min_metres`` to each other, directly or through others.

    A group is named by its least (latitude, longitude).
    """
    close = check_location_spacing(db, min_metres)
    pairs = close.select(*[F.struct(F.col(f"lat_{s}").alias("latitude"), F.col(f"lon_{s}").alias("longitude")) for s in "ab"])
    groups = connected_components(pairs).select("node.*", F.col("component").alias("group"))
    places = db.locations.select("latitude", "longitude").distinct().join(groups.hint("merge"), ["latitude", "longitude"], "left")
    places = places.withColumn("group", F.coalesce("group", F.struct("latitude", "longitude")))
    sizes = groups.groupBy("group").agg(F.count(F.lit(1)).alias("members"))
    return places.join(sizes.hint("merge"), "group", "left").select(
        "latitude", "longitude", F.col("group.latitude").alias("group_latitude"), F.col("group.longitude").alias("group_longitude"),
        F.coalesce("members", F.lit(1)).alias("members"),
    )


def _plain(text: str) -> Column:
    return F.lower(F.btrim(text, F.lit(" \t\r\n")))


def _shortened(text: Column) -> Column:
    """The text itself and every text that lacks one of its characters."""
    without = F.transform(F.sequence(F.lit(1), F.length(text)), lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text))))
    return F.array_distinct(F.concat(F.array(text), F.when(F.length(text) > 0, without).otherwise(F.array().cast("array<string>"))))


def likely_same_sailors(db: Booking) -> DataFrame:
    """Pairs of sailors whose emails and names are each one typing slip apart at most.

    Two texts at edit distance 1 or less have a shortened form in common, the
    text without one character or whole.  Emails are joined on these forms, so
    only emails that are nearly equal are compared, however common the names.
    There are many more forms than sailors, which Spark cannot foresee, so they
    are joined by sorting and carry a hash instead of the email.
    """
    sailors = db.sailors.select("email", _plain("email").alias("address"), F.concat(_plain("firstname"), F.lit(" "), _plain("surname")).alias("name"))
    sailors = sailors.distinct()
    emails = sailors.select("email", "address").distinct().withColumn("id", F.xxhash64("email"))
    forms = emails.select("id", F.explode(F.transform(_shortened(F.col("address")), lambda form: F.xxhash64(form))).alias("form"))
    near = forms.withColumnRenamed("id", "id_a").hint("merge").join(forms.withColumnRenamed("id", "id_b"), "form")
    near = near.filter("id_a < id_b").select("id_a", "id_b").distinct()
    a, b = (emails.withColumnsRenamed({c: f"{c}_{s}" for c in emails.columns}) for s in "ab")
    edits = F.levenshtein("address_a", "address_b")
    pairs = near.join(a, "id_a").join(b, "id_b").filter(edits <= 1)
    pairs = pairs.select(F.least("email_a", "email_b").alias("email_a"), F.greatest("email_a", "email_b").alias("email_b"), edits.alias("email_edits"))
    names = [sailors.select(F.col("email").alias(f"email_{s}"), F.col("name").alias(f"name_{s}")) for s in "ab"]
    compared = pairs.join(names[0], "email_a").join(names[1], "email_b").groupBy("email_a", "email_b", "email_edits")
    return compared.agg(F.min(F.levenshtein("name_a", "name_b")).alias("name_edits")).filter("name_edits <= 1").select(
        "email_a", "email_b", "email_edits", "name_edits"
    )
