"""Records that describe the same incident under different ids.

Each record gets match keys that survive spelling and formatting noise: the
incident with its exposure number, the digits of its id, the
address in a normal form (case, punctuation, spacing and street-type words
unified) with the incident date and alarm minute, and the rounded location
with the alarm minute.  Records sharing any key are linked and linked records
are grouped transitively, so no pairs are enumerated within a key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberline.functions.cleaning import default_key, standardize_nulls, try_bigint
from emberline.operators.graph import components
from emberline.sources.tables import Scratch
from emberline.spec import INVALID_ID

# Street-type words and their short forms, as written in addresses.
STREET_WORDS = {
    "STREET": "ST",
    "AVENUE": "AV",
    "AVE": "AV",
    "BOULEVARD": "BLVD",
    "PLACE": "PL",
    "COURT": "CT",
    "WAY": "WY",
    "DRIVE": "DR",
    "ROAD": "RD",
    "LANE": "LN",
    "TERRACE": "TER",
}


def address_form(c: str) -> Column:
    """Upper case, punctuation to spaces, single spaces, street words shortened; null for a placeholder."""
    v = F.upper(standardize_nulls(c))
    v = F.regexp_replace(v, r"[^\p{L}\p{N}/]+", " ")
    for word, short in STREET_WORDS.items():
        v = F.regexp_replace(v, rf"\b{word}\b", short)
    v = F.trim(F.regexp_replace(v, r"\s+", " "))
    return F.nullif(v, F.lit(""))


def alarm_minute(c: str) -> Column:
    """The alarm time to the minute, read from ``yyyy/MM/dd hh:mm:ss a`` text."""
    ts = F.try_to_timestamp(F.trim(F.col(c)), F.lit("yyyy/MM/dd hh:mm:ss a"))
    return F.date_format(ts, "yyyy-MM-dd HH:mm")


def location(c: str, digits: int = 4) -> Column:
    lon = F.regexp_extract(F.col(c), r"POINT \(([-0-9.]+) ([-0-9.]+)\)", 1).try_cast("double")
    lat = F.regexp_extract(F.col(c), r"POINT \(([-0-9.]+) ([-0-9.]+)\)", 2).try_cast("double")
    return F.concat(F.format_number(lon, digits), F.lit(","), F.format_number(lat, digits))


def record_key() -> Column:
    """A record's place in the deliveries: file name and zero-padded line number."""
    return F.concat_ws(":", F.col("file_name"), F.lpad(F.col("line_no").cast("string"), 12, "0"))


def id_digits(c: str) -> Column:
    """The digits an id was written with, ignoring prefixes, suffixes, padding and a ``.0`` tail."""
    digits = F.regexp_extract(F.regexp_replace(F.col(c), r"\.0+\s*$", ""), r"([0-9]+)", 1)
    return F.when(digits != "", F.regexp_replace(digits, "^0+(?=.)", ""))


def match_keys() -> Column:
    """Every match key that a record has, as one array; a key with a missing part is null and left out."""
    minute = alarm_minute("alarm_dttm")
    number, exposure = try_bigint("incident_number"), try_bigint("exposure_number")

    def key(kind: str, *parts: Column) -> Column:
        return F.concat(F.lit(kind), *[x for p in parts for x in (F.lit("|"), p.cast("string"))])
    return F.array_compact(F.array(
        F.when(number > 0, key("n", number, exposure)), key("a", address_form("address"), minute),
        key("p", location("point"), minute), key("d", id_digits("raw_id"))))


def typed_id(raw: DataFrame) -> Column:
    """The id as the typed table reads it (-1 when unreadable)."""
    cleaned = standardize_nulls(F.col("id"))
    return default_key(try_bigint(cleaned), INVALID_ID)


def near_duplicates(raw: DataFrame) -> DataFrame:
    """Records of one incident that carry different ids.

    Records are the raw rows (ids unreadable in one delivery and readable in
    another are matched too); exact re-deliveries of an id are not reported.
    One row per record in a group of at least two incident identities:
    file_name, line_no, raw_id, id (typed), match_group (the group's first
    record) and group_ids (distinct identities in the group).
    """
    scratch = Scratch(raw.sparkSession, "matching")
    records = scratch.store(raw.select(
        "file_name", "line_no", F.col("id").alias("raw_id"), "address", "alarm_dttm", "point",
        "incident_number", "exposure_number", typed_id(raw).alias("id"),
    ).dropDuplicates(["file_name", "line_no"]).select("file_name", "line_no", "raw_id", "id", match_keys().alias("keys")).where(F.size("keys") > 0))
    # Records with the same keys, as most that were delivered again, are one node of the graph: the first of them.
    nodes = scratch.store(records.groupBy("keys").agg(F.min(record_key()).alias("record")))
    groups = components(nodes.select("record", F.explode("keys").alias("value")), node="record")
    members = records.join(nodes.join(groups, "record").select("keys", "component"), "keys")
    # An incident identity: the typed id, or the raw text when the id is unreadable.
    identity = F.when(F.col("id") != -1, F.col("id").cast("string")).otherwise(
        F.concat(F.lit("raw:"), F.coalesce("raw_id", F.lit(""))))
    ids = members.groupBy("component").agg(F.count_distinct(identity).alias("group_ids"))
    return members.join(ids.where("group_ids > 1"), "component").select(
        "file_name", "line_no", "raw_id", "id", F.col("component").alias("match_group"), "group_ids")
