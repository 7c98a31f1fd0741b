"""Reports of a second records desk matched with the incidents that they describe.

The two sides share no key.  An incident fits when the exposure numbers don't
contradict each other and either the addresses differ by at most ``MAX_EDITS``
and the alarms by at most ``CLOSE`` seconds, or the addresses are equal and the
alarms at most ``SAME_PLACE`` seconds apart.

Only pairs that can fit are formed.  A time span is a join key: a report looks
into the one or two spans that its tolerance reaches.  For near addresses the
incident's address is cut into ``MAX_EDITS + 1`` pieces, of which one at least
is untouched by the edits; so the report must hold that piece, shifted by no
more places than there are edits.
"""

from __future__ import annotations

from dataclasses import replace
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberline.functions.cleaning import clock_seconds
from emberline.functions.text import text_plain_form
from emberline.operators.conform import conform_schema
from emberline.sources.tables import Scratch
from emberline.spec import INCIDENTS, FeedSpec

MAX_EDITS = 2
CLOSE, SAME_PLACE = 120, 7200
FIELDS = ("address", "alarm_dttm", "exposure_number")
#: What decides whether a report and an incident fit.
SITUATION = ("place", "second", "exposure_number")


def comparable(typed: DataFrame, key: str) -> DataFrame:
    """Distinct key, plain address, alarm in seconds and exposure number, of rows with an address and an alarm."""
    return typed.select(key, text_plain_form("address").alias("place"), clock_seconds("alarm_dttm").alias("second"), "exposure_number") \
        .where("place IS NOT NULL AND second IS NOT NULL").distinct()


def time_span(second: Column, reach: int) -> Column:
    """The span of twice the reach that a moment lies in."""
    return F.floor(second / (2 * reach))


def reached_spans(second: Column, reach: int) -> Column:
    """The spans within reach of a moment, two at most."""
    return F.array_distinct(F.array(time_span(second - reach, reach), time_span(second + reach, reach)))


def piece_start(length: Column, number: Column) -> Column:
    return F.floor(length * number / (MAX_EDITS + 1)).cast("int")


def own_pieces(place: Column) -> Column:
    """The pieces of an address, each with its number and the address's length."""
    length = F.length(place)
    return F.transform(F.sequence(F.lit(0), F.lit(MAX_EDITS)), lambda k: F.struct(
        length.alias("length"), k.alias("number"),
        F.substring(place, piece_start(length, k) + 1, piece_start(length, k + 1) - piece_start(length, k)).alias("piece")))


def possible_pieces(place: Column) -> Column:
    """The pieces that an address within ``MAX_EDITS`` of this one can share with it untouched."""
    shifts = F.sequence(F.lit(-MAX_EDITS), F.lit(MAX_EDITS))

    def of_length(more: Column) -> Column:
        length = F.length(place) + more

        def numbered(k: Column) -> Column:
            start, end = piece_start(length, k), piece_start(length, k + 1)
            return F.transform(F.filter(shifts, lambda s: start + s >= 0), lambda s: F.struct(
                length.alias("length"), k.alias("number"), F.substring(place, start + s + 1, end - start).alias("piece")))

        return F.flatten(F.transform(F.sequence(F.lit(0), F.lit(MAX_EDITS)), numbered))

    lengths = F.filter(shifts, lambda more: F.length(place) + more > 0)
    return F.array_distinct(F.flatten(F.transform(lengths, of_length)))


def match_reports(reports: DataFrame, raw: DataFrame, spec: FeedSpec = INCIDENTS) -> DataFrame:
    """Per report the id that fits best (fewest edits, then seconds, then the smallest id), with edits and seconds apart.

    All three are null when nothing fits, as for a report without a readable
    address or alarm.
    """
    desk = replace(spec, raw_columns=("report_id", *FIELDS), invalid_key=None)
    scratch = Scratch(raw.sparkSession, "desk-reports")
    told = scratch.store(comparable(conform_schema(reports, desk).withColumn("report_id", F.col("report_id").cast("bigint")), "report_id"))
    asked = told.select(*SITUATION).distinct()
    incidents = comparable(conform_schema(raw, replace(spec, raw_columns=(spec.key, *FIELDS))).where(F.col(spec.key) != spec.invalid_key), spec.key)
    incidents = scratch.store(incidents.groupBy(*SITUATION).agg(F.min(spec.key).alias("incident_id"))).select(
        "incident_id", *[F.col(c).alias(f"i_{c}") for c in SITUATION])
    # A row becomes many with its pieces, which no estimate of sizes sees: neither side may be sent whole to every task.
    near = asked.withColumn("span", F.explode(reached_spans(F.col("second"), CLOSE))).select("*", F.inline(possible_pieces(F.col("place")))).hint("merge").join(
        incidents.select("*", time_span(F.col("i_second"), CLOSE).alias("span"), F.inline(own_pieces(F.col("i_place")))),
        ["span", "length", "number", "piece"])
    same = asked.withColumn("span", F.explode(reached_spans(F.col("second"), SAME_PLACE))).hint("merge").join(
        incidents.select("*", time_span(F.col("i_second"), SAME_PLACE).alias("span"), F.col("i_place").alias("place")), ["span", "place"])
    edits, apart = F.levenshtein("place", "i_place", MAX_EDITS), F.abs(F.col("second") - F.col("i_second"))
    columns = [c for c in near.columns if c not in ("span", "length", "number", "piece")]
    pairs = near.select(columns).unionByName(same.select(columns)) \
        .where(F.coalesce(F.col("exposure_number") == F.col("i_exposure_number"), F.lit(True))) \
        .select(*SITUATION, F.struct(edits.alias("edits"), apart.alias("seconds_apart"), "incident_id").alias("fit")) \
        .where(((F.col("fit.edits") >= 0) & (F.col("fit.seconds_apart") <= CLOSE)) | ((F.col("fit.edits") == 0) & (F.col("fit.seconds_apart") <= SAME_PLACE)))
    best = pairs.groupBy(*SITUATION).agg(F.min("fit").alias("fit")).select(*[F.col(c).alias(f"a_{c}") for c in SITUATION], "fit")
    alike = reduce(and_, [F.col(c).eqNullSafe(F.col(f"a_{c}")) for c in SITUATION])
    answers = told.join(best, alike).groupBy("report_id").agg(F.min("fit").alias("fit"))
    return reports.select("report_id").join(answers, "report_id", "left").select("report_id", "fit.incident_id", "fit.edits", "fit.seconds_apart")
