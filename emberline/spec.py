"""Column layout, type map and missing-value vocabulary of the incident feed."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# The 42 raw columns in CSV order (header names lower-cased, spaces as
# underscores).
RAW_COLUMNS: tuple[str, ...] = (
    "id", "incident_number", "exposure_number", "address", "incident_date",
    "call_number", "alarm_dttm", "arrival_dttm", "close_dttm", "city",
    "zipcode", "battalion", "station_area", "box", "suppression_units",
    "suppression_personnel", "ems_units", "ems_personnel", "other_units",
    "other_personnel", "first_unit_on_scene", "estimated_property_loss",
    "estimated_contents_loss", "fire_fatalities", "fire_injuries",
    "civilian_fatalities", "civilian_injuries", "number_of_alarms",
    "primary_situation", "mutual_aid", "action_taken_primary", "property_use",
    "supervisor_district", "neighborhood_district", "floor_of_fire_origin",
    "number_of_floors_with_minimum_damage",
    "number_of_floors_with_significant_damage",
    "number_of_floors_with_heavy_damage",
    "number_of_floors_with_extreme_damage",
    "number_of_sprinkler_heads_operating", "point", "data_as_of",
)

# The header line of a conforming landed CSV file, names in CSV order.
CSV_HEADER: tuple[str, ...] = (
    "ID", "Incident Number", "Exposure Number", "Address", "Incident Date",
    "Call Number", "Alarm DtTm", "Arrival DtTm", "Close DtTm", "City",
    "zipcode", "Battalion", "Station Area", "Box", "Suppression Units",
    "Suppression Personnel", "EMS Units", "EMS Personnel", "Other Units",
    "Other Personnel", "First Unit On Scene", "Estimated Property Loss",
    "Estimated Contents Loss", "Fire Fatalities", "Fire Injuries",
    "Civilian Fatalities", "Civilian Injuries", "Number of Alarms",
    "Primary Situation", "Mutual Aid", "Action Taken Primary", "Property Use",
    "Supervisor District", "neighborhood_district", "Floor of Fire Origin",
    "Number of floors with minimum damage",
    "Number of floors with significant damage",
    "Number of floors with heavy damage",
    "Number of floors with extreme damage",
    "Number of Sprinkler Heads Operating", "point", "data_as_of",
)

# Target type of each typed column; every other column stays cleaned text.
TYPE_MAP: dict[str, str] = {
    "id": "bigint",
    "incident_number": "bigint",
    "exposure_number": "bigint",
    "call_number": "bigint",
    "suppression_units": "bigint",
    "suppression_personnel": "bigint",
    "ems_units": "bigint",
    "ems_personnel": "bigint",
    "other_units": "bigint",
    "other_personnel": "bigint",
    "fire_fatalities": "bigint",
    "fire_injuries": "bigint",
    "civilian_fatalities": "bigint",
    "civilian_injuries": "bigint",
    "number_of_alarms": "bigint",
    "floor_of_fire_origin": "bigint",
    "number_of_floors_with_minimum_damage": "bigint",
    "number_of_floors_with_significant_damage": "bigint",
    "number_of_floors_with_heavy_damage": "bigint",
    "number_of_floors_with_extreme_damage": "bigint",
    "number_of_sprinkler_heads_operating": "bigint",
    "supervisor_district": "bigint",
    "estimated_property_loss": "double",
    "estimated_contents_loss": "double",
    "incident_date": "date",
}

# Values that mean "missing" once leading and trailing spaces are removed
# (exact, case-sensitive): the nine placeholders of the feed.
NULL_TOKENS: tuple[str, ...] = (
    "NA",
    "None",
    "N None",
    "N - None",
    "N None present",
    "N -Not present",
    "null",
    "UU - Undetermined",
    "",
)

DATE_FORMAT = "yyyy/MM/dd"
INVALID_ID = -1

# Columns carried from the raw table into the typed one to order deliveries.
FILE_COLUMN = "file_name"
LINE_COLUMN = "line_no"


@dataclass(frozen=True)
class CsvDialect:
    """How a feed writes its CSV files.

    ``multi_line`` reads line breaks inside quoted values.  The ingest then looks
    for such values first, and only files that have some are read by one task each.  ``escape`` stands before a quote inside a quoted value.
    """

    delimiter: str = ","
    quote: str = '"'
    escape: str = '"'
    multi_line: bool = True
    encoding: str = "UTF-8"

    def reader_options(self) -> dict[str, str | bool]:
        """Options for Spark's CSV reader; every value keeps its spaces."""
        return {"sep": self.delimiter, "quote": self.quote, "escape": self.escape, "multiLine": self.multi_line,
                "encoding": self.encoding, "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
                "columnPruning": False}


@dataclass(frozen=True)
class FeedSpec:
    """Everything the loading, cleaning and refresh steps need to know about a feed."""

    raw_columns: tuple[str, ...] = RAW_COLUMNS
    type_map: dict[str, str] = field(default_factory=lambda: dict(TYPE_MAP))
    null_tokens: tuple[str, ...] = NULL_TOKENS
    date_format: str = DATE_FORMAT
    key: str = "id"
    invalid_key: int | None = INVALID_ID
    file_column: str = FILE_COLUMN
    line_column: str = LINE_COLUMN
    csv: CsvDialect = CsvDialect()

    def typed_columns(self) -> list[str]:
        return [self.file_column, self.line_column, *self.raw_columns]

    def spark_type(self, column: str) -> T.DataType:
        return {
            "bigint": T.LongType(),
            "double": T.DoubleType(),
            "date": T.DateType(),
        }.get(self.type_map.get(column, "string"), T.StringType())

    def raw_schema(self, with_file: bool = False) -> T.StructType:
        fields = [T.StructField(c, T.StringType(), True) for c in self.raw_columns]
        if with_file:
            fields = [T.StructField(self.file_column, T.StringType(), True), *fields]
        return T.StructType(fields)

    def typed_schema(self) -> T.StructType:
        fields = [
            T.StructField(self.file_column, T.StringType(), True),
            T.StructField(self.line_column, T.LongType(), True),
        ]
        fields += [T.StructField(c, self.spark_type(c), True) for c in self.raw_columns]
        return T.StructType(fields)


INCIDENTS = FeedSpec()

# Measures kept by every stored aggregate.
MEASURES = ("total_incidents", "total_property_loss", "total_contents_loss")
