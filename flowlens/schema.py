"""Column names and declared types of the migration record tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The thirteen record columns, in table order.
RECORD_COLUMNS: tuple[str, ...] = (
    "id",
    "origin",
    "destination",
    "year",
    "reason",
    "gdp_origin",
    "gdp_destination",
    "unemployment_origin",
    "unemployment_destination",
    "education_origin",
    "education_destination",
    "population_origin",
    "population_destination",
)

# Columns that say which delivery brought a raw row.
DELIVERY_COLUMNS: tuple[str, ...] = ("source_file", "ingested_at")

# Numeric features of the classifier; the label inputs (GDP, unemployment)
# are left out so the model cannot simply relearn the labelling rule.
FEATURE_COLUMNS: tuple[str, ...] = (
    "year",
    "education_origin",
    "education_destination",
    "population_origin",
    "population_destination",
)

CATEGORY_COLUMN = "reason"
LABEL_COLUMN = "label"

_TYPES = {
    "id": T.LongType(),
    "origin": T.StringType(),
    "destination": T.StringType(),
    "year": T.LongType(),
    "reason": T.StringType(),
    "gdp_origin": T.LongType(),
    "gdp_destination": T.LongType(),
    "unemployment_origin": T.DoubleType(),
    "unemployment_destination": T.DoubleType(),
    "education_origin": T.DoubleType(),
    "education_destination": T.DoubleType(),
    "population_origin": T.LongType(),
    "population_destination": T.LongType(),
}

# Declared record schema: the source id is the only column that is never null.
RECORD_SCHEMA = T.StructType(
    [T.StructField(c, _TYPES[c], c != "id") for c in RECORD_COLUMNS]
)

RAW_SCHEMA = T.StructType(
    list(RECORD_SCHEMA.fields)
    + [
        T.StructField("source_file", T.StringType(), False),
        T.StructField("ingested_at", T.TimestampType(), False),
    ]
)

REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType(), False),
        T.StructField("submitted_at", T.TimestampType(), False),
    ]
    + [f for f in RECORD_SCHEMA.fields if f.name != "id"]
)

CSV_LINE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType(), False),
        T.StructField("line_no", T.LongType(), False),
        T.StructField("line", T.StringType(), False),
    ]
)


def record_type(name: str) -> T.DataType:
    """Declared Spark type of a record column."""
    return _TYPES[name]
