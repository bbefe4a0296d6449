"""Discovery of the JSON fields in raw records, at any nesting depth and without a predefined schema."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.functions.json_text import is_complete_object
from rollcall.functions.payload import declared_paths
from rollcall.operators.joins import union_all
from rollcall.sources.scratch import materialize

_STRING = r"""(?:"[^"\\]*+(?:\\.[^"\\]*+)*+"|'[^'\\]*+(?:\\.[^'\\]*+)*+')"""
# Matches the next string or number that is not a field name. Group 1 captures the text between the previous match and
# the value; group 2 captures the preceding character if the value is a number.
_NEXT_VALUE = (
    rf"""(?s)\G((?:[^"'0-9-]++|{_STRING}\s*+:)*+)(?:{_STRING}|(?<=(.))[0-9.eE+-]++)"""
)

_SHAPE_COLUMNS = ("shape_id", "record_count", "first_seen", "last_seen")


def extract_json_fields(records: DataFrame) -> DataFrame:
    """Return one row per field path and JSON type in records that are complete objects. Arrays are not traversed.

    Records are grouped by shape first, so only the distinct shapes are flattened, one nesting level at a time.
    """
    text = F.col("record_value").cast("string")
    objects = (
        records.filter(is_complete_object(text))
        .select(
            "record_partition",
            "record_offset",
            "record_timestamp",
            json_shape(text).alias("value"),
        )
        .distinct()
        .groupBy("value")
        .agg(
            F.count("*").alias("record_count"),
            F.min("record_timestamp").alias("first_seen"),
            F.max("record_timestamp").alias("last_seen"),
        )
        .withColumns(
            {
                "shape_id": F.unhex(F.sha2("value", 256)),
                "json_path": F.lit(None).cast("string"),
            }
        )
    )
    levels = []
    while not levels or not objects.isEmpty():
        levels.append(materialize(_explode_fields(objects)))
        objects = levels[-1].filter("json_type = 'object'")
    return (
        union_all(levels)
        .select(*_SHAPE_COLUMNS, "json_path", "json_type")
        .distinct()
        .groupBy("json_path", "json_type")
        .agg(
            F.sum("record_count").alias("record_count"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
        .withColumn("is_declared", F.col("json_path").isin(declared_paths()))
    )


def json_shape(text: Column) -> Column:
    """Normalize JSON text by replacing string values with empty strings and numbers with one-character strings."""
    return F.regexp_replace(text, _NEXT_VALUE, '$1"$2"')


def _explode_fields(objects: DataFrame) -> DataFrame:
    value = F.col("value")
    json_type = (
        F.when(value.isNull(), "null")
        .when(value == "", "string")
        .when(F.length(value) == 1, "number")
        .when(value.startswith("{"), "object")
        .when(value.startswith("["), "array")
        .otherwise("boolean")
    )
    fields = objects.select(
        *_SHAPE_COLUMNS,
        "json_path",
        F.explode(F.from_json(value, "map<string, string>")),
    )
    return fields.select(
        *_SHAPE_COLUMNS,
        F.concat_ws(".", "json_path", "key").alias("json_path"),
        json_type.alias("json_type"),
        value,
    )
