"""Metadata documents as JSON text and as typed Spark structs.

Two document forms exist.  The *input* form comes with a delivery: multilingual texts
are lists of ``{languageCode, value}``, dates are ``YYYY-MM-DD`` strings and unit types
are names.  The *stored* form is what a release publishes: one language, day numbers,
derived variables.  Parsing always uses an explicit schema, so a document that lacks a
field gives null there, and the reader never infers types.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TEXT = T.ArrayType(T.StructType([T.StructField("languageCode", T.StringType()), T.StructField("value", T.StringType())]))

INPUT_CODE = T.StructType(
    [
        T.StructField("code", T.StringType()),
        T.StructField("categoryTitle", TEXT),
        T.StructField("validFrom", T.StringType()),
        T.StructField("validUntil", T.StringType()),
    ]
)
INPUT_SENTINEL = T.StructType([T.StructField("code", T.StringType()), T.StructField("categoryTitle", TEXT)])
INPUT_DOMAIN = T.StructType(
    [
        T.StructField("description", TEXT),
        T.StructField("measurementUnitDescription", TEXT),
        T.StructField("codeList", T.ArrayType(INPUT_CODE)),
        T.StructField("sentinelAndMissingValues", T.ArrayType(INPUT_SENTINEL)),
    ]
)
INPUT_VARIABLE = T.StructType(
    [
        T.StructField("name", TEXT),
        T.StructField("description", TEXT),
        T.StructField("dataType", T.StringType()),
        T.StructField("unitType", T.StringType()),
        T.StructField("format", T.StringType()),
        T.StructField("valueDomain", INPUT_DOMAIN),
    ]
)
INPUT_DOC = T.StructType(
    [
        T.StructField("temporalityType", T.StringType()),
        T.StructField("sensitivityLevel", T.StringType()),
        T.StructField("subjectFields", T.ArrayType(TEXT)),
        T.StructField("populationDescription", TEXT),
        T.StructField("spatialCoverageDescription", TEXT),
        T.StructField(
            "dataRevision",
            T.StructType(
                [
                    T.StructField("description", TEXT),
                    T.StructField(
                        "temporalEnd",
                        T.StructType(
                            [T.StructField("description", TEXT), T.StructField("successors", T.ArrayType(T.StringType()))]
                        ),
                    ),
                ]
            ),
        ),
        T.StructField("identifierVariables", T.ArrayType(T.StructType([T.StructField("unitType", T.StringType())]))),
        T.StructField("measureVariables", T.ArrayType(INPUT_VARIABLE)),
    ]
)
# Top-level keys a delivered document may carry.
INPUT_TOP_LEVEL_KEYS = (
    "temporalityType",
    "sensitivityLevel",
    "subjectFields",
    "populationDescription",
    "spatialCoverageDescription",
    "dataRevision",
    "identifierVariables",
    "measureVariables",
)

PERIOD = T.StructType([T.StructField("start", T.IntegerType()), T.StructField("stop", T.IntegerType())])
VALUE_DOMAIN = T.StructType(
    [
        T.StructField("description", T.StringType()),
        T.StructField("unitOfMeasure", T.StringType()),
        T.StructField(
            "codeList",
            T.ArrayType(T.StructType([T.StructField("category", T.StringType()), T.StructField("code", T.StringType())])),
        ),
        T.StructField("missingValues", T.ArrayType(T.StringType())),
    ]
)
REPRESENTED_VARIABLE = T.StructType(
    [
        T.StructField("description", T.StringType()),
        T.StructField("validPeriod", PERIOD),
        T.StructField("valueDomain", VALUE_DOMAIN),
    ]
)
KEY_TYPE = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("label", T.StringType()),
        T.StructField("description", T.StringType()),
    ]
)
VARIABLE = T.StructType(
    [
        T.StructField("variableRole", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("label", T.StringType()),
        T.StructField("notPseudonym", T.BooleanType()),
        T.StructField("dataType", T.StringType()),
        T.StructField("representedVariables", T.ArrayType(REPRESENTED_VARIABLE)),
        T.StructField("format", T.StringType()),
        T.StructField("keyType", KEY_TYPE),
    ]
)
STORED_DOC = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("temporality", T.StringType()),
        T.StructField("languageCode", T.StringType()),
        T.StructField("sensitivityLevel", T.StringType()),
        T.StructField("populationDescription", T.StringType()),
        T.StructField("subjectFields", T.ArrayType(T.StringType())),
        T.StructField("temporalCoverage", PERIOD),
        T.StructField("measureVariable", VARIABLE),
        T.StructField("identifierVariables", T.ArrayType(VARIABLE)),
        T.StructField("attributeVariables", T.ArrayType(VARIABLE)),
        T.StructField("temporalStatusDates", T.ArrayType(T.IntegerType())),
        T.StructField(
            "temporalEnd",
            T.StructType([T.StructField("description", T.StringType()), T.StructField("successors", T.ArrayType(T.StringType()))]),
        ),
    ]
)

CHANGE = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("operation", T.StringType()),
        T.StructField("releaseStatus", T.StringType()),
    ]
)
MANIFEST = T.StructType(
    [
        T.StructField("version", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("releaseTime", T.LongType()),
        T.StructField("languageCode", T.StringType()),
        T.StructField("updateType", T.StringType()),
        T.StructField("dataStructureUpdates", T.ArrayType(CHANGE)),
    ]
)


def is_json_object(text: Column) -> Column:
    """True when ``text`` parses as a JSON object (truncated or non-object JSON is false)."""
    return F.coalesce(F.json_object_keys(text).isNotNull(), F.lit(False))


def parse_input_doc(text: Column) -> Column:
    """Typed input-form document; null unless the text is a JSON object."""
    return F.when(is_json_object(text), F.from_json(text, INPUT_DOC))


def parse_stored_doc(text: Column) -> Column:
    """Typed stored-form document; null unless the text is a JSON object."""
    return F.when(is_json_object(text), F.from_json(text, STORED_DOC))


def parse_manifest(text: Column) -> Column:
    """Typed release manifest; null unless the text is a JSON object."""
    return F.when(is_json_object(text), F.from_json(text, MANIFEST))


def to_metadata_json(doc: Column) -> Column:
    """camelCase JSON of a stored document: null fields omitted, ``[]`` and ``{}`` kept."""
    return F.to_json(doc, {"ignoreNullFields": "true"})


def read_metadata_json(df: DataFrame, column: str = "doc", form: str = "stored") -> DataFrame:
    """Replace a JSON text column by the typed document (``form`` is stored or input)."""
    parser = parse_stored_doc if form == "stored" else parse_input_doc
    return df.withColumn(column, parser(F.col(column)))


def metadata_to_json(docs: DataFrame, keys: tuple[str, ...] = ("store", "name")) -> DataFrame:
    """Round trip of stored documents: parse into the typed form and write back as JSON."""
    typed = docs.select(*keys, parse_stored_doc(F.col("doc")).alias("doc"))
    return typed.select(*keys, to_metadata_json(F.col("doc")).alias("json"))
