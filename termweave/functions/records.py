"""Decoding of Kafka-style records: UTF-8 keys and JSON document values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from termweave.schemas import DOCUMENT_VALUE

# Reasons a document record cannot yield words, in the order they are tested.
NULL_VALUE = "null_value"
INVALID_JSON = "invalid_json"
NOT_OBJECT = "not_object"
NO_CONTENT = "no_content"

# RFC 8259 JSON only, with strings of any length.
_STRICT = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false",
           "maxStringLen": "2147483647"}


def utf8_text(raw: Column | str) -> Column:
    """Bytes as text when they are valid UTF-8, else null."""
    raw = F.col(raw) if isinstance(raw, str) else raw
    text = raw.cast("string")
    return F.when(F.is_valid_utf8(text), text)


def decode_utf8(raw: Column | str) -> Column:
    """Bytes as text (invalid sequences replaced); null stays null."""
    raw = F.col(raw) if isinstance(raw, str) else raw
    return F.make_valid_utf8(raw.cast("string"))


def json_object(text: Column, schema: T.StructType) -> Column:
    """The text as a struct when it is exactly one JSON object, else null.

    The parser by itself stops after the first value and ignores what follows.
    So the text is read as the first of two entries of an array; anything after
    the object, or a second one, then breaks or lengthens the array.
    """
    ending = T.StructType([*schema.fields, T.StructField("_end", T.StringType())])
    rows = F.from_json(F.concat(F.lit("["), text, F.lit(',{"_end":"1"}]')), T.ArrayType(ending), _STRICT)
    whole = (F.size(rows) == 2) & (F.get(rows, F.lit(1))["_end"] == "1")
    first = F.get(rows, F.lit(0))
    return F.when(whole & first.isNotNull(), first)


def parse_document_value(df: DataFrame, value: str = "value", out: str = "_doc") -> DataFrame:
    """Add ``out`` = ``struct(folder, name, content, status)`` parsed from ``value``.

    ``status`` is null for a usable record, else the first reason that applies:
    null value, invalid UTF-8 or JSON, a JSON value that is not an object, or an
    object whose ``content`` is absent or JSON null. Fields of another JSON type
    are read as their JSON text; a record that is not one JSON object gives
    null folder, name and content.

    The JSON is parsed once per record: the parsed value is produced by its own
    projection and the result is emitted through a one-row generator, so a
    later filter on the fields cannot be pushed below the parse and evaluate
    it again.
    """
    raw = F.col(value)
    staged = df.withColumn("_text", utf8_text(raw)).withColumn(
        "_parsed", json_object(F.col("_text"), DOCUMENT_VALUE))
    text, parsed = F.col("_text"), F.col("_parsed")
    is_object = parsed.isNotNull()
    # Whatever follows a single value would lengthen or break this array.
    array = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    one_value = F.coalesce(F.try_variant_get(array, "$[0]", "variant").isNotNull()
                           & F.try_variant_get(array, "$[1]", "variant").isNull(), F.lit(False))
    status = (F.when(raw.isNull(), F.lit(NULL_VALUE))
              .when(text.isNull(), F.lit(INVALID_JSON))
              .when(~is_object, F.when(one_value, F.lit(NOT_OBJECT)).otherwise(F.lit(INVALID_JSON)))
              .when(parsed["content"].isNull(), F.lit(NO_CONTENT)))
    doc = F.struct(
        F.when(is_object, parsed["folder"]).alias("folder"),
        F.when(is_object, parsed["name"]).alias("name"),
        F.when(is_object, parsed["content"]).alias("content"),
        status.alias("status"))
    keep = [c for c in df.columns]
    row = F.struct(*[F.col(c) for c in keep], doc.alias(out))
    return staged.select(F.inline(F.array(row)))
