"""Self-describing JSON envelopes carried on the change topic.

The capture connector writes each row as ``{"schema": {...}, "payload": {...}}``:
``schema`` names the record and lists its fields with their types, ``payload``
holds the row by column name with NULLs written as JSON null. The export reads
``payload`` against a fixed schema and ignores ``schema``.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from profileflow.functions.json import (
    as_text, is_json_int32, is_json_integer, is_json_null, is_json_string, with_complete_object,
)

# Field type names used in the envelope's schema member.
_TYPE_NAMES = {
    T.LongType(): "int64", T.IntegerType(): "int32", T.ShortType(): "int16",
    T.StringType(): "string", T.BooleanType(): "boolean", T.DoubleType(): "double",
}

EXPORT_REJECT_REASONS = ["empty_value", "bad_json", "no_payload", "type_mismatch"]


def envelope_schema_json(name: str, schema: T.StructType) -> str:
    """The ``schema`` member for a record of ``schema``, as compact JSON text."""
    fields = [{"type": _TYPE_NAMES.get(f.dataType, f.dataType.simpleString()),
               "optional": bool(f.nullable), "field": f.name} for f in schema.fields]
    return json.dumps({"type": "struct", "fields": fields, "optional": False, "name": name},
                      separators=(",", ":"))


def encode_envelope(name: str, schema: T.StructType) -> Column:
    """JSON envelope text of each row for the columns of ``schema``.

    NULL columns are kept as JSON null (``ignoreNullFields`` off), so decoding the
    payload gives the row back exactly.
    """
    payload = F.to_json(F.struct(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields]),
                        {"ignoreNullFields": "false"})
    return F.concat(F.lit('{"schema":' + envelope_schema_json(name, schema) + ',"payload":'),
                    payload, F.lit("}"))


def value_text(value: Column) -> Column:
    """A record's value bytes read as UTF-8 text."""
    return value.cast("string")


def _fits(v: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.LongType):
        return is_json_integer(v)
    if isinstance(dtype, T.IntegerType):
        return is_json_int32(v)
    return is_json_string(v)


def _typed(v: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, (T.LongType, T.IntegerType)):
        return F.try_variant_get(v, "$", dtype.simpleString())
    return as_text(v)


def payload_members(doc: Column, schema: T.StructType) -> Column:
    """The payload as a struct with one VARIANT per column of ``schema``.

    NULL when the payload is absent, JSON null or not an object; inside it an
    absent member is SQL NULL and a JSON null member is a VARIANT null.
    """
    ddl = ", ".join(f"`{f.name}`: variant" for f in schema.fields)
    return F.try_variant_get(doc, "$.payload", f"struct<{ddl}>")


def envelope_reject_reason(value: Column, doc: Column, payload: Column,
                           schema: T.StructType) -> Column:
    """First reason a record cannot be decoded into ``schema``, NULL when it can.

    In order: ``empty_value`` (NULL or zero bytes), ``bad_json`` (not one complete
    JSON object), ``no_payload`` (payload absent, null or not an object),
    ``type_mismatch`` (a member named like a column has the wrong JSON type; JSON
    null always fits).
    """
    mismatch = F.lit(False)
    for f in schema.fields:
        m = payload.getField(f.name)
        mismatch = mismatch | (m.isNotNull() & ~is_json_null(m) & ~_fits(m, f.dataType))
    return (
        F.when(value.isNull() | (F.length(value) == 0), F.lit("empty_value"))
        .when(doc.isNull(), F.lit("bad_json"))
        .when(payload.isNull(), F.lit("no_payload"))
        .when(mismatch, F.lit("type_mismatch"))
    )


def _parsed(records: DataFrame, keep: list[str], schema: T.StructType) -> DataFrame:
    values = records.select(*keep, F.col("value").alias("_value"))
    parsed = with_complete_object(values, value_text(F.col("_value")), [*keep, "_value"])
    return parsed.select(*keep, "_value", "_doc",
                         payload_members(F.col("_doc"), schema).alias("_payload"))


def decode_records(records: DataFrame, schema: T.StructType, keep: list[str]) -> DataFrame:
    """Decode every record's value into ``schema``'s columns plus ``reject_reason``.

    Rejected rows get NULL columns; accepted rows take each payload member by
    name, an absent member giving NULL, text unchanged. The value is parsed once
    and the decoded columns come out of a one-row generator, so filters on them
    are not pushed back into the parse.
    """
    parsed = _parsed(records, keep, schema)
    payload = F.col("_payload")
    reason = envelope_reject_reason(F.col("_value"), F.col("_doc"), payload, schema)
    classified = parsed.select(*keep, "_payload", reason.alias("reject_reason"))
    accepted = F.col("reject_reason").isNull()
    cols = [F.when(accepted, _typed(payload.getField(f.name), f.dataType)).alias(f.name)
            for f in schema.fields]
    return classified.select(*keep, F.inline(F.array(F.struct(*cols, "reject_reason"))))


def recover_records(records: DataFrame, schema: T.StructType, keep: list[str]) -> DataFrame:
    """What can be used of the records that ``decode_records`` rejects as ``type_mismatch``.

    Members of the right type are taken unchanged. An integer sent as text, of ASCII
    digits after at most one minus sign, becomes that number if it fits its column. Any
    other value gives NULL. ``lost`` counts the columns that are NULL although the record
    has a value for them. Other records give no row.
    """
    parsed = _parsed(records, keep, schema)
    payload = F.col("_payload")
    reason = envelope_reject_reason(F.col("_value"), F.col("_doc"), payload, schema)
    cols, given = [], F.lit(0)
    for f in schema.fields:
        m = payload.getField(f.name)
        value = F.when(_fits(m, f.dataType), _typed(m, f.dataType))
        if isinstance(f.dataType, (T.LongType, T.IntegerType)):
            value = value.when(is_json_string(m) & as_text(m).rlike(r"\A-?[0-9]+\z"), as_text(m).try_cast(f.dataType))
        cols.append(value.alias(f.name))
        given = given + (m.isNotNull() & ~is_json_null(m)).cast("int")
    rows = (parsed.select(*keep, "_payload", reason.alias("_reason"))
            .select(*keep, F.inline(F.array(F.struct(*cols, given.alias("_given"), "_reason")))))
    taken = sum((F.col(f.name).isNotNull().cast("int") for f in schema.fields), F.lit(0))
    return (rows.where(F.col("_reason") == "type_mismatch")
            .select(*keep, *schema.fieldNames(), (F.col("_given") - taken).alias("lost")))


def decode_records_legacy(records: DataFrame, schema: T.StructType, keep: list[str]) -> DataFrame:
    """Decode like the legacy export reader: nothing is rejected.

    A value that is empty, not one complete JSON object, or without an object
    payload gives all NULLs. Integer columns keep a JSON integer that fits their
    type and are NULL otherwise, without affecting the other columns.
    """
    parsed = _parsed(records, keep, schema)
    payload = F.col("_payload")
    cols = []
    for f in schema.fields:
        m = payload.getField(f.name)
        if isinstance(f.dataType, (T.IntegerType, T.LongType)):
            cols.append(F.when(_fits(m, f.dataType), _typed(m, f.dataType)).alias(f.name))
        else:
            cols.append(as_text(m).alias(f.name))
    return parsed.select(*keep, F.inline(F.array(F.struct(*cols))))
