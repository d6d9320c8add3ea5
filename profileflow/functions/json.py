"""Strict JSON checks on text columns, built on Spark's VARIANT type.

``try_parse_json`` stops after the first complete value and ignores anything
after it, so ``{"a": 1} junk`` would parse. A text holds exactly one complete
JSON object when it starts with ``{`` after JSON white space and both wrappers
below parse to exactly one element: ``[text]`` rejects trailing text unless it
begins with ``]``, and ``{"k": text}`` rejects it unless it begins with ``}``.
No trailing text can begin with both, so together they are exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# JSON allows only these four white-space characters around a value.
_LEADING_OBJECT = r"^[ \t\r\n]*\{"


def wrapped_parse(text: Column) -> Column:
    """VARIANT of ``[text]``: the array that the completeness check inspects."""
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))


def complete_from_wrapped(text: Column, wrapped: Column) -> Column:
    """VARIANT of ``text`` when it is one complete JSON object, given ``wrapped_parse(text)``."""
    keys = F.json_object_keys(F.concat(F.lit('{"k":'), text, F.lit("}")))
    single = (
        text.rlike(_LEADING_OBJECT)
        & F.try_variant_get(wrapped, "$[0]", "variant").isNotNull()
        & F.try_variant_get(wrapped, "$[1]", "variant").isNull()
        & (F.coalesce(F.size(keys), F.lit(0)) == 1)
    )
    return F.when(single, F.variant_get(wrapped, "$[0]", "variant"))


def complete_json_object(text: Column) -> Column:
    """VARIANT of ``text`` when it is one complete JSON object, else NULL.

    A single column expression; within a job prefer ``with_complete_object``,
    which parses each value exactly once.
    """
    return complete_from_wrapped(text, wrapped_parse(text))


def with_complete_object(df: DataFrame, text: Column, keep: list[str], out: str = "_doc") -> DataFrame:
    """``keep`` columns plus ``out``: the parsed object of ``text`` (NULL unless one complete object).

    The wrapped parse is materialized as its own column first, so the checks and
    the extraction all read one parse per value. An object may repeat a member name;
    the last value counts, which a session must be told to accept.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    step = df.select(*keep, text.alias("_text"), wrapped_parse(text).alias("_wrapped"))
    return step.select(*keep, complete_from_wrapped(F.col("_text"), F.col("_wrapped")).alias(out))


def member(v: Column, path: str) -> Column:
    """The VARIANT at ``path`` (``$.a.b``); SQL NULL when absent, VARIANT null when JSON null."""
    return F.try_variant_get(v, path, "variant")


def json_kind(v: Column) -> Column:
    """JSON type name of a VARIANT: BIGINT, STRING, VOID (null), OBJECT<..>, ARRAY<..>, ..."""
    return F.schema_of_variant(v)


def is_json_null(v: Column) -> Column:
    """True for an explicit JSON null (an absent member is SQL NULL and gives False)."""
    return F.coalesce(F.is_variant_null(v), F.lit(False))


def is_json_integer(v: Column) -> Column:
    """True for a JSON integer that fits 64 bits (larger ones parse as DECIMAL)."""
    return F.coalesce(json_kind(v) == "BIGINT", F.lit(False))


def is_json_int32(v: Column) -> Column:
    """True for a JSON integer that fits 32 bits."""
    as_long = F.try_variant_get(v, "$", "bigint")
    return is_json_integer(v) & as_long.between(-(2 ** 31), 2 ** 31 - 1)


def is_json_string(v: Column) -> Column:
    """True for a JSON string."""
    return F.coalesce(json_kind(v) == "STRING", F.lit(False))


def is_json_object(v: Column) -> Column:
    """True for a JSON object."""
    return F.coalesce(json_kind(v).startswith("OBJECT"), F.lit(False))


def as_text(v: Column) -> Column:
    """Text of a VARIANT: strings unchanged, numbers as written, JSON null as SQL NULL."""
    return F.try_variant_get(v, "$", "string")


def json_int(v: Column, dtype: str = "bigint") -> Column:
    """The value of a JSON integer in ``dtype``; NULL for any other JSON type or overflow."""
    return F.when(is_json_integer(v), F.try_variant_get(v, "$", dtype))


def array_length(v: Column) -> Column:
    """Number of elements of a JSON array VARIANT, NULL when it is not an array."""
    return F.size(F.try_variant_get(v, "$", "array<variant>"))
