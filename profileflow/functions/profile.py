"""Validation and flattening of profile API answers.

An answer body is ``{"results": [profile, ...], ...}``. Only the first profile
is stored. Fourteen leaves of it become the eleven profile columns:

    full_name  name.first + " " + name.last
    street     location.street.number + " " + location.street.name + ", " + location.city
    gender, state, country, email, phone, cell   copied
    timezone   location.timezone.offset
    dob        dob.date
    age        dob.age when it is a JSON integer

A body is parsed once into a VARIANT; the first profile is then read in one
step as a struct whose leaves are VARIANTs, so an absent leaf (SQL NULL) is told
apart from an explicit JSON null (a VARIANT null) without re-reading the text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from profileflow.functions.json import (
    array_length, as_text, complete_json_object, is_json_string, json_int, member,
    with_complete_object,
)

# The fourteen leaves that must be present in the first profile.
REQUIRED_LEAVES = [
    "gender", "name.first", "name.last", "location.street.number",
    "location.street.name", "location.city", "location.state", "location.country",
    "location.timezone.offset", "email", "dob.date", "dob.age", "phone", "cell",
]

# Reject reasons, in the order they are tested; the first that applies wins.
REJECT_REASONS = ["bad_json", "no_result", "missing_field", "bad_street"]

# The first profile read as nested structs with VARIANT leaves.
PROFILE_LEAVES_TYPE = (
    "struct<gender: variant, name: struct<first: variant, last: variant>, "
    "location: struct<street: struct<number: variant, name: variant>, city: variant, "
    "state: variant, country: variant, timezone: struct<offset: variant>>, "
    "email: variant, dob: struct<date: variant, age: variant>, phone: variant, cell: variant>"
)


def parsed_body(body: Column) -> Column:
    """VARIANT of a body that is one complete JSON object, else NULL."""
    return complete_json_object(body)


def first_profile(doc: Column) -> Column:
    """The first element of ``results`` as a struct of VARIANT leaves (NULL if absent)."""
    return F.try_variant_get(doc, "$.results[0]", PROFILE_LEAVES_TYPE)


def results_count(doc: Column) -> Column:
    """Number of elements of ``results`` when it is an array, else NULL."""
    return array_length(member(doc, "$.results"))


def _leaf(p: Column, path: str) -> Column:
    return p.getField(path) if "." not in path else _leaf(p.getField(path.split(".")[0]),
                                                          path.split(".", 1)[1])


def reject_reason(doc: Column, p: Column) -> Column:
    """First failing validation rule, NULL when the answer is accepted.

    ``doc`` is the parsed body, ``p`` its first profile from ``first_profile``.
    """
    missing = F.lit(False)
    for leaf in REQUIRED_LEAVES:
        missing = missing | _leaf(p, leaf).isNull()
    bad_street = ~(is_json_string(_leaf(p, "location.street.name"))
                   & is_json_string(_leaf(p, "location.city")))
    return (
        F.when(doc.isNull(), F.lit("bad_json"))
        .when(member(doc, "$.results[0]").isNull(), F.lit("no_result"))
        .when(missing, F.lit("missing_field"))
        .when(bad_street, F.lit("bad_street"))
    )


def full_name(first: Column, last: Column, compat: bool = False) -> Column:
    """First name, one space, last name; NULL if either part is NULL.

    With ``compat`` a missing part is written as the text ``None``, as the legacy
    loader's string formatting did. No trimming or case change either way.
    """
    if compat:
        first, last = F.coalesce(first, F.lit("None")), F.coalesce(last, F.lit("None"))
    return F.concat(first, F.lit(" "), last)


def street_address(number: Column, name: Column, city: Column, compat: bool = False) -> Column:
    """``<number> <street name>, <city>``; NULL if any part is NULL (``None`` for the number with ``compat``)."""
    if compat:
        number = F.coalesce(number, F.lit("None"))
    return F.concat(number, F.lit(" "), name, F.lit(", "), city)


def profile_columns(p: Column, compat: bool = False) -> list[Column]:
    """The eleven profile columns of one profile struct, in table order.

    By default a JSON null name part or street number makes the derived column
    NULL. With ``compat`` the legacy loader's output is reproduced: such parts are
    written as the text ``None``, and state and country trade places.
    """
    def text(path: str) -> Column:
        return as_text(_leaf(p, path))

    state, country = text("location.state"), text("location.country")
    if compat:
        state, country = country, state
    return [
        full_name(text("name.first"), text("name.last"), compat).alias("full_name"),
        text("gender").alias("gender"),
        street_address(text("location.street.number"), text("location.street.name"),
                       text("location.city"), compat).alias("street"),
        state.alias("state"),
        country.alias("country"),
        text("location.timezone.offset").alias("timezone"),
        text("email").alias("email"),
        text("dob.date").alias("dob"),
        json_int(_leaf(p, "dob.age"), "int").alias("age"),
        text("phone").alias("phone"),
        text("cell").alias("cell"),
    ]


def classify_answers(responses: DataFrame, keep: list[str] | None = None, compat: bool = False,
          columns: bool = True, extra: list[Column] | None = None) -> DataFrame:
    """Parse and classify status-200 answers in one pass.

    Output: ``keep`` columns, ``reject_reason`` and (with ``columns``) the eleven
    profile columns, one row per input row. The derived columns come out of a
    one-row generator so that later filters on them stay above it and never
    re-run the JSON parse underneath.
    """
    keep = keep or ["resp_id"]
    parsed = with_complete_object(responses.where(F.col("status") == 200),
                                  F.col("body"), keep)
    doc = F.col("_doc")
    profiled = parsed.select(*keep, "_doc", first_profile(doc).alias("_p"))
    p = F.col("_p")
    derived = [reject_reason(doc, p).alias("reject_reason")]
    if columns:
        derived += profile_columns(p, compat)
    derived += extra or []
    return profiled.select(*keep, F.inline(F.array(F.struct(*derived))))


def once_per_answer(classified: DataFrame, key: str = "resp_id") -> DataFrame:
    """One row per answer: repeated landings are identical copies, so any copy will do."""
    return classified.dropDuplicates([key])


def validated(responses: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """``resp_id`` (and ``keep``) with ``reject_reason`` for every status-200 answer, once each."""
    keep = keep or ["resp_id"]
    return once_per_answer(classify_answers(responses, keep, columns=False))


def accepted_profiles(responses: DataFrame, keep: list[str] | None = None,
                      compat: bool = False) -> DataFrame:
    """Accepted answers, once per ``resp_id``, flattened from their first profile."""
    keep = keep or ["resp_id"]
    classified = once_per_answer(classify_answers(responses, keep, compat=compat))
    return classified.where(F.col("reject_reason").isNull()).drop("reject_reason")


def every_result(responses: DataFrame) -> DataFrame:
    """Every element of ``results`` of accepted answers, flattened, with its 0-based position.

    Answers are taken once per resp_id before parsing, so each body is parsed
    once: the same pass yields the reject reason and the ``results`` array.
    """
    once = once_per_answer(responses.where(F.col("status") == 200).select("resp_id", "status", "body"))
    results = F.try_variant_get(F.col("_doc"), "$.results", "array<variant>").alias("_results")
    classified = classify_answers(once, ["resp_id"], columns=False, extra=[results])
    accepted = classified.where(F.col("reject_reason").isNull())
    elements = accepted.select("resp_id", F.posexplode("_results").alias("position", "_e"))
    profiles = elements.select("resp_id", "position",
                               F.try_variant_get(F.col("_e"), "$", PROFILE_LEAVES_TYPE).alias("_p"))
    return profiles.select("resp_id", F.col("position").cast("int").alias("position"),
                           *profile_columns(F.col("_p")))
