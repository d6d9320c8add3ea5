"""JSON completeness, profile validation and envelope decoding on hand-made edge cases."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from profileflow.functions.envelope import decode_records, decode_records_legacy
from profileflow.functions.json import complete_json_object
from profileflow.functions.profile import accepted_profiles, validated
from profileflow.schemas import LEGACY_USERS_SCHEMA, USERS_SCHEMA


def test_complete_json_object(spark):
    cases = {
        '{"a": 1}': True, ' \t{"a": 1}\r\n': True, '{"a": 1} junk': False, '{"a": 1}{"b": 2}': False,
        '{"a": 1},{"b": 2}': False, '{"a": 1}] }': False, '{"a": 1}} ]': False, '﻿{"a": 1}': False,
        '[1, 2]': False, '"text"': False, '': False, '{"a": 1': False, 'plain text': False,
        '{"a": [{"b": "}]"}]}': True,
    }
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = {r.s: r.ok for r in df.select("s", complete_json_object(F.col("s")).isNotNull().alias("ok")).collect()}
    assert got == cases


def _profile(**overrides):
    # Made up for the test: one profile in the API's answer shape.
    p = {"gender": "female", "name": {"first": "Zoë", "last": "Lund"},
         "location": {"street": {"number": 12, "name": "Elm Road"}, "city": "Bergen",
                      "state": "Vestland", "country": "Norway", "timezone": {"offset": "+1:00"}},
         "email": "zoe@example.com", "dob": {"date": "1990-03-15T08:30:00.000Z", "age": 34},
         "phone": "555-0100", "cell": "555-0101"}
    for path, value in overrides.items():
        node = p
        keys = path.split(".")
        for k in keys[:-1]:
            node = node[k]
        if value is KeyError:
            del node[keys[-1]]
        else:
            node[keys[-1]] = value
    return p


def _answers(spark, bodies):
    rows = [(i + 1, 200, b) for i, b in enumerate(bodies)]
    # Each answer landed twice, as repeated landings are.
    return spark.createDataFrame(rows + rows, "resp_id long, status int, body string")


def test_validation_reasons_and_flattening(spark):
    ok = json.dumps({"results": [_profile()]})
    bodies = [
        ok,
        "not json", None, '{"results": [', json.dumps({"results": []}), json.dumps({"info": 1}),
        json.dumps({"results": [_profile(**{"name.first": KeyError})]}),
        json.dumps({"results": [_profile(name=None)]}),
        json.dumps({"results": [_profile(**{"location.city": None})]}),
        json.dumps({"results": [_profile(**{"location.street.name": 7})]}),
        json.dumps({"results": [_profile(**{"name.first": None})]}),
        json.dumps({"results": [_profile(**{"location.street.number": "12B"})]}),
        json.dumps({"results": [_profile(**{"dob.age": "34"})]}),
        json.dumps({"results": [_profile(), _profile(email="b@example.com")]}),
        json.dumps({"results": [_profile(**{"location.street.number": None})]}),
    ]
    answers = _answers(spark, bodies)
    reasons = {r.resp_id: r.reject_reason for r in validated(answers).collect()}
    assert reasons == {1: None, 2: "bad_json", 3: "bad_json", 4: "bad_json", 5: "no_result",
                       6: "no_result", 7: "missing_field", 8: "missing_field", 9: "bad_street",
                       10: "bad_street", 11: None, 12: None, 13: None, 14: None, 15: None}
    flat = {r.resp_id: r for r in accepted_profiles(answers).collect()}
    assert flat[1].full_name == "Zoë Lund" and flat[1].street == "12 Elm Road, Bergen"
    assert flat[1].age == 34 and flat[1].timezone == "+1:00"
    assert flat[11].full_name is None
    assert flat[12].street == "12B Elm Road, Bergen"
    assert flat[13].age is None
    assert flat[14].email == "zoe@example.com"
    assert flat[15].street is None
    legacy = {r.resp_id: r for r in accepted_profiles(answers, compat=True).collect()}
    assert legacy[11].full_name == "None Lund"
    assert legacy[15].street == "None Elm Road, Bergen"
    assert (legacy[1].state, legacy[1].country) == ("Norway", "Vestland")


def test_envelope_decoding_rules(spark):
    values = [
        '{"payload":{"id":1,"gender":"male","age":30}}',
        '{"payload":{"id":1,"extra":true}}',
        '{"payload":{"id":3000000000,"age":30}}',
        '{"payload":{"id":1,"age":"30"}}',
        '{"payload":null}',
        '{"id": 4, "full_name": "Mira Sol", "gender": "female", "country": "Peru"}',
        '{"payload":{"id":1,',
        "plain text",
        None,
        "",
        '{"payload":{"id":1,"age":3000000000}}',
        '{"payload":{"id":"7"}}',
        '{"payload":[1]}',
    ]
    rows = [(i, None if v is None else bytearray(v.encode())) for i, v in enumerate(values)]
    records = spark.createDataFrame(rows, "offset long, value binary")
    got = {r.offset: r for r in decode_records(records, USERS_SCHEMA, ["offset"]).collect()}
    reasons = [got[i].reject_reason for i in range(len(values))]
    assert reasons == [None, None, None, "type_mismatch", "no_payload", "no_payload", "bad_json",
                       "bad_json", "empty_value", "empty_value", "type_mismatch", "type_mismatch",
                       "no_payload"]
    assert (got[0].id, got[0].gender, got[0].age) == (1, "male", 30)
    assert got[2].id == 3000000000
    assert got[3].id is None
    legacy = {r.offset: r for r in decode_records_legacy(records, LEGACY_USERS_SCHEMA, ["offset"]).collect()}
    assert (legacy[0].id, legacy[0].gender, legacy[0].age) == (1, None, 30)
    assert (legacy[2].id, legacy[2].age) == (None, 30)
    assert (legacy[3].id, legacy[3].age) == (1, None)
    assert all(legacy[i].id is None for i in (4, 5, 6, 7, 8, 9))


def test_email_norm_paths_agree(spark, monkeypatch):
    import unicodedata

    from profileflow.functions import text

    # Made up for the test: addresses in composed and decomposed form, with spaces and case.
    emails = ["  Zoë@Example.com ", "Zoë@example.com", "plain@x.org", None, "\tÅSA@x.se",
              "한@x.kr", "한@x.kr"]
    df = spark.createDataFrame([(e,) for e in emails], "email string")
    expected = [None if e is None else unicodedata.normalize("NFC", e.strip()).lower() for e in emails]
    jvm = [r.n for r in df.select(text.email_norm(F.col("email")).alias("n")).collect()]
    monkeypatch.setattr(text, "_icu_available", lambda: False)
    python = [r.n for r in df.select(text.email_norm(F.col("email")).alias("n")).collect()]
    assert jvm == expected and python == expected
