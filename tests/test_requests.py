"""Request-body validation on bodies built by the test (made-up requests)."""

import json

import pytest

from churnlens.plans.serving import validated_requests

SAMPLE = {
    "transaction_count": 7, "total_plan_days": 217, "total_amount_paid": 1043.5,
    "total_songs_completed": 3121, "total_songs_985_completed": 64, "total_unique_songs": 1877,
    "total_secs_played": 812345.25, "listening_day_count": 96, "age_cleaned": 35, "is_male": 1, "is_female": 0,
}


def _variant(**changes):
    body = dict(SAMPLE)
    for k, v in changes.items():
        if v is _ABSENT:
            body.pop(k)
        else:
            body[k] = v
    return json.dumps(body)


_ABSENT = object()

CASES = [
    (_variant(), "ok", 35),
    (_variant(extra_key="x" * 200), "ok", 35),
    (_variant(age_cleaned="35"), "ok", 35),
    (_variant(age_cleaned=35.0), "ok", 35),
    (_variant(age_cleaned="35.0"), "ok", 35),
    (_variant(age_cleaned=-3), "ok", -3),
    (_variant(age_cleaned=True), "ok", 1),
    (_variant(age_cleaned=_ABSENT), "incomplete", None),
    (_variant(age_cleaned=None), "incomplete", None),
    (_variant(age_cleaned=35.5), "invalid", None),
    (_variant(age_cleaned="x"), "invalid", None),
    (_variant(age_cleaned="true"), "invalid", None),
    (_variant(age_cleaned=[35]), "invalid", None),
    (_variant(age_cleaned=2**63), "invalid", None),
    (_variant(age_cleaned=-(2**63)), "ok", -(2**63)),
    (_variant(is_male=_ABSENT), "invalid", 35),
    (_variant(is_male=None), "invalid", 35),
    (_variant(is_male=_ABSENT, Is_Male=0), "invalid", 35),
    ("not json", "invalid", None),
    ("", "invalid", None),
    ("[1, 2]", "invalid", None),
    ("42", "invalid", None),
    ("null", "invalid", None),
    (json.dumps(SAMPLE, indent=2), "ok", 35),
    (_variant() + " xyz", "invalid", None),
    (_variant() * 2, "invalid", None),
    (_variant() + "," + _variant(), "invalid", None),
    (_variant() + "} {", "invalid", None),
    (_variant()[:-1] + ', "other": 1, "other": 2, "age_cleaned": 36}', "ok", 36),
    (_variant(age_cleaned=1e-20), "invalid", None),
    (_variant(age_cleaned="35.0000000000000000001"), "invalid", None),
    (_variant(age_cleaned="3.5e1"), "ok", 35),
    (_variant(age_cleaned="35d"), "invalid", None),
    (_variant(total_secs_played="12d"), "invalid", 35),
    (_variant(total_secs_played="0x1p3"), "invalid", 35),
    (_variant(total_amount_paid="NaN"), "invalid", 35),
]


@pytest.mark.parametrize("body,status,age", CASES)
def test_status_and_value(spark, body, status, age):
    df = spark.createDataFrame([(1, body)], "request_id bigint, body string")
    row = validated_requests(df).select("age_cleaned", "status", "errors").first()
    assert row.status == status
    assert row.age_cleaned == age
    assert (len(row.errors) > 0) == (status == "invalid")


def test_float_fields_accept_text_and_reject_booleans(spark):
    bodies = [_variant(total_secs_played="12.5"), _variant(total_secs_played=True), _variant(total_amount_paid="n/a")]
    df = spark.createDataFrame(list(enumerate(bodies)), "request_id bigint, body string")
    rows = {r.request_id: r for r in validated_requests(df).collect()}
    assert rows[0].total_secs_played == 12.5 and rows[0].status == "ok"
    assert rows[1].status == "invalid" and rows[1].errors == ["total_secs_played: not a number"]
    assert rows[2].status == "invalid" and rows[2].errors == ["total_amount_paid: not a number"]
