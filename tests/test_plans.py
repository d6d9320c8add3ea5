"""Physical-plan properties the jobs rely on at scale."""

from __future__ import annotations

import contextlib
import io

from profileflow.plans import landing, topic


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_answers_are_parsed_once_with_filters_pushed(spark, tiny):
    plan = plan_text(landing.flatten_profiles(spark, tiny))
    assert plan.count("parseJson(") == 1, "each body must be parsed exactly once"
    assert "EqualTo(status,200)" in plan
    assert "ReadSchema: struct<resp_id:bigint,status:int,body:string>" in plan
    assert "Generate" in plan


def test_topic_decoding_prunes_and_parses_once(spark, tiny):
    plan = plan_text(topic.decode_topic_records(spark, tiny).where("reject_reason IS NULL"))
    assert plan.count("parseJson(") == 1
    assert "EqualTo(topic,sqlite-users)" in plan
    read_schema = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    assert read_schema and "key" not in read_schema[0] and "timestamp" not in read_schema[0]


def test_id_assignment_gathers_only_the_bucket_table(spark, tiny):
    from profileflow.plans import users

    # Ungrouped jobs gather their small bucket table; grouped ones gather nothing at all.
    for df, gathers in ((landing.assign_profile_ids(spark, tiny), True),
                        (users.user_id_gaps(spark, tiny), True),
                        (topic.late_topic_records(spark, tiny), False)):
        out = io.StringIO()
        with contextlib.redirect_stdout(out):
            df.explain()
        tree = [line.strip(" :+-") for line in out.getvalue().splitlines()]
        singles = [i for i, line in enumerate(tree) if line.startswith("Exchange SinglePartition")]
        assert bool(singles) == gathers
        # Whatever is gathered into one partition is the per-bucket aggregate, one row per bucket.
        assert all(tree[i + 1].startswith("HashAggregate(keys=[") and "_bucket" in tree[i + 1]
                   for i in singles), [tree[i:i + 2] for i in singles]
