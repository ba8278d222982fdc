"""Test that the routing and cleaning branches of UnifiedIngest share work but filter independently."""

from unittest.mock import patch

from tagtide.operators.matching import BoundingBox, Subscription
from tagtide.sources.catalog import read_table, stream_table
from tagtide.sources.topics import FileTopics
from tagtide.streaming.ingest import UnifiedIngest
from tagtide.workspace import materialize
from tests.support import append_input_file, messages, plan_text, make_raw_post, rows_of


def make_ingest_job(spark, tmp_path, *args):
    topics = FileTopics(spark, str(tmp_path / "topics"))
    return UnifiedIngest(spark, str(tmp_path / "job"), topics, *args)


def test_message_is_parsed_and_cleaned_once_for_all_three_topics(spark, tmp_path):
    append_input_file(tmp_path, "feed_messages", messages([make_raw_post("#aa @bb")]))
    job = make_ingest_job(spark, tmp_path)
    batch_df = job.plan(read_table(spark, str(tmp_path), "feed_messages"))
    with patch.object(job.topics, "publish") as mock_publish:
        job.write_batch(materialize(batch_df), "first")
    published_dfs = [call.args[1] for call in mock_publish.call_args_list]
    plans = "".join(map(plan_text, [batch_df, *published_dfs]))
    assert (
        len(published_dfs),
        plans.count("parseJson"),
        plans.count("regexp_replace"),
    ) == (3, 1, 1)


def test_each_branch_validates_and_matches_its_own_text(spark, tmp_path):
    # All payloads, including the malformed ones, are synthetic.
    payloads = [
        make_raw_post("owl #aa", extended_tweet={"full_text": "no bird"}),
        make_raw_post("cut #bb", extended_tweet={"full_text": "owl\nin full"}),
        make_raw_post("owl @cc", user=None),
        make_raw_post(None, retweeted_status={"text": "owl"}),
        make_raw_post("owl #dd", lang=None),
        make_raw_post("é", lon=1, lat=1, user={"screen_name": None}),
        make_raw_post("owél #ee"),
        "{",
        "",
        None,
    ]
    append_input_file(tmp_path, "feed_messages", messages(payloads) * 2)
    job = make_ingest_job(
        spark, tmp_path, Subscription(["owl"], box=BoundingBox(0, 0, 2, 2))
    )
    job.catch_up(stream_table(spark, str(tmp_path), "feed_messages"))
    assert rows_of(job.result()) == [
        ("clean_text", 2, "owl in full"),
        ("clean_text", 4, "owl"),
        ("clean_text", 6, ""),
        ("hashtag", 1, "owl #aa"),
        ("mention", 3, "owl @cc"),
    ]
    assert rows_of(job.routing.forwarded.read()) == [("hashtag", 1), ("mention", 1)]
    expected_audit = [
        (2, "someone", "owl in full"),
        (4, "someone", "owl"),
        (6, None, ""),
    ]
    assert rows_of(job.cleaning.audit.read()) == expected_audit
    malformed = [(8, "{", "malformed"), (9, "", "malformed"), (10, None, "malformed")]
    for branch, message_id, reason in [
        (job.routing, 4, "no_text"),
        (job.cleaning, 3, "no_author"),
    ]:
        rejects = rows_of(branch.rejects.read().drop("received_at"))
        assert rejects == [(message_id, payloads[message_id - 1], reason), *malformed]


def test_message_filtered_by_both_branches_is_still_tracked_for_deduplication(
    spark, tmp_path
):
    job = make_ingest_job(spark, tmp_path, Subscription(["owl"]))
    for text in ["#aa", "owl #aa"]:
        append_input_file(tmp_path, "feed_messages", messages([make_raw_post(text)]))
        job.catch_up(stream_table(spark, str(tmp_path), "feed_messages"))
    assert rows_of(job.result()) == []
