"""End-to-end tests for the CLI. All posts are synthetic."""

from itertools import count
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tagtide.cli import main
from tagtide.cli.arguments import parse_arguments
from tagtide.cli.batch import DERIVED_TABLES
from tagtide.cli.live import CONSUMER_JOBS
from tagtide.queries import get_builtin_queries
from tagtide.sources.topics import FileTopics
from tagtide.streaming.ingest import publish_messages
from tests.support import (
    make_input_df,
    append_input_file,
    messages,
    post,
    make_raw_post,
    rows_of,
)

EXAMPLE_CONFIG = str(Path(__file__).parent.parent / "conf" / "example.toml")


def as_json(result):
    """Serialize rows to JSON so that structs are sortable and NaN values compare equal."""
    return rows_of(result.select(F.to_json(F.struct("*"))))


@pytest.fixture
def run(spark, tmp_path):
    """Provide a helper that runs a command in a per-test job directory and returns its rows."""
    run_ids = count()

    def run_command(*args, read=rows_of):
        output_path = str(tmp_path / f"result-{next(run_ids)}")
        folder_args = (
            []
            if args[0] in ("query", "leaderboard")
            else ["--folder", tmp_path / "jobs"]
        )
        main([str(arg) for arg in (*args, *folder_args, "--output", output_path)])
        return read(spark.read.parquet(output_path))

    return run_command


def test_list_prints_one_line_per_query(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.partition(": ")[0] for line in lines] == list(get_builtin_queries())


def test_cli_arguments_override_config_file():
    configured = parse_arguments(["full-text", "--config", EXAMPLE_CONFIG])
    assert (configured.keywords, configured.data) == (
        ["penguin"],
        "hdfs:///social/landed",
    )
    overridden = parse_arguments(
        ["full-text", "owl", "lark", "--config", EXAMPLE_CONFIG, "--data", "x"]
    )
    assert (overridden.keywords, overridden.data) == (["owl", "lark"], "x")


def test_rank_commands_have_different_default_intervals():
    assert parse_arguments(["rank", "--folder", "x"]).interval == "10 seconds"
    assert parse_arguments(["rank-keyed", "--folder", "x"]).interval == "60 seconds"


def test_unknown_config_keys_are_rejected(tmp_path, capsys):
    config = tmp_path / "settings.toml"
    config.write_text('top = 3\nfodler = "x"\n[rank]\nkeywords = ["owl"]\n')
    with pytest.raises(SystemExit):
        parse_arguments(["rank", "--config", str(config)])
    assert "fodler, rank.keywords" in capsys.readouterr().err


@pytest.mark.usefixtures("spark")
def test_query_prints_result_rows(sample_dir, capsys):
    main(["query", "top_mentions", "--data", sample_dir, "--rows", "3"])
    assert capsys.readouterr().out.count("|@") == 3


def test_leaderboard_filters_by_keyword_language_and_bounding_box(run, tmp_path):
    posts = [
        post(1, "Owl #one #one @ann"),
        post(2, "owl #two", lang="es"),
        post(3, "#six #six #six", lon=-1.0, lat=1.0),
    ]
    append_input_file(tmp_path, "posts", posts)
    command = ["leaderboard", "owl", "--data", tmp_path]
    assert run(*command, "--languages") == [(1, "#one", 2), (2, "#two", 1)]
    assert run(*command, "--box", -2, 0, 0, 2, "--top", 1) == [(1, "#six", 3)]
    assert run(*command, "--of", "mentions") == [(1, "@ann", 1)]


def test_individual_stages_resume_from_dashboard_state(run, tmp_path):
    append_input_file(
        tmp_path,
        "feed_messages",
        messages([make_raw_post("owl #one @ann"), make_raw_post("#not"), "{"]),
    )
    assert [
        row[3:] for row in run("dashboard", "owl", "--data", tmp_path, "--once")
    ] == [
        (["#one"], [1]),
        (["@ann"], [1]),
    ]
    append_input_file(
        tmp_path,
        "feed_messages",
        messages([make_raw_post("owl #one #two")], first_id=4),
    )
    run("route", "owl", "--data", tmp_path, "--once")
    run("rank", "--once")
    assert run("chart", "--peek")[0][3:] == (["#one"], [1])
    assert run("chart", "--once")[0][3:] == (["#one", "#two"], [2, 1])
    totals = run(
        "follow", "totals", "--data", tmp_path, "--from-topics", "mention", "--once"
    )
    assert totals == [("mention", "@ann", 1)]


def test_full_text_ranking_of_json_lines(run, tmp_path, capsys):
    landing_dir = tmp_path / "landed"
    landing_dir.mkdir()
    extended_post = make_raw_post(
        "#cut", extended_tweet={"full_text": "#lead owl\n#café"}
    )
    (landing_dir / "first.jsonl").write_text(f"{extended_post}\nnot json\n")
    assert run("full-text", "owl", "--data", landing_dir, "--json-lines", "--once") == [
        (1, "#lead", 1),
        (2, "#caf", 1),
    ]
    assert "|#lead" in capsys.readouterr().out

    (landing_dir / "second.jsonl").write_text(make_raw_post("owl #caf"))
    assert (
        len(run("clean", "owl", "--data", landing_dir, "--json-lines", "--once")) == 2
    )
    assert run("rank-keyed", "--once") == [(1, "#caf", 2), (2, "#lead", 1)]


def test_identical_json_lines_get_distinct_message_ids(run, tmp_path):
    landing_dir = tmp_path / "landed"
    landing_dir.mkdir()
    (landing_dir / "lines.jsonl").write_text(f"{make_raw_post('owl')}\n" * 2)
    audit_rows = run("clean", "owl", "--data", landing_dir, "--json-lines", "--once")
    assert len({row[0] for row in audit_rows}) == 2


def test_reads_feed_from_raw_topic(run, spark, tmp_path):
    payloads = [make_raw_post("owl #aa"), make_raw_post("@bb", lang="es")]
    feed_df = make_input_df(spark, "feed_messages", messages(payloads))
    publish_messages(
        FileTopics(spark, str(tmp_path / "jobs" / "topics")), feed_df, "first", "raw"
    )
    assert run("route", "owl", "--raw-topic", "raw", "--once") == [
        ("hashtag", "owl #aa")
    ]
    assert run("clean", "owl", "--raw-topic", "raw", "--once") == [
        (1, "someone", "owl #aa")
    ]
    topic_args = ["--hashtag-topic", "a", "--mention-topic", "b", "--text-topic", "c"]
    ingested_rows = run("ingest", "--raw-topic", "raw", *topic_args, "--once")
    assert [row[:2] for row in ingested_rows] == [
        ("a", 1),
        ("b", 2),
        ("c", 1),
        ("c", 2),
    ]


def test_jobs_consume_renamed_topics_and_reject_unmapped_topics(run, tmp_path):
    append_input_file(
        tmp_path, "feed_messages", messages([make_raw_post("owl #one @ann")] * 10)
    )
    append_input_file(tmp_path, "saved_totals", [])
    topic_args = ["--hashtag-topic", "tags", "--mention-topic", "names"]
    run("route", "owl", "--data", tmp_path, *topic_args, "--once")
    source_args = ["--data", tmp_path, "--from-topics", "tags", "names", "--once"]
    for job in ("totals", "alerts", "heavy-hitters"):
        actual = run(
            "follow",
            job,
            *source_args,
            *topic_args,
            read=lambda df: rows_of(df.select("token")),
        )
        assert actual == [("#one",), ("@ann",)]
    with pytest.raises(SystemExit, match="names, tags"):
        run("follow", "totals", *source_args)


@pytest.mark.parametrize("command", ["rank", "rank-keyed", "windows"])
def test_restart_with_different_leaderboard_size_is_rejected(run, tmp_path, command):
    append_input_file(tmp_path, "posts", [])
    args = [command, "--once", *(["--data", tmp_path] if command == "windows" else [])]
    run(*args, "--top", 2)
    with pytest.raises(ValueError, match='"k": 2.*"k": 3'):
        run(*args, "--top", 3)


def test_supports_custom_sql_and_sliding_windows(run, tmp_path):
    append_input_file(tmp_path, "posts", [post(1, "#one #one @ann")])
    sql = "SELECT sum(frequency) AS uses FROM totals WHERE token RLIKE '^#.{3}$';"
    assert run("ask", sql, "--data", tmp_path, "--once") == [(2,)]
    leaderboards = run(
        "windows", "--minutes", 10, "--slide-minutes", 5, "--data", tmp_path, "--once"
    )
    assert [row[3] for row in leaderboards] == ["#one", "@ann"] * 2


@pytest.mark.parametrize("job", CONSUMER_JOBS)
def test_job_result_is_empty_before_first_run(run, awkward_dir, job):
    assert run("follow", job, "--data", awkward_dir, "--peek") == []


@pytest.mark.parametrize(
    "command",
    [
        *[f"build {table}" for table in DERIVED_TABLES],
        *["merge-totals", "merge-feed", "retract", "load-daily"],
    ],
)
def test_table_updates_are_idempotent(run, awkward_dir, command):
    first_result = run(*command.split(), "--data", awkward_dir, read=as_json)
    assert first_result
    assert run(*command.split(), "--data", awkward_dir, read=as_json) == first_result
