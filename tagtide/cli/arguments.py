"""Command-line options, with defaults optionally loaded from a TOML file via `--config`.

Top-level keys apply to every command that supports the option, and a TOML table named after a
command applies only to that command. Command-line arguments override both.
"""

import tomllib
from argparse import ArgumentDefaultsHelpFormatter, ArgumentParser, Namespace
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from pathlib import Path
from typing import Any

from tagtide import defaults
from tagtide.cli import batch, live
from tagtide.functions.tokens import HASHTAG, MENTION
from tagtide.operators.matching import BoundingBox, Subscription
from tagtide.operators.occurrences import ENVELOPE_TOPICS
from tagtide.operators.ranking import LEADERBOARD_SIZE
from tagtide.queries import get_builtin_queries

# Maps each flag to its `add_argument` keyword arguments. Option groups are combined with `|`.
Options = dict[str, dict[str, Any]]

COMMON_OPTIONS: Options = {
    "--output": {"help": "new folder for the whole result, as plain Parquet"},
    "--rows": {"type": int, "default": 20, "help": "rows to print without --output"},
    "--spark-conf": {
        "nargs": "*",
        "default": [],
        "metavar": "KEY=VALUE",
        "help": "Spark settings",
    },
}
DATA: Options = {
    "--data": {"required": True, "help": "folder that holds the input tables"}
}
FOLDER_OPTIONS: Options = {
    "--folder": {"required": True, "help": "folder for checkpoints and tables"}
}
FEED_OPTIONS: Options = {
    "--data": {"help": "folder that holds the input tables"},
    "--raw-topic": {"help": "topic of raw messages, to read instead of DATA"},
    "--json-lines": {
        "action": "store_true",
        "help": "DATA holds raw messages, one per line",
    },
}
TOP_K_OPTIONS: Options = {
    "--top": {
        "type": int,
        "default": LEADERBOARD_SIZE,
        "help": "entries per leaderboard",
    }
}
TRANSPORT_OPTIONS: Options = {
    "--topics": {"help": "folder of the topics, if not FOLDER/topics"},
    "--brokers": {
        "help": "Kafka bootstrap servers, to use instead of a folder of topics"
    },
    "--kafka-options": {
        "nargs": "*",
        "default": [],
        "metavar": "KEY=VALUE",
        "help": "further options for Spark's Kafka connector",
    },
    "--retry-window": {
        "help": "how long to remember Kafka records, like '1 day', if not for good"
    },
}
ROUTING_OPTIONS: Options = {
    "--hashtag-topic": {
        "default": ENVELOPE_TOPICS[HASHTAG],
        "help": "topic of posts with a #",
    },
    "--mention-topic": {
        "default": ENVELOPE_TOPICS[MENTION],
        "help": "topic of posts with an @",
    },
}
SNAPSHOT_OPTIONS: Options = {
    "--dashboard-topic": {
        "default": defaults.DASHBOARD_TOPIC,
        "help": "topic of the snapshots",
    },
}
TEXT_OPTIONS: Options = {
    "--text-topic": {"default": defaults.TEXT_TOPIC, "help": "topic of clean texts"}
}
RANKING_OPTIONS: Options = {
    "--ranking-topic": {
        "default": defaults.RANKING_TOPIC,
        "help": "topic of the keyed records",
    },
}


def _trigger_options(interval: str) -> Options:
    return FOLDER_OPTIONS | {
        "--interval": {"default": interval, "help": "time between batches"},
        "--once": {
            "action": "store_true",
            "help": "process the available input and stop",
        },
        "--peek": {
            "action": "store_true",
            "help": "only read the job's current result",
        },
    }


def _subscription(default: Subscription) -> Options:
    return {
        "keywords": {
            "nargs": "*",
            "default": default.keywords,
            "help": "words to track",
        },
        "--languages": {
            "nargs": "*",
            "default": default.languages,
            "help": "none means all",
        },
        "--box": {
            "nargs": 4,
            "type": float,
            "metavar": BoundingBox._fields,
            "help": "also track a place",
        },
    }


def _build_commands() -> dict[str, tuple[Callable, Options]]:
    fast_trigger = _trigger_options(defaults.DASHBOARD_INTERVAL)
    slow_trigger = _trigger_options(defaults.RANKING_INTERVAL)
    dashboard_filters = _subscription(defaults.DASHBOARD_SUBSCRIPTION)
    full_text_filters = _subscription(defaults.FULL_TEXT_SUBSCRIPTION)
    route_options = (
        FEED_OPTIONS
        | dashboard_filters
        | fast_trigger
        | TRANSPORT_OPTIONS
        | ROUTING_OPTIONS
    )
    clean_options = (
        FEED_OPTIONS
        | full_text_filters
        | slow_trigger
        | TRANSPORT_OPTIONS
        | TEXT_OPTIONS
    )

    name_option = {
        "name": {
            "choices": get_builtin_queries(),
            "metavar": "NAME",
            "help": "see `list`",
        }
    }
    token_option = {
        "--of": {
            "choices": batch.TOKEN_CHOICES,
            "default": "hashtags",
            "help": "tokens",
        }
    }
    table_option = {
        "table": {"choices": batch.DERIVED_TABLES, "help": "written to FOLDER/table"}
    }
    cutoff_option = {
        "--before": {"type": date.fromisoformat, "help": "first open day, if not today"}
    }
    mention_dashboard_option = {
        "--mention-dashboard-topic": {"help": "publish mentions apart from hashtags"}
    }
    undecoded_option = {
        "--undecoded": {"action": "store_true", "help": "keep quotes and escapes"}
    }
    every_tick_option = {
        "--every-tick": {
            "action": "store_true",
            "help": "publish also while no input comes",
        }
    }
    sql_option = {"question": {"help": "a SELECT statement"}}
    window_options = {
        "--minutes": {"type": int, "default": 60, "help": "length of a window"},
        "--slide-minutes": {
            "type": int,
            "help": "time between starts, if windows overlap",
        },
        "--late-minutes": {
            "type": int,
            "help": "ignore later posts, to bound the state",
        },
    }
    consumer_options = {
        "job": {"choices": live.CONSUMER_JOBS, "help": "kept in FOLDER/job"},
        "--from-topics": {
            "nargs": "+",
            "help": "read these topics instead of the stored log",
        },
    }
    return {
        "query": (batch.query, DATA | name_option),
        "leaderboard": (
            batch.leaderboard,
            DATA | dashboard_filters | token_option | TOP_K_OPTIONS,
        ),
        "build": (batch.build, DATA | FOLDER_OPTIONS | table_option),
        "merge-totals": (batch.merge_totals, DATA | FOLDER_OPTIONS),
        "merge-feed": (batch.merge_feed, DATA | FOLDER_OPTIONS),
        "retract": (batch.retract, DATA | FOLDER_OPTIONS),
        "load-daily": (batch.load_daily, DATA | FOLDER_OPTIONS | cutoff_option),
        "dashboard": (
            live.dashboard,
            route_options | SNAPSHOT_OPTIONS | TOP_K_OPTIONS | every_tick_option,
        ),
        "route": (live.route, route_options),
        "rank": (
            live.rank,
            fast_trigger
            | TRANSPORT_OPTIONS
            | ROUTING_OPTIONS
            | SNAPSHOT_OPTIONS
            | mention_dashboard_option
            | TOP_K_OPTIONS
            | every_tick_option,
        ),
        "chart": (live.chart, fast_trigger | TRANSPORT_OPTIONS | SNAPSHOT_OPTIONS),
        "full-text": (live.full_text, clean_options | RANKING_OPTIONS | TOP_K_OPTIONS),
        "clean": (live.clean, clean_options),
        "rank-keyed": (
            live.rank_keyed,
            slow_trigger
            | TRANSPORT_OPTIONS
            | TEXT_OPTIONS
            | RANKING_OPTIONS
            | undecoded_option
            | TOP_K_OPTIONS,
        ),
        "ingest": (
            live.ingest,
            route_options
            | _subscription(defaults.UNFILTERED_SUBSCRIPTION)
            | TEXT_OPTIONS,
        ),
        "correct": (
            live.correct,
            DATA | fast_trigger | TRANSPORT_OPTIONS | SNAPSHOT_OPTIONS | TOP_K_OPTIONS,
        ),
        "ask": (live.ask, DATA | fast_trigger | sql_option),
        "windows": (live.windows, DATA | fast_trigger | window_options | TOP_K_OPTIONS),
        "follow": (
            live.follow,
            DATA
            | fast_trigger
            | TRANSPORT_OPTIONS
            | ROUTING_OPTIONS
            | consumer_options,
        ),
    }


def _add_options(
    parser: ArgumentParser, options: Options, config: Mapping[str, Any]
) -> None:
    """Add `options` to `parser`, using any matching values in `config` as defaults."""
    for flag, kwargs in options.items():
        key = flag.removeprefix("--")
        if key in config:
            kwargs = {**kwargs, "default": config[key]}
            kwargs.pop("required", None)
        parser.add_argument(flag, **kwargs)


def parse_arguments(argv: Sequence[str] | None = None) -> Namespace:
    """Parse command-line arguments. Call `args.run(spark, args)` to run the selected command."""
    config_parser = ArgumentParser(add_help=False, allow_abbrev=False)
    config_parser.add_argument(
        "--config", type=Path, help="TOML file with defaults for options"
    )
    config_file = config_parser.parse_known_args(argv)[0].config

    parser = ArgumentParser(
        prog="tagtide", description="Hashtag and mention trends on Spark."
    )
    try:
        config = (
            tomllib.loads(config_file.read_text(encoding="utf-8"))
            if config_file
            else {}
        )
    except (OSError, tomllib.TOMLDecodeError) as error:
        parser.error(f"cannot read {config_file}: {error}")

    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="List the ready-made queries.")
    unknown_keys = set(config)
    for name, (handler, command_options) in _build_commands().items():
        subparser = subparsers.add_parser(
            name,
            help=handler.__doc__,
            description=handler.__doc__,
            parents=[config_parser],
            formatter_class=ArgumentDefaultsHelpFormatter,
        )
        subparser.set_defaults(run=handler)
        options, command_config = command_options | COMMON_OPTIONS, config.get(name, {})
        _add_options(subparser, options, config | command_config)
        valid_keys = {flag.removeprefix("--") for flag in options}
        unknown_keys -= {name, *valid_keys}
        unknown_keys |= {f"{name}.{key}" for key in command_config.keys() - valid_keys}
    if unknown_keys:
        parser.error(
            f"unknown settings in {config_file}: {', '.join(sorted(unknown_keys))}"
        )
    return parser.parse_args(argv)
