"""Tests for the command-line interface."""

from datetime import date

import pytest

from moodtide.cli import build_parser, main, run
from moodtide.operators.posts import eligible
from moodtide.options import InvalidOption, Scope
from moodtide.plans import all_plans, reports, store
from tests.support import assert_rows_equal


def test_every_plan_has_a_subcommand():
    help_text = build_parser().format_help()
    assert all(name in help_text for name in all_plans())


@pytest.mark.parametrize(
    ("command", "option", "value"),
    [
        ("monitor_terms in --now-ms none", "now_ms", None),
        ("term_scores in --language none", "language", None),
        ("match_query in --query none", "query", "none"),
        ("report_multi_resolution in --window-sizes 5 10", "window_sizes", [5, 10]),
        (
            "forecast_term_volume in --first-day 2020-01-01 --last-day 2020-02-29",
            "last_day",
            date(2020, 2, 29),
        ),
        (
            "load_terms in --jdbc-option url=jdbc:example://db?a=b",
            "jdbc_option",
            [("url", "jdbc:example://db?a=b")],
        ),
    ],
)
def test_flags_are_parsed_to_option_types(command, option, value):
    assert getattr(build_parser().parse_args(command.split()), option) == value


def test_defaults_do_not_hardcode_search_terms_times_or_dates(capsys):
    parser = build_parser()
    assert parser.parse_args(["sentiment_report", "in"]).query == "."
    assert parser.parse_args(["monitor_terms", "in"]).now_ms is None
    assert not parser.parse_args(
        ["monitor_terms_resumed", "in", "--clocks", "5"]
    ).stopped_runs
    with pytest.raises(SystemExit):
        parser.parse_args(["expire_old_posts", "in"])
    assert "required: --cutoffs" in capsys.readouterr().err


def test_report_on_post_store_reflects_merged_score_updates(spark, awkward, work_dir):
    def count_matches(*flags):
        return (
            run(spark, build_parser().parse_args(["global_counts", awkward, *flags]))
            .first()
            .matches
        )

    with pytest.raises(InvalidOption, match="no post store"):
        count_matches("--post-store", work_dir)
    merged_df = store.merge_score_updates(spark, awkward, work_dir=work_dir)
    rescored_df = (
        store.scan_posts(spark, awkward).drop("sentiment").join(merged_df, "post_id")
    )
    assert (
        count_matches("--post-store", f"{work_dir}/posts")
        == eligible(rescored_df).count()
        != count_matches()
    )


def test_runs_plan_with_options_and_writes_output(spark, awkward, work_dir):
    main(
        [
            "window_metrics",
            awkward,
            "--output",
            work_dir,
            *"--query New --language es --window-ms 60000".split(),
        ]
    )
    expected = reports.window_metrics(
        spark, awkward, query="new", scope=Scope("es"), window_ms=60_000
    )
    assert_rows_equal(spark.read.parquet(work_dir), expected)


@pytest.mark.parametrize("flags", [["--query", "[a"], ["--window-ms", "0"]])
def test_invalid_option_exits_with_error_message(spark, awkward, capsys, flags):
    with pytest.raises(SystemExit) as exc_info:
        main(["window_metrics", awkward, *flags])
    assert exc_info.value.code == 2
    assert "moodtide: error: the" in capsys.readouterr().err
