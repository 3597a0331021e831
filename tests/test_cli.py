import pytest

from forkcast import Outputs, cli
from forkcast.catalogue import get_jobs
from forkcast.streaming.runner import TriggerSettings


def test_help_lists_every_job():
    help_text = cli.build_parser().format_help()
    assert all(name in help_text for name in get_jobs())


@pytest.mark.parametrize(
    "line, name, value",
    [
        ("recommend_category_nmf --thin", "thin", True),
        ("bootstrap_samples --size 7", "size", 7),
        ("stream_rating_means --pace 1000,60", "pace", TriggerSettings(1000, 60)),
    ],
)
def test_options_are_parsed_as_job_parameter_types(line, name, value):
    assert (
        getattr(
            cli.build_parser().parse_args([*line.split(), "--data-dir", "in"]), name
        )
        == value
    )


def test_main_runs_job_then_saves_and_prints_result(spark, odd_dir, tmp_path, capsys):
    dir_args = ["--data-dir", odd_dir, "--output-dir", str(tmp_path)]
    cli.main(
        [
            "holdout_coverage",
            *dir_args,
            "--cities",
            "Scottsdale",
            "--save-as",
            "coverage",
        ]
    )
    assert "Scottsdale" in capsys.readouterr().out
    assert {
        row.city for row in Outputs(spark, tmp_path).read("coverage").collect()
    } == {"Scottsdale"}
