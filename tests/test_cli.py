import pytest

from forkcast import cli
from forkcast.sources.published import Outputs


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    assert all(
        name in help_text
        for name in (*cli.discover_jobs(), "download_feed", "scheduled_refresh")
    )


def test_publishes_result_alongside_other_job_outputs(spark, data_dir, tmp_path):
    cli.main(["clean_inspections", data_dir, "--out", str(tmp_path)])
    outputs = Outputs(spark, str(tmp_path))
    valid_count, quarantined_count = (
        outputs.table(name).read().count()
        for name in ("results/clean_inspections", "quarantined_dates")
    )
    assert (
        valid_count + quarantined_count
        == spark.read.parquet(f"{data_dir}/inspections.parquet").count()
    )


def test_prints_result_when_no_output_dir_is_given(data_dir, capsys):
    cli.main(["grade_agreement", data_dir])
    assert "earned_grade" in capsys.readouterr().out
