import pytest

from forkcast.llm import cli


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    assert all(job.__name__ in help_text for job in cli.JOBS)


def test_writes_result_as_parquet(spark, data_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    cli.main(["quality_report", data_dir, "--out", f"{tmp_path}/report"])
    output_df, input_df = (
        spark.read.parquet(path)
        for path in (f"{tmp_path}/report", f"{data_dir}/documents.parquet")
    )
    assert output_df.count() == input_df.count() and "kept" in output_df.columns
