"""The command line lists the jobs and runs one."""

from lapsewatch.__main__ import JOB_NAMES, main


def test_list_names_every_job(capsys):
    assert main(["list"]) == 0
    out = capsys.readouterr().out.split()
    assert "segment_churn_summary" in out and "weekly_churn_report" in out
    assert not any(name.startswith("_") for name in JOB_NAMES)


def test_run_saves_result(spark, sf0001, tmp_path):
    target = str(tmp_path / "summary")
    assert main(["run", "segment_churn_summary", sf0001, "--as-of", "1998-12-31", "--save", target]) == 0
    assert spark.read.parquet(target).count() > 0
