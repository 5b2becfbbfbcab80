"""The command line lists and runs jobs."""

import pyarrow.parquet as pq

from staryard.__main__ import jobs, main


def test_list_has_the_jobs(capsys):
    main(["list"])
    names = capsys.readouterr().out.split()
    assert "project_activity_report" in names and "top_projects_by_downloads" in names
    assert set(names) == set(jobs())


def test_run_stores_the_result(spark, sf001, scratch):
    main(["run", "top_projects_by_downloads", sf001, f"{scratch}/out"])
    assert pq.read_table(f"{scratch}/out").num_rows == 10
