"""The command-line runner lists jobs and writes a job's result."""

from shopflow.__main__ import available_jobs, main


def test_lists_every_job(capsys):
    jobs = available_jobs()
    assert {"top_converting_products", "clickstream_ingest", "user_sessions"} <= set(jobs)
    assert main(["--list"]) == 0
    assert "top_converting_products" in capsys.readouterr().out


def test_runs_a_job_to_a_folder(spark, sf001, scratch):
    assert main(["funnel_stages", sf001, "--out", f"{scratch}/out", "--format", "csv"]) == 0
    rows = spark.read.option("header", "true").csv(f"{scratch}/out").collect()
    assert [r.event_type for r in sorted(rows, key=lambda r: int(r.stage))] == ["view", "add_to_cart", "purchase"]
