"""The command-line runner lists every query and runs one."""

from careflow import __main__ as cli


def test_lists_every_query(capsys):
    cli.main(["list"])
    names = capsys.readouterr().out.split()
    assert "tier_monitoring_counts" in names and "daily_refresh" in names and len(names) >= 80


def test_runs_a_query_to_parquet(spark, small_dir, scratch):
    out = f"{scratch}/cli_out"
    cli.main(["query", "tier_monitoring_counts", "--source", small_dir, "--out", out])
    assert spark.read.parquet(out).count() >= 1
