import pytest

from tallyhouse import cli
from tallyhouse.catalogue import jobs
from tests.support import write_source


def test_job_writes_target_table_and_output(spark, tmp_path, store, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    source_dir = write_source(tmp_path / "source")
    output_dir = str(tmp_path / "result")
    cli.main(
        [
            "stage_dim_product",
            source_dir,
            "--target-dir",
            store.root,
            "--output",
            output_dir,
        ]
    )
    assert (
        spark.read.parquet(output_dir).count()
        == store.staging("dim_product").read().count()
        == 4
    )


def test_help_describes_every_job():
    help_text = cli.build_parser().format_help()
    assert all(name in help_text and job.__doc__ for name, job in jobs().items())


def test_job_accepts_only_its_own_options():
    assert (
        cli.build_parser()
        .parse_args(["nightly_refresh", "in", "--strict", "--run-id", "x"])
        .strict
    )
    with pytest.raises(SystemExit):
        cli.build_parser().parse_args(["dash_daily_sales", "in", "--strict"])
