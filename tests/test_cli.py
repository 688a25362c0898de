from datetime import date

import pytest

from quartermark import cli
from quartermark.jobs.earnings import rebuild_period_income_corrected
from quartermark.sources.schemas import PERIOD_INCOME
from quartermark.streaming.dealings import WEEKLY_DEALINGS
from tests.compare import assert_same_rows, run_reference_query


def run(command):
    cli.main(command.split())


def test_job_command_applies_options(spark, hostile, warehouse, capsys):
    run(
        f"rebuild_period_income --source {hostile} --warehouse {warehouse.path} --rules corrected"
    )
    expected = run_reference_query(rebuild_period_income_corrected, hostile)
    assert_same_rows(warehouse.table(PERIOD_INCOME).read(), expected)
    assert "income_u" in capsys.readouterr().out


def test_query_command_writes_result_to_output_path(spark, hostile, tmp_path):
    run(
        f"market_snapshot --source {hostile} --day 2019-06-28 --output {tmp_path}/result"
    )
    output_df = spark.read.parquet(f"{tmp_path}/result")
    assert output_df.selectExpr("max(price_date)").first()[0] == date(2019, 6, 28)


def test_stream_command_processes_available_files(spark, hostile, warehouse):
    run(
        f"stream_weekly_dealings --source {hostile} --warehouse {warehouse.path} --max-files 1"
    )
    assert warehouse.table(WEEKLY_DEALINGS).properties == {"batch_id": 0}


def test_help_lists_every_command(capsys):
    with pytest.raises(SystemExit):
        run("--help")
    assert set(cli.catalog()) <= set(capsys.readouterr().out.split())
