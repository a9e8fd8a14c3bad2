import csv

import pytest

from tests import golden
from tests.support import row_multiset, rows
from tillbook.catalog import all_queries
from tillbook.cli import main
from tillbook.schemas import SCHEMAS

pytestmark = pytest.mark.usefixtures("spark")


def write_landing_csv(landing_dir, filename: str, records) -> None:
    landing_dir.mkdir(exist_ok=True)
    with open(landing_dir / filename, "w", newline="") as file:
        csv.writer(file).writerows(
            [SCHEMAS[f"raw_{filename.split('_')[0]}"].names, *records]
        )


def test_pipeline_runs_end_to_end(spark, tmp_path, out, capsys):
    landing_dir = tmp_path / "landing"
    save_path = str(tmp_path / "saved")
    write_landing_csv(landing_dir, "stores_1.csv", golden.STORES)
    write_landing_csv(landing_dir, "features_1.csv", golden.FEATURES)
    write_landing_csv(landing_dir, "sales_1.csv", golden.SALES[:3])
    assert (
        main(
            [
                "run",
                str(landing_dir),
                out,
                "--run-time",
                "2024-01-01",
                "--checks",
                "skip",
            ]
        )
        == 0
    )

    write_landing_csv(landing_dir, "sales_2.csv", golden.SALES[3:])
    assert main(["load", str(landing_dir), out]) == 0
    assert main(["build", out, out, "--checks", "skip"]) == 0
    assert main(["publish", out, str(tmp_path / "reports")]) == 0
    assert (
        main(["query", "sales_by_date", out, "--save", save_path, "--format", "csv"])
        == 0
    )
    assert rows(spark.read.csv(save_path, header=True)) == row_multiset(
        ("2010-12-31", "140.0"), ("2012-10-26", "25390.5")
    )
    capsys.readouterr()
    assert main(["sql", out, "SELECT sum(weekly_sales) FROM store_week"]) == 0
    assert "25530.50" in capsys.readouterr().out


def test_sql_command_saves_full_result(spark, small_dir, out):
    statement = (
        "SELECT Store_Id, store_weekly_sales * 0.5 AS `HALF.Sales` FROM fact_current"
    )
    assert main(["sql", small_dir, statement, "--save", out]) == 0
    saved_df = spark.read.parquet(out)
    assert saved_df.dtypes == [("store_id", "bigint"), ("half.sales", "double")]
    assert saved_df.count() == spark.table("fact_current").count() > 50


def test_failed_quality_checks_print_error_and_exit_nonzero(odd_dir, out, capsys):
    assert main(["build", odd_dir, out, "--checks", "strict"]) == 1
    assert "stg_sales.unique" in capsys.readouterr().err


def test_stream_command_processes_available_data_and_exits(tmp_path, out, capsys):
    write_landing_csv(tmp_path / "landing", "sales_1.csv", golden.SALES)
    assert main(["stream", "sales-files", str(tmp_path / "landing"), out]) == 0
    assert "25390.50" in capsys.readouterr().out


def test_list_command_prints_all_queries_with_descriptions(capsys):
    assert main(["list"]) == 0
    entries = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _description in entries] == list(all_queries())
