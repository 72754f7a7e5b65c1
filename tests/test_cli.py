from pathlib import Path

import pytest

from ledgerwright import cli
from ledgerwright.ledger import YEARS_CONF_KEY
from tests.support.comparison import rows
from tests.support.ledgers import DEBTORS, document, entry


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def test_every_job_is_listed_with_description_and_documented(capsys):
    cli.main(["list"])
    listed_jobs = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert listed_jobs.keys() == cli.jobs().keys()
    job_docs = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text(
        encoding="utf-8"
    )
    assert [name for name in listed_jobs if f"| `{name}`" not in job_docs] == []


def test_warehouse_load_report_and_query_end_to_end(spark, make, tmp_path, capsys):
    source_dir = make.folder(
        source_documents=[document(1), document(2, base_amount=23.45)]
    )
    warehouse_dir = str(tmp_path / "warehouse")
    output_dir = str(tmp_path / "kpis")

    cli.main(["run", "refresh_warehouse", source_dir, "--output-dir", warehouse_dir])
    cli.main(["run", "kpi_summary", warehouse_dir, "--save", output_dir])
    assert rows(spark.read.parquet(output_dir), "total_revenue") == [("123.45",)]

    capsys.readouterr()
    cli.main(
        [
            "sql",
            warehouse_dir,
            "SELECT MIN(amount_local) FROM fact_gl_posting WHERE debit_credit = ?",
            "D",
        ]
    )
    assert "|23.45" in capsys.readouterr().out


def test_years_option_overrides_calendar_range(spark, make, configure, tmp_path):
    configure({YEARS_CONF_KEY: ""})
    output_dir = str(tmp_path / "calendar")
    cli.main(
        [
            "run",
            "fiscal_calendar",
            make.folder(),
            "--years",
            "2030-2031",
            "--save",
            output_dir,
        ]
    )
    assert set(rows(spark.read.parquet(output_dir), "fiscal_year")) == {
        ("2030",),
        ("2031",),
    }


def test_report_job_rejects_output_dir_option():
    with pytest.raises(SystemExit):
        cli.main(["run", "monthly_pnl", "anywhere", "--output-dir", "elsewhere"])
