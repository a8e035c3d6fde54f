"""End-to-end CLI tests covering CSV ingestion, report generation and exit codes."""

from __future__ import annotations

import pytest

from tallystar.cli import main
from tallystar.jobs import get_registered_jobs
from tallystar.sources.store import TableStore
from tallystar.star import read_star
from tests.support import make_raw_rows, collect_sorted_tuples, write_tables

# Synthetic survey responses.
EXPORT_CSV = """\
ResponseId,Country,DevType,ConvertedCompYearly,YearsCode,LanguageHaveWorkedWith,LanguageWantToWorkWith
1,Aland,Builder,"$50,000",3,Python;Q9,Q9
2,Aland,Builder,70000,Less than 1 year,Python,Q9;PXQ
3,Zed,NA,NA,NA,NA,NA
"""


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr("tallystar.cli.build_session", lambda master: spark)


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox" / "1.csv").write_text(EXPORT_CSV)
    return tmp_path / "inbox"


@pytest.fixture
def star(tmp_path):
    return str(tmp_path / "star")


def test_workflow_builds_star_schema_usable_by_jobs_and_sql(
    spark, inbox, star, tmp_path, capsys
):
    assert main(["workflow", str(inbox / "1.csv"), star]) == 0
    (report,) = tmp_path.glob("star/output/query_1_results.csv/*.csv")
    assert report.read_text().splitlines() == [
        "response_id,country,salary,percentile",
        "2,Aland,70000.00,100.00",
        "1,Aland,50000.00,0.00",
    ]
    assert len(list(tmp_path.glob("star/explain_analyze/query_?_plan.txt"))) == 5

    assert main(["run", "verify_load", star, "--out", star]) == 0
    assert TableStore(spark, star).has("verify_load")
    capsys.readouterr()
    assert (
        main(["sql", star, "SELECT sum(converted_comp_yearly) FROM fact_responses"])
        == 0
    )
    assert "120000.00" in capsys.readouterr().out
    assert main(["tables", star]) == 0
    assert f"{star}/fact_responses/" in capsys.readouterr().out
    assert main(["publish", star, str(tmp_path / "elsewhere")]) == 0
    assert (
        tmp_path / "elsewhere" / report.relative_to(star)
    ).read_text() == report.read_text()


@pytest.mark.parametrize(
    "per, roles",
    [("export", []), ("file", [(1, "Builder"), (2, "Builder"), (3, None)])],
)
def test_rollback_returns_error_exit_code(spark, inbox, star, per, roles):
    (inbox / "2.csv").write_text("ResponseId,Country,YearsCode\n4,Zed,1e9\n")
    assert main(["load", str(inbox), star, "--per", per, "--null-token", "NA"]) == 1
    assert (
        collect_sorted_tuples(
            read_star(spark, star).responses(), "response_id", "developer_type"
        )
        == roles
    )


@pytest.mark.parametrize("command", ["load", "workflow"])
@pytest.mark.parametrize("content", [None, "", "ResponseId,Country\n"])
def test_rejects_missing_or_empty_input_before_writing(
    tmp_path, star, command, content
):
    if content is not None:
        (tmp_path / "export.csv").write_text(content)
    assert main([command, str(tmp_path / "export.csv"), star]) == 1
    assert not (tmp_path / "star").exists()


def test_jobs_command_lists_all_registered_jobs(capsys):
    assert main(["jobs"]) == 0
    assert capsys.readouterr().out.splitlines()[::2] == list(get_registered_jobs())


def test_seeded_parquet_batch_load_is_idempotent(spark, star, tmp_path):
    data_dir = write_tables(
        tmp_path / "data",
        dim_country=[(7, "Zed")],
        fact_responses=[(1, 7)],
        survey_rows=make_raw_rows(
            {"response_id": "2"}, {"response_id": "3", "batch_no": 2}
        ),
    )
    for _ in range(2):
        assert (
            main(
                [
                    "load",
                    f"{data_dir}/survey_rows.parquet",
                    star,
                    "--per",
                    "delivery",
                    "--seed",
                    data_dir,
                ]
            )
            == 0
        )
    assert [
        main(["cluster", star, *flags]) for flags in (["--check"], [], ["--check"])
    ] == [1, 0, 0]
    assert len(TableStore(spark, star).parts("fact_responses")) == 1
    assert collect_sorted_tuples(
        read_star(spark, star).facts, "response_id", "country_id"
    ) == [(1, 7), (2, 8), (3, 8)]
