"""Tests for catalogue runs: metrics, error isolation, restarts, publishing and the CLI."""

from collections import defaultdict
from pathlib import Path

import pytest

from tests.by_hand import CatalogueAudit, scorecard
from tests.support import to_multiset, database, rows_of
from tieout import cli
from tieout.operators.scoring import SCORECARD_COLUMNS
from tieout.plans import reconciliations, setup_checks
from tieout.plans.definitions import load_sql_definition
from tieout.plans.index import get_all_jobs
from tieout.workforce.datasets import DATASETS

STAMP = "20260102_030405"

# The hosts and password are dummy values.
PROJECT_FILES = {
    "catalogue.csv": """enabled,dataset_name,origin_query_file,destination_query_file,mapping_file,lookup_file,\
origin_db_key,destination_db_key,origin_split_column
local,../staff,old.csv,new.csv,maps/staff.csv, ids.csv
CSV,../staff,old.csv,absent.csv,maps/staff.csv,ids.csv
LOCAL,,new.csv,new.csv,maps/same.csv
LOCAL ,padded flag,old.csv,new.csv,maps/absent.csv
yes,live,staff.sql,staff.sql,maps/same.csv,,hr,hr,n
YES,leaky,staff.sql,leak.sql,maps/same.csv,,hr,hr
1,unmapped,staff.sql,staff.sql,maps/absent.csv,,hr,hr
""",
    "connections.csv": "db_key,db_type,host,database,user,password\nhr,postgres,hr.invalid,hr,auditor,MADE_UP_SECRET",
    "test_points.csv": "point_id,testcase_id,title\n1,11,Check ../STAFF\n2,12,../staff again",
    "maps/staff.csv": """Source_Column,Target_Column,Rule_Type,Is_Key,Apply_On,Parameters
number,id,idmap,Y,SOURCE,"{""lookup_column"": ""old"", ""return_column"": ""new"", ""dedupe"": ""last""}"
name,name""",
    "maps/same.csv": "Source_Column,Target_Column,Rule_Type,Is_Key\nid,id,,Y",
    "exports/old.csv": "number,name\n1,Ann\n2,Bo\n3,Cy",
    "exports/new.csv": "id,name\nA,Ann\nB,BO",
    "exports/ids.csv": "old,new\n1,Z\n1,A\n2,B",
    "queries/origin/staff.sql": "SELECT * FROM (VALUES ('A', 1), ('B', 9)) AS staff(id, n);",
    "queries/destination/staff.sql": "SELECT * FROM (VALUES 'A', 'B', 'C') AS staff(id)",
    "queries/destination/leak.sql": "SELECT * FROM MADE_UP_SECRET",
}


class SimulatedCrash(BaseException):
    """Simulates the process being killed."""


@pytest.fixture
def project(tmp_path):
    for name, text in PROJECT_FILES.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text(text)
    return tmp_path


def run_reference_sql(data_dir, job):
    return database(data_dir).sql(load_sql_definition(job)).fetchall()


def build_reference_audit(data_dir):
    invalid_mappings = {
        mapping
        for mapping, *_ in run_reference_sql(data_dir, setup_checks.mapping_problems)
    }
    return CatalogueAudit(
        data_dir,
        invalid_mappings,
        {
            row[0]
            for row in run_reference_sql(data_dir, setup_checks.connections)
            if row[-1]
        },
    )


def scorecards_by_ord(results):
    assert len({row.ord for row in results}) == len(results)
    metrics = {
        row.ord: tuple(row[name] for name in SCORECARD_COLUMNS) for row in results
    }
    assert all(
        (row.error is not None) == (set(metrics[row.ord]) == {None}) for row in results
    )
    return {row.ord: None if row.error else metrics[row.ord] for row in results}


def get_file_mtimes(directory):
    return {
        file: file.stat().st_mtime_ns for file in directory.rglob("*") if file.is_file()
    }


def test_dataset_scorecards_match_row_level_audits(spark, messy_data):
    for name, *metrics in rows_of(
        reconciliations.dataset_scorecards(spark, messy_data)
    ):
        assert tuple(metrics) == scorecard(
            row[-1]
            for row in run_reference_sql(messy_data, getattr(reconciliations, name))
        )


@pytest.mark.parametrize("data", ["small_data", "messy_data"])
def test_company_signoff_aggregates_all_datasets(spark, request, data):
    data_dir = request.getfixturevalue(data)
    db = database(data_dir)
    rows_by_company = defaultdict(list)
    company_by_unit = dict(db.sql("SELECT id::TEXT, group_id FROM org_unit").fetchall())
    for dataset in DATASETS:
        audit = db.sql(load_sql_definition(getattr(reconciliations, dataset.name)))
        for row in (
            dict(zip(audit.columns, row))
            for row in audit.fetchall()
            if row[-1] != "EXTRA_IN_DEST"
        ):
            unit_id = row.get("_origin_org_unit_id") or row.get(
                "_origin_origin_site_id"
            )
            group_id = row.get("_origin_origin_group_id")
            rows_by_company[
                int(group_id) if group_id else company_by_unit.get(unit_id)
            ].append((dataset.name, row["reconciliation_status"]))
    expected = []
    for company, rows in rows_by_company.items():
        blocking_datasets = sorted({name for name, status in rows if status != "MATCH"})
        expected.append(
            (company, *scorecard(status for _, status in rows)[:4], blocking_datasets)
        )
    assert to_multiset(reconciliations.company_signoff(spark, data_dir)) == to_multiset(
        expected
    )


@pytest.mark.parametrize(
    ("options", "verdict"), [([], "Failed at 0.0%"), (["--typed"], "Passed at 100.0%")]
)
def test_csv_values_are_compared_as_strings_unless_schema_is_inferred(
    spark, project, caplog, options, verdict
):
    header = PROJECT_FILES["catalogue.csv"].splitlines()[0]
    (project / "catalogue.csv").write_text(
        f"{header}\nLOCAL,badges,old.csv,new.csv,maps/same.csv"
    )
    (project / "exports/old.csv").write_text("id\n007")
    (project / "exports/new.csv").write_text("id\n7")
    path_args = ["--project", str(project), "--output", str(project / "out")]
    assert (
        cli.main(
            [
                "audit",
                *path_args,
                "--local",
                "--skip-publish",
                "--faults-only",
                *options,
            ]
        )
        == 0
    )
    assert verdict in caplog.text


@pytest.mark.parametrize(
    ("markers", "verdict"), [(["-"], "Failed at 0.0%"), ([], "Passed at 100.0%")]
)
def test_null_markers_equal_empty_cells_in_a_local_run(
    spark, project, caplog, markers, verdict
):
    header = PROJECT_FILES["catalogue.csv"].splitlines()[0]
    (project / "catalogue.csv").write_text(
        f"{header}\nLOCAL,badges,old.csv,new.csv,maps/same.csv"
    )
    (project / "exports/old.csv").write_text("id\nNULL")
    (project / "exports/new.csv").write_text('id\n""')
    path_args = ["--project", str(project), "--output", str(project / "out")]
    assert (
        cli.main(
            [
                "audit",
                *path_args,
                "--local",
                "--skip-publish",
                "--null-markers",
                *markers,
            ]
        )
        == 0
    )
    assert verdict in caplog.text


def test_dry_run_reports_config_errors_without_writing_output(spark, project, caplog):
    (project / "connections.csv").write_text(
        PROJECT_FILES["connections.csv"].replace("auditor", "")
    )
    command = [
        "audit",
        "--project",
        str(project),
        "--output",
        str(project / "out"),
        "--dry-run",
    ]
    assert cli.main([*command, "--local"]) == 0
    assert cli.main(command) == 1
    assert "unmapped: Mapping 'maps/absent.csv'" in caplog.text
    assert "live: origin connection 'hr': missing_field" in caplog.text
    assert not (project / "out").exists()


def test_exit_code_reports_errors_but_not_mismatches(spark, project, caplog):
    def run_audit(output, *options):
        return cli.main(
            [
                "audit",
                "--project",
                str(project),
                "--output",
                str(project / output),
                "--local",
                *options,
            ]
        )

    assert run_audit("first") == 1
    assert (
        "Failed at 33.3%" in caplog.text and "File not found: absent.csv" in caplog.text
    )
    assert list(project.glob("first/runs/*/test_results"))
    (summary_path,) = project.glob("first/runs/*/summary_1.txt")
    assert summary_path.read_text().strip() in caplog.messages

    (project / "exports/absent.csv").write_text("id,name")
    assert run_audit("second", "--skip-publish") == 0
    assert len(list(project.glob("second/reports/*/[!.]*"))) == 9 and not list(
        project.glob("second/runs/*/test_*")
    )
    assert run_audit("second", "--resume", STAMP) == 1


def test_cli_lists_all_jobs_with_descriptions(capsys):
    assert cli.main(["jobs"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert lines[::2] == list(get_all_jobs()) and all(
        line.endswith(".") for line in lines[1::2]
    )


def test_cli_writes_job_result_and_output_files(spark, small_data, tmp_path):
    path_args = ["--tables", small_data, "--output", str(tmp_path)]
    assert cli.main(["job", "reports.unknown", *path_args]) == 1
    assert cli.main(["job", "reports.summary_csv", *path_args]) == 0
    result = spark.read.parquet(str(tmp_path / "result"))
    assert to_multiset(result) == to_multiset(
        run_reference_sql(small_data, get_all_jobs()["reports.summary_csv"])
    )
    assert len(list(tmp_path.glob("files/users/summary_*.csv"))) == 1
