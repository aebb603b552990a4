import pytest

from tests.support import (
    parse_datetime,
    make_change_row,
    append_to_extract,
    collect_sorted_rows,
)
from wardflow.cli import main
from wardflow.jobs import JOBS
from wardflow.plans.changes.guards import REJECTED_CHANGES
from wardflow.plans.changes.phones import CONTACTS


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(JOBS) <= set(capsys.readouterr().out.split())


def test_job_parameters_are_exposed_as_cli_options(spark, extract, warehouse, tmp_path):
    append_to_extract(
        extract,
        log_alteracao=[
            make_change_row(1, "LAUDO", "DELETE"),
            make_change_row(2, "PESSOA", "DELETE"),
        ],
    )
    path_args = [
        "--data-dir",
        extract,
        "--warehouse-dir",
        warehouse.path,
        "--output",
        str(tmp_path / "result"),
    ]
    main(
        [
            "guard_immutable_rows",
            *path_args,
            "--protected-tables",
            "PESSOA",
            "OUTRA",
            "--now",
            "2025-05-01T08:00",
        ]
    )
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "result")), "nr_alteracao", "ie_aceito"
    ) == [(1, "S"), (2, "N")]
    assert collect_sorted_rows(warehouse.read(REJECTED_CHANGES), "dt_registro") == [
        (parse_datetime("2025-05-01 08:00"),)
    ]


def test_streaming_job_accepts_trigger_options_and_prints_result(
    extract, warehouse, capsys
):
    for change_id in (1, 2):
        # Synthetic phone number.
        after_image = {"nr_celular": f"1190000000{change_id}"}
        append_to_extract(
            extract,
            log_alteracao=[
                make_change_row(
                    change_id, "PESSOA", "UPDATE", after=after_image, cd_pessoa="1"
                )
            ],
        )
    main(
        [
            "stream_phone_directory",
            "--data-dir",
            extract,
            "--warehouse-dir",
            warehouse.path,
            "--files-per-batch",
            "1",
        ]
    )
    assert "900000002" in capsys.readouterr().out
    assert len(warehouse.labels(CONTACTS)) == 2
