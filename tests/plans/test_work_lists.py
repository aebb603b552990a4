"""Tests for patient lookups by tax number (CPF). All users, patients and tax numbers are synthetic."""

from pathlib import Path

import pytest

from tests.support import append_to_extract, make_df, collect_sorted_rows
from wardflow.plans.integration.work_lists import (
    WORK_LISTS,
    locate_patients_by_tax_number,
    read_work_list,
)
from wardflow.sources.partitioned import PartitionedTable
from wardflow.sources.warehouse import Table

TWINS = "111.111.111-11"
SINGLE = "22222222222"
NOBODY = "33333333333"
OUTCOME_COLUMNS = "nr_sequencia", "ds_resultado", "cd_pessoa"


def make_request(request_id: int, user: str | None, cpf: str | None) -> dict:
    return {"nr_sequencia": request_id, "nm_usuario_solicitante": user, "cpf": cpf}


@pytest.fixture
def desk(extract):
    patients = [
        {"cd_pessoa": patient_id, "cpf": cpf}
        for patient_id, cpf in [("1", TWINS), ("2", "11111111111"), ("3", SINGLE)]
    ]
    requests = [
        make_request(1, "ana", SINGLE),
        make_request(2, "ana", TWINS),
        make_request(3, "Ana", "000.000.000-00"),
        make_request(4, "", SINGLE),
    ]
    requests += [make_request(100 + i, f"user/{i}", SINGLE) for i in range(60)]
    return append_to_extract(
        extract, pessoa=patients, tbl_agendamento_consulta=requests
    )


def test_single_user_refresh_rewrites_one_partition_and_preserves_other_lists(
    spark, desk, warehouse
):
    before_df = locate_patients_by_tax_number(spark, desk, warehouse.path)
    assert collect_sorted_rows(
        before_df.filter("nr_sequencia < 100"), "nm_usuario", *OUTCOME_COLUMNS
    ) == [
        ("Ana", 3, "CPF_INVALIDO", None),
        ("ana", 2, "ENCONTRADO", "1"),
        ("ana", 2, "ENCONTRADO", "2"),
    ]
    mtimes = {
        path: path.stat().st_mtime_ns
        for path in Path(warehouse.path).rglob("*.parquet")
    }

    user_df = locate_patients_by_tax_number(spark, desk, warehouse.path, "ana", NOBODY)
    after_df = PartitionedTable(warehouse, WORK_LISTS).read()
    assert collect_sorted_rows(user_df, *OUTCOME_COLUMNS) == [
        (2, "NAO_ENCONTRADO", None)
    ]
    assert collect_sorted_rows(
        after_df.filter("nm_usuario != 'ana'")
    ) == collect_sorted_rows(before_df.filter("nm_usuario != 'ana'"))
    assert set(after_df.inputFiles()) - set(before_df.inputFiles()) == set(
        user_df.inputFiles()
    )
    assert (
        len(user_df.inputFiles()) == 1
        and len(after_df.inputFiles()) == len(before_df.inputFiles()) > 10
    )
    assert all(path.stat().st_mtime_ns == mtime for path, mtime in mtimes.items())


def test_work_list_is_replaced_only_by_newer_request_from_same_user(
    spark, desk, warehouse, stop_before_commit
):
    locate_patients_by_tax_number(spark, desk, warehouse.path, "ana", SINGLE)
    locate_patients_by_tax_number(spark, desk, warehouse.path)
    assert collect_sorted_rows(read_work_list(warehouse, "ana"), *OUTCOME_COLUMNS) == [
        (2, "ENCONTRADO", "3")
    ]

    append_to_extract(
        desk,
        tbl_agendamento_consulta=[
            make_request(5, "ana", None),
            make_request(0, "Ana", SINGLE),
        ],
    )
    stop_before_commit(Table("work_lists_partitions", ""))
    with pytest.raises(RuntimeError):
        locate_patients_by_tax_number(spark, desk, warehouse.path)
    assert collect_sorted_rows(read_work_list(warehouse, "ana"), *OUTCOME_COLUMNS) == [
        (2, "ENCONTRADO", "3")
    ]
    incremental_df = locate_patients_by_tax_number(spark, desk, warehouse.path)
    assert collect_sorted_rows(incremental_df) == collect_sorted_rows(
        locate_patients_by_tax_number(spark, desk)
    )


def test_concurrent_refreshes_do_not_lose_updates(spark, warehouse):
    table = Table("notes", "author string, note int", key=("author",))
    notes = PartitionedTable(warehouse, table)
    first_rows, second_rows = (
        [(f"{prefix}{i}", i) for i in range(40)] for prefix in "ab"
    )
    concurrent_refreshes = [
        lambda: notes.refresh(lambda: make_df(spark, table.schema, second_rows))
    ]
    original_rebuild = warehouse.rebuild

    def rebuild_with_conflict(manifest_table: Table, build_df) -> None:
        def build_df_and_inject_conflict():
            df = build_df()
            if concurrent_refreshes:
                concurrent_refreshes.pop()()
            return df

        original_rebuild(manifest_table, build_df_and_inject_conflict)

    warehouse.rebuild = rebuild_with_conflict
    notes.refresh(lambda: make_df(spark, table.schema, first_rows))
    assert collect_sorted_rows(notes.read()) == sorted(first_rows + second_rows)


@pytest.mark.parametrize("login", [None, ""])
def test_rejects_tax_number_without_login(spark, extract, login):
    with pytest.raises(ValueError, match="login"):
        locate_patients_by_tax_number(spark, extract, login=login, cpf=SINGLE)
