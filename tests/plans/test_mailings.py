"""Tests for jobs that read catalog tables. All addresses and phone numbers are synthetic."""

import uuid

import pytest

from tests.support import append_to_extract, make_df, collect_sorted_rows
from wardflow.plans.identity.routine import identity_register_update
from wardflow.plans.outreach.mailings import (
    MAILINGS,
    encode_catalog_name,
    mail_from_catalog,
)
from wardflow.plans.outreach.outboxes import EMAIL_OUTBOX, SMS_OUTBOX, WHATSAPP_OUTBOX
from wardflow.plans.outreach.routing import route_messages
from wardflow.plans.reporting.boards import sql_service_record_summary

RULES_SCHEMA = "nr_sequencia bigint, DS_EMAIL string, nr_celular string"


@pytest.fixture
def database(spark, tmp_path):
    name = f"source_{uuid.uuid4().hex}"
    spark.sql(f"create database {name} location '{tmp_path / 'database'}'")
    yield name
    spark.sql(f"drop database {name} cascade")


def projects(*rule_tables: str | None) -> list[dict]:
    return [
        {
            "nr_sequencia": project_id,
            "nm_tabela": "PROJETO",
            "nm_tabela_regra": table,
            "ds_mensagem": f"Aviso {project_id}",
        }
        for project_id, table in enumerate(rule_tables, 1)
    ]


def test_each_mailing_uses_current_catalog_state(spark, extract, warehouse, database):
    rules_df = make_df(
        spark, RULES_SCHEMA, [(1, "a@x.test; ;a@x.test", "11988887777"), (2, None, "")]
    )
    rules_df.write.saveAsTable(f"{database}.avisos")
    rules_df.select("ds_email").write.saveAsTable(
        f"{database}.{encode_catalog_name('só e-mail')}"
    )
    rules_df.write.saveAsTable(f"{database}.antiga")
    rules_df.createOrReplaceTempView("outside_the_database")
    append_to_extract(
        extract,
        cadastro=projects(
            "AVISOS", "Só E-mail", "antiga", "outside_the_database", None
        ),
    )
    mail_from_catalog(spark, extract, database, warehouse.path)

    rules_df.drop("ds_email").write.mode("overwrite").saveAsTable(f"{database}.avisos")
    spark.sql(
        f"alter table {database}.{encode_catalog_name('só e-mail')} add columns (nr_celular string)"
    )
    spark.sql(f"drop table {database}.antiga")
    assert collect_sorted_rows(
        mail_from_catalog(spark, extract, database, warehouse.path)
    ) == [
        (1, 1, "AMBOS", 2, 1, 1, "N"),
        (1, 2, "EMAIL", 2, 0, 0, "N"),
        (1, 3, "AMBOS", 2, 1, 1, "N"),
        (1, 4, "SEM_TABELA", 0, 0, 0, "N"),
        (1, 5, "SEM_TABELA", 0, 0, 0, "N"),
        (2, 1, "CELULAR", 0, 1, 1, "S"),
        (2, 2, "AMBOS", 2, 0, 0, "S"),
        (2, 3, "SEM_TABELA", 0, 0, 0, "S"),
        (2, 4, "SEM_TABELA", 0, 0, 0, "N"),
        (2, 5, "SEM_TABELA", 0, 0, 0, "N"),
    ]
    assert len(set(collect_sorted_rows(warehouse.read(EMAIL_OUTBOX), "cd_chave"))) == 8
    expected_texts = ["Aviso 1", "Aviso 1", "Aviso 3"]
    sms_rows = collect_sorted_rows(
        warehouse.read(SMS_OUTBOX), "ds_mensagem", "nr_seq_envio", "cd_tipo_agenda"
    )
    assert sms_rows == [(text, 1, 3) for text in expected_texts]
    assert collect_sorted_rows(
        warehouse.read(WHATSAPP_OUTBOX), "ds_mensagem", "nr_seq_processo"
    ) == [(text, 1) for text in expected_texts]


@pytest.mark.parametrize("step", [SMS_OUTBOX, MAILINGS], ids=lambda table: table.name)
def test_interrupted_mailing_resumes_from_original_snapshot(
    spark, extract, warehouse, database, stop_before_commit, step
):
    make_df(spark, RULES_SCHEMA, [(1, "a@x.test", "11988887777")]).write.saveAsTable(
        f"{database}.avisos"
    )
    stop_before_commit(step)
    with pytest.raises(RuntimeError):
        mail_from_catalog(
            spark,
            append_to_extract(extract, cadastro=projects("avisos")),
            database,
            warehouse.path,
        )
    spark.sql(f"drop table {database}.avisos")
    assert collect_sorted_rows(
        mail_from_catalog(spark, extract, database, warehouse.path)
    ) == [(1, 1, "AMBOS", 1, 1, 1, "N")]


@pytest.mark.parametrize(
    "job", [route_messages, identity_register_update, sql_service_record_summary]
)
def test_catalog_and_directory_sources_produce_same_results(
    spark, awkward_extract, database, job
):
    for name in (
        "regra_envio",
        "cadastro",
        "pessoa",
        "agenda_cliente",
        "identificacao",
        "atendimento",
    ):
        spark.catalog.createTable(
            f"{database}.{name}", f"{awkward_extract}/{name}.parquet"
        )
    assert (
        collect_sorted_rows(job(spark, f"catalog:{database}"))
        == collect_sorted_rows(job(spark, awkward_extract))
        != []
    )
