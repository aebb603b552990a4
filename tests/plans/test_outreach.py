import pytest

from tests.support import (
    make_arrow_table,
    parse_datetime,
    append_to_extract,
    make_df,
    collect_sorted_rows,
)
from wardflow.plans.outreach.outboxes import (
    EMAIL_OUTBOX,
    SMS_OUTBOX,
    WHATSAPP_OUTBOX,
    queue_messages,
    read_queued_messages,
)
from wardflow.plans.outreach.reminders import appointment_reminders
from wardflow.plans.outreach.routing import route_messages
from wardflow.plans.outreach.rule_tables import (
    RECIPIENTS,
    collect_recipients,
    send_by_rule_tables,
)
from wardflow.sources import warehouse as warehouse_module

# All addresses and phone numbers in this file are synthetic test data.


def project(project_id: int, rule_table: str | None) -> dict:
    return {
        "nr_sequencia": project_id,
        "nm_tabela": "PROJETO",
        "nm_tabela_regra": rule_table,
        "ds_mensagem": "Aviso",
    }


@pytest.fixture
def rules(extract):
    column_metadata = [
        {
            "nr_sequencia": column_id,
            "nm_tabela": "COLUNA",
            "nm_tabela_regra": "AVISOS",
            "ds_nome": name,
        }
        for column_id, name in enumerate(["DS_EMAIL", "NR_CELULAR"], start=10)
    ]
    rule = (1, "avisos", "Título", "Equipe", "a@x.test; a@x.test", "11900000000")
    return append_to_extract(
        extract,
        cadastro=[project(1, "Avisos"), project(2, "avisos"), *column_metadata],
        regra_envio=[rule],
    )


def test_outbox_rows_are_written_once_with_unique_keys_and_gateway_codes(
    spark, rules, warehouse
):
    now = parse_datetime("2025-04-01 08:00")
    for _ in range(2):
        route_messages(spark, rules, warehouse.path, now=now)
    assert (
        len(set(collect_sorted_rows(warehouse.read(EMAIL_OUTBOX), "cd_chave")))
        == warehouse.read(EMAIL_OUTBOX).count()
        == 4
    )
    assert (
        collect_sorted_rows(
            warehouse.read(SMS_OUTBOX), "dt_registro", "nr_seq_envio", "cd_tipo_agenda"
        )
        == [(now, 1, 3)] * 2
    )
    assert (
        collect_sorted_rows(
            warehouse.read(WHATSAPP_OUTBOX), "nr_telefone", "nr_seq_processo"
        )
        == [("11900000000", 1)] * 2
    )


def test_successive_messages_can_be_queued_for_same_project(spark, rules, warehouse):
    for text in ("Primeiro", "Segundo"):
        queued_df = route_messages(
            spark, rules, warehouse.path, project=2, text=text, patient="7", record=8
        )
        assert (
            collect_sorted_rows(queued_df, "nr_seq_projeto", "ds_mensagem")
            == [(2, text)] * 4
        )
    assert (
        collect_sorted_rows(read_queued_messages(warehouse), "cd_pessoa", "nr_ficha")
        == [("7", 8)] * 8
    )


def test_unknown_project_raises_value_error(spark, rules):
    with pytest.raises(ValueError, match="Unknown project: 10"):
        route_messages(spark, rules, project=10)


def test_rule_tables_are_resolved_by_name_and_read_with_their_own_schemas(
    spark, extract, tmp_path, warehouse
):
    rule_tables = {
        "FONES": make_arrow_table(
            "NR_SEQUENCIA int, NR_CELULAR string", [(1, "11900000000"), (2, "")]
        ),
        "s%C3%B3%20email": make_arrow_table(
            "nr_sequencia bigint, ds_email string, other int", [(3, "a@x.test", 0)]
        ),
        "unused": make_arrow_table(
            "nr_sequencia bigint, ds_email string", [(4, "b@x.test")]
        ),
    }
    rules_dir = append_to_extract(str(tmp_path / "rules"), **rule_tables)
    table_names = ["fones", "Fones", "SÓ EMAIL", "../extract/cadastro", None]
    append_to_extract(
        extract,
        cadastro=[
            project(project_id, name) for project_id, name in enumerate(table_names)
        ],
    )
    collect_recipients(spark, extract, rules_dir, warehouse.path)
    assert collect_sorted_rows(
        collect_recipients(spark, extract, rules_dir, warehouse.path)
    ) == [
        (0, "CELULAR", 2, 0, 1),
        (1, "CELULAR", 2, 0, 1),
        (2, "EMAIL", 1, 1, 0),
        (3, "SEM_TABELA", 0, 0, 0),
        (4, "SEM_TABELA", 0, 0, 0),
    ]
    recipients = collect_sorted_rows(
        warehouse.read(RECIPIENTS), "nr_seq_regra", "ds_email", "nr_celular"
    )
    assert recipients == [
        (1, None, "11900000000"),
        (2, None, ""),
        (3, "a@x.test", None),
    ]


def test_projects_report_missing_table_when_rules_directory_is_absent(
    spark, extract, tmp_path
):
    summary_df = collect_recipients(
        spark,
        append_to_extract(extract, cadastro=[project(1, "fones")]),
        str(tmp_path / "nothing"),
    )
    assert collect_sorted_rows(summary_df) == [(1, "SEM_TABELA", 0, 0, 0)]


def test_next_daily_run_queues_only_reminders_new_to_the_window(
    spark, extract, warehouse
):
    appointments = [
        {
            "nr_sequencia": n,
            "cd_pessoa": "1",
            "ie_status_agenda": "N",
            "dt_agenda": parse_datetime(time),
            "cd_classificacao": 1,
        }
        for n, time in enumerate(
            ["2025-04-08 14:00", "2025-04-08 09:00", "2025-04-09 10:00"]
        )
    ]
    classification = {
        "nr_sequencia": 1,
        "nm_tabela": "CLASSIFICACAO",
        "nr_min_antecedencia": 15,
    }
    append_to_extract(extract, agenda_cliente=appointments, cadastro=[classification])
    append_to_extract(
        extract,
        pessoa=[
            {
                "cd_pessoa": "1",
                "ds_email": "A@x.test;a@x.test",
                "nr_celular": "(11) 90000-0000",
            }
        ],
    )
    for now in (parse_datetime("2025-04-01"), parse_datetime("2025-04-02")):
        appointment_reminders(spark, extract, warehouse.path, now)
    first_reminder = (
        parse_datetime("2025-04-01"),
        "Você tem atendimento em 08/04/2025 às 09:00, 14:00. Compareça até as 08:45.",
    )
    second_reminder = (
        parse_datetime("2025-04-02"),
        "Você tem atendimento em 09/04/2025 às 10:00. Compareça até as 09:45.",
    )
    assert (
        collect_sorted_rows(
            read_queued_messages(warehouse), "dt_registro", "ds_mensagem"
        )
        == [first_reminder] * 3 + [second_reminder] * 3
    )


def test_each_project_sends_from_its_own_rule_table_after_failed_run(
    spark, extract, tmp_path, warehouse, stop_before_commit
):
    rules_dir = append_to_extract(
        str(tmp_path / "rules"),
        Avisos=make_arrow_table(
            "nr_sequencia bigint, DS_EMAIL string, ds_titulo string",
            [(1, " a@x.test;;a@x.test", "T")],
        ),
        fones=make_arrow_table(
            "nr_sequencia bigint, nr_celular string, ds_titulo string",
            [(2, "119", "T"), (3, "", "T")],
        ),
        vazia=make_arrow_table("nr_sequencia bigint, ds_email string", []),
        nua=make_arrow_table("nr_sequencia bigint", [(4,)]),
    )
    append_to_extract(
        extract,
        cadastro=[
            project(*row)
            for row in enumerate(["AVISOS", "fones", "vazia", "nua", "outra", None])
        ],
    )
    stop_before_commit(SMS_OUTBOX)
    with pytest.raises(RuntimeError):
        send_by_rule_tables(spark, extract, rules_dir, warehouse.path)
    assert collect_sorted_rows(
        send_by_rule_tables(spark, extract, rules_dir, warehouse.path)
    ) == [
        *[(0, "ENFILEIRADO", 1, "EMAIL", "a@x.test", "T", None, "Aviso")] * 2,
        (1, "ENFILEIRADO", 2, "SMS", "119", None, None, "Aviso"),
        (1, "ENFILEIRADO", 2, "WHATSAPP", "119", None, None, "Aviso"),
        *(
            (n, f"SEM_{reason}", *[None] * 6)
            for n, reason in enumerate(["DESTINO", "COLUNA", "TABELA", "TABELA"], 2)
        ),
    ]
    urgent_df = send_by_rule_tables(
        spark, extract, rules_dir, warehouse.path, project=1, text="Urgente"
    )
    assert collect_sorted_rows(urgent_df, "ie_canal", "ds_mensagem") == [
        ("SMS", "Urgente"),
        ("WHATSAPP", "Urgente"),
    ]
    with pytest.raises(ValueError, match="Unknown project"):
        send_by_rule_tables(spark, extract, rules_dir, project=99)


def test_concurrent_runs_do_not_queue_duplicate_keys(spark, warehouse, monkeypatch):
    def make_reminders(*keys: str):
        return make_df(
            spark, "cd_chave string, ie_canal string", [(key, "SMS") for key in keys]
        )

    original_claim = warehouse_module.claim
    concurrent_writes = [lambda: warehouse.append(SMS_OUTBOX, make_reminders("a"))]

    def claim_after_concurrent_write(spark, version_path: str, marker: str) -> bool:
        if SMS_OUTBOX.name in version_path and concurrent_writes:
            concurrent_writes.pop()()
        return original_claim(spark, version_path, marker)

    monkeypatch.setattr(warehouse_module, "claim", claim_after_concurrent_write)
    queue_messages(warehouse, make_reminders("a", "b"), parse_datetime("2025-04-01"))
    assert collect_sorted_rows(warehouse.read(SMS_OUTBOX), "cd_chave") == [
        ("a",),
        ("b",),
    ]
