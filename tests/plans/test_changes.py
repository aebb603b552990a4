from datetime import date

import pytest

from tests.support import (
    parse_datetime,
    make_change_row,
    append_to_extract,
    collect_sorted_rows,
)
from wardflow.plans.changes import blood, feed, guards, persons, phones
from wardflow.plans.changes.deaths import SCHEDULE, register_deaths
from wardflow.plans.changes.field_rules import (
    RULE_COMPLIANT_CHANGES,
    FieldRule,
    guard_fields_by_rules,
)
from wardflow.plans.identity.register import PATIENTS
from wardflow.sources.warehouse import Warehouse

# All patients, users and phone numbers in this file are synthetic test data.

LOOKUP_ROWS = [
    {"nr_sequencia": 1, "nm_tabela": "SEXO", "ds_nome": "M"},
    {"nr_sequencia": 2, "nm_tabela": "SEXO", "ds_nome": "F"},
    {"nr_sequencia": 3, "nm_tabela": "PERMISSAO_OBITO", "ds_nome": "ana"},
]


def test_compacted_feed_keeps_before_and_after_images(spark, extract, warehouse):
    update = make_change_row(
        2, "LAUDO", "UPDATE", {"ds_laudo": "a"}, {"ds_laudo": "b"}, nr_seq_registro=1
    )
    append_to_extract(
        extract,
        log_alteracao=[
            update,
            update,
            make_change_row(1, "LAUDO", "INSERT", nr_seq_registro=1),
        ],
    )
    feed.latest_change_per_row(spark, extract, warehouse.path)
    compacted_df = warehouse.read(feed.COMPACTED_FEED)
    assert collect_sorted_rows(
        compacted_df,
        "antes.ds_laudo",
        "depois.ds_laudo",
        "qt_alteracoes",
        "qt_entregas",
    ) == [("a", "b", 2, 3)]


def test_protected_table_is_insert_only(spark, extract, warehouse):
    changes = [
        make_change_row(1, "LAUDO", "INSERT", after={"ds_laudo": "assinado"}),
        make_change_row(2, "LAUDO", "DELETE", nm_usuario="bia"),
        make_change_row(3, "PESSOA", "DELETE"),
    ]
    append_to_extract(extract, log_alteracao=changes * 2)
    for _ in range(2):
        guards.guard_immutable_rows(spark, extract, warehouse.path)
    assert collect_sorted_rows(
        warehouse.read(guards.PROTECTED_ROWS), "nr_alteracao", "ds_laudo"
    ) == [(1, "assinado")]
    assert collect_sorted_rows(
        warehouse.read(guards.REJECTED_CHANGES),
        "nr_alteracao",
        "nm_usuario",
        "ds_mensagem",
    ) == [(2, "bia", "Registros de LAUDO não podem ser alterados nem excluídos.")]


def test_rejection_message_lists_allowed_values(spark, extract, warehouse):
    changes = [
        make_change_row(change_id, "PESSOA", "UPDATE", after={"ie_sexo": sex})
        for change_id, sex in enumerate("Ff")
    ]
    append_to_extract(extract, log_alteracao=changes * 2, cadastro=LOOKUP_ROWS)
    guards.validate_allowed_values(spark, extract, warehouse.path)
    assert collect_sorted_rows(
        warehouse.read(guards.VALID_PERSON_CHANGES), "nr_alteracao"
    ) == [(0,)]
    assert collect_sorted_rows(
        warehouse.read(guards.REJECTED_CHANGES), "ds_mensagem"
    ) == [("Valor 'f' inválido. Informe um destes valores: F, M.",)]


def test_empty_lookup_table_rejects_all_values(spark, extract):
    append_to_extract(
        extract,
        log_alteracao=[make_change_row(1, "PESSOA", "INSERT", after={"ie_sexo": "F"})],
        cadastro=[],
    )
    assert collect_sorted_rows(
        guards.validate_allowed_values(spark, extract), "ie_aceito", "ds_permitidos"
    ) == [("N", "")]


def test_creates_follow_ups_only_for_accepted_deaths(spark, extract, warehouse):
    def make_death_change(change_id: int, user: str) -> dict:
        return make_change_row(
            change_id,
            "PESSOA",
            "UPDATE",
            {},
            {"dt_obito": parse_datetime("2025-03-01")},
            cd_pessoa="1",
            nm_usuario=user,
        )

    encounter = {
        "nr_ficha": 1,
        "cd_pessoa": "1",
        "dt_entrada": parse_datetime("2025-03-01 01:00"),
        "dt_alta": parse_datetime("2025-03-01 02:00"),
    }
    deaths = [
        make_death_change(1, "bia"),
        make_death_change(2, "ana"),
        make_death_change(3, "bia"),
    ]
    append_to_extract(
        extract, log_alteracao=deaths * 2, atendimento=[encounter], cadastro=LOOKUP_ROWS
    )
    guards.validate_death_date(spark, extract, warehouse.path)
    assert collect_sorted_rows(
        warehouse.read(guards.DEATH_FOLLOW_UPS), "nr_alteracao", "dt_obito"
    ) == [(2, parse_datetime("2025-03-01"))]
    rejected_df = warehouse.read(guards.REJECTED_CHANGES).filter(
        "ds_mensagem like 'Óbito não registrado%'"
    )
    assert collect_sorted_rows(rejected_df, "nr_alteracao", "ds_motivo") == [
        (1, "FICHA_ABERTA"),
        (3, "SEM_PERMISSAO"),
    ]


def test_late_changes_do_not_overwrite_newer_data_or_restore_deleted_patients(
    spark, tmp_path, warehouse
):
    def apply_batch(batch_name: str, *changes: tuple) -> list:
        rows = [
            make_change_row(
                change_id,
                "PESSOA",
                operation,
                after={"ie_sexo": sex},
                cd_pessoa=patient_id,
            )
            for change_id, operation, patient_id, sex in changes
        ]
        patients = [
            {"cd_pessoa": "1", "nm_pessoa": "Ana", "cpf": "1"},
            {"cd_pessoa": "2", "nm_pessoa": "Bia"},
        ]
        extract = append_to_extract(
            str(tmp_path / batch_name),
            log_alteracao=rows,
            pessoa=patients,
            cadastro=LOOKUP_ROWS,
        )
        result_df = persons.apply_person_changes(spark, extract, warehouse.path)
        return collect_sorted_rows(result_df, "cd_pessoa", "nm_pessoa", "ie_sexo")

    first_batch = (
        (5, "UPDATE", "1", "F"),
        (6, "DELETE", "2", None),
        (7, "UPDATE", "1", "?"),
    )
    assert (
        apply_batch("first", *first_batch)
        == apply_batch("again", *first_batch)
        == [("1", "Ana", "F")]
    )
    assert apply_batch("late", (3, "UPDATE", "1", "M"), (4, "UPDATE", "2", "M")) == [
        ("1", "Ana", "F")
    ]
    assert apply_batch("newer", (8, "INSERT", "2", "F")) == [
        ("1", "Ana", "F"),
        ("2", "Bia", "F"),
    ]
    assert collect_sorted_rows(warehouse.read(PATIENTS), "cd_pessoa", "cpf") == [
        ("1", "1"),
        ("2", None),
    ]
    assert collect_sorted_rows(
        warehouse.read(guards.REJECTED_CHANGES), "nr_alteracao"
    ) == [(7,)]


def test_phone_load_writes_contacts_history_and_error_log(spark, extract, warehouse):
    phone_numbers = ["(11) 3333-4444", "+55 21 98888-7777", "ligar à noite"]
    changes = [
        make_change_row(
            change_id, "PESSOA", "UPDATE", after={"nr_celular": phone}, cd_pessoa="1"
        )
        for change_id, phone in enumerate(phone_numbers)
    ]
    append_to_extract(extract, log_alteracao=changes, pessoa=[{"cd_pessoa": "1"}])
    for _ in range(2):
        phones.clean_and_load_phones(spark, extract, warehouse.path)
    assert collect_sorted_rows(warehouse.read(phones.CONTACTS)) == [
        ("1", 1, "21", "988887777")
    ]
    assert collect_sorted_rows(warehouse.read(phones.CONTACT_HISTORY), "nr_ddd") == [
        ("11",),
        ("21",),
    ]
    assert collect_sorted_rows(
        warehouse.read(phones.PHONE_ERRORS), "nr_celular", "ds_erro"
    ) == [("ligar à noite", "FORMATO")]


def test_blood_units_are_loaded_and_logged_once(spark, extract, warehouse):
    def make_unit_change(change_id: int, component: str) -> dict:
        after_image = {"ds_hemocomponente": component, "qt_volume": "250 mL"}
        return make_change_row(
            change_id,
            "HEMOCOMPONENTE",
            "INSERT",
            after=after_image,
            nr_seq_registro=change_id,
        )

    first_run_at = parse_datetime("2025-04-01")
    second_run_at = parse_datetime("2025-04-02")
    append_to_extract(
        extract,
        log_alteracao=[
            make_unit_change(1, "Plaquetas"),
            make_unit_change(2, "Hemácias"),
        ],
    )
    blood.load_blood_components(spark, extract, warehouse.path, first_run_at)
    append_to_extract(
        extract,
        log_alteracao=[
            make_unit_change(1, "Plaquetas"),
            make_unit_change(3, "hemacias"),
        ],
    )
    blood.load_blood_components(spark, extract, warehouse.path, second_run_at)
    loaded_rows = collect_sorted_rows(
        warehouse.read(blood.BLOOD_COMPONENTS), "ds_tipo", "qt_volume_ml"
    )
    assert loaded_rows == [("HEMACIA", 250), ("PLAQUETA", 250)]
    log_rows = collect_sorted_rows(
        warehouse.read(blood.BLOOD_LOAD_LOG), "nr_alteracao", "ds_erro", "dt_log"
    )
    assert log_rows == [
        (1, None, first_run_at),
        (2, "TIPO", first_run_at),
        (3, None, second_run_at),
    ]


def test_component_rule_is_callable_from_sql(spark):
    blood.register_component_rule(spark)
    values_clause = "values (1, 'hemacia'), (2, 'Hemácia'), (3, null) as texts(n, text)"
    flags_df = spark.sql(f"select n, is_loadable_component(text) from {values_clause}")
    assert collect_sorted_rows(flags_df) == [(1, "S"), (2, "N"), (3, "N")]


def test_register_deaths_replays_changes_in_order_and_cancels_future_appointments(
    spark, extract, warehouse, stop_before_commit
):
    first_date = parse_datetime("2025-02-01")
    second_date = parse_datetime("2025-02-02")

    def make_death_change(
        change_id: int, patient_id: str, old_date, new_date, user: str | None
    ) -> dict:
        return make_change_row(
            change_id,
            "PESSOA",
            "UPDATE",
            {"dt_obito": old_date},
            {"dt_obito": new_date},
            cd_pessoa=patient_id,
            nm_usuario=user,
        )

    corrected = [
        make_death_change(2, "1", first_date, second_date, None),
        *[make_death_change(1, "1", None, first_date, "ana")] * 2,
    ]
    unauthorized = [
        make_death_change(3, "2", None, first_date, "ANA"),
        make_death_change(4, "2", first_date, second_date, "bia"),
    ]
    reverted = [
        make_death_change(5, "3", first_date, None, None),
        make_death_change(6, "3", None, second_date, "bia"),
    ]
    inpatient_change = make_death_change(7, "4", None, first_date, "ana")
    unknown_patient_change = make_death_change(8, "99", None, first_date, "ana")
    appointments = [
        ("1", "2025-04-01 12:00", None),
        ("1", "2025-04-01 11:59", "N"),
        ("1", "2025-04-09", "C"),
    ]
    append_to_extract(
        extract,
        log_alteracao=[
            *corrected,
            *unauthorized,
            *reverted,
            inpatient_change,
            unknown_patient_change,
        ],
        pessoa=[
            {
                "cd_pessoa": patient_id,
                "nm_pessoa": "N",
                "dt_obito": first_date if patient_id in "35" else None,
            }
            for patient_id in "12345"
        ],
        atendimento=[
            {
                "nr_ficha": 1,
                "cd_pessoa": "4",
                "dt_entrada": parse_datetime("2025-03-01 07:00"),
            }
        ],
        cadastro=[
            {"nr_sequencia": 1, "nm_tabela": "PERMISSAO_OBITO", "ds_nome": "ana"}
        ],
        agenda_cliente=[
            {
                "nr_sequencia": appointment_id,
                "cd_pessoa": patient_id,
                "dt_agenda": parse_datetime(time),
                "ie_status_agenda": status,
            }
            for appointment_id, (patient_id, time, status) in enumerate(
                [*appointments, ("3", "2025-04-09", "N"), ("5", "2025-04-09", "c")]
            )
        ],
    )
    stop_before_commit(SCHEDULE)
    with pytest.raises(RuntimeError):
        register_deaths(spark, extract, warehouse.path)
    expected = [
        ("1", second_date, 2, 0, 1),
        ("2", None, None, 2, 0),
        ("3", None, 5, 1, 0),
        ("4", None, None, 1, 0),
    ]
    expected.append(("5", first_date, None, 0, 1))
    assert (
        collect_sorted_rows(register_deaths(spark, extract, warehouse.path)) == expected
    )
    assert collect_sorted_rows(
        warehouse.read(PATIENTS), "cd_pessoa", "dt_obito", "nm_pessoa"
    ) == [(*row[:2], "N") for row in expected]
    assert collect_sorted_rows(
        warehouse.read(guards.DEATH_FOLLOW_UPS), "nr_alteracao"
    ) == [(1,)]
    assert collect_sorted_rows(
        warehouse.read(guards.REJECTED_CHANGES), "nr_alteracao"
    ) == [(3,), (4,), (6,), (7,)]
    assert collect_sorted_rows(
        warehouse.read(SCHEDULE), "nr_sequencia", "ie_status_agenda"
    ) == list(enumerate("CNCNC"))


def test_late_change_retracts_superseded_decisions(spark, extract, warehouse, tmp_path):
    def make_death_change(change_id: int, patient_id: str, user: str) -> dict:
        after_image = {"dt_obito": parse_datetime(f"2025-02-{change_id:02}")}
        return make_change_row(
            change_id,
            "PESSOA",
            "UPDATE",
            {},
            after_image,
            cd_pessoa=patient_id,
            nm_usuario=user,
        )

    def run_and_collect(target: Warehouse) -> list[list[tuple]]:
        register_deaths(spark, extract, target.path)
        return [
            collect_sorted_rows(target.read(table))
            for table in (guards.REJECTED_CHANGES, guards.DEATH_FOLLOW_UPS)
        ]

    append_to_extract(
        extract,
        log_alteracao=[
            make_death_change(5, "1", "bia"),
            make_death_change(7, "2", "ana"),
            make_death_change(8, "3", "bia"),
        ],
        pessoa=[{"cd_pessoa": patient_id} for patient_id in "123"],
        cadastro=[
            {"nr_sequencia": 1, "nm_tabela": "PERMISSAO_OBITO", "ds_nome": "ana"}
        ],
        atendimento=[],
        agenda_cliente=[],
    )
    assert [[row[0] for row in rows] for rows in run_and_collect(warehouse)] == [
        [5, 8],
        [7],
    ]
    append_to_extract(
        extract,
        log_alteracao=[
            make_death_change(4, "1", "ana"),
            make_death_change(6, "2", "ana"),
        ],
    )
    out_of_order_results = run_and_collect(warehouse)
    assert [[row[0] for row in rows] for rows in out_of_order_results] == [[8], [4, 6]]
    assert out_of_order_results == run_and_collect(
        Warehouse(spark, str(tmp_path / "in-order"))
    )


def test_custom_terms_determine_loadable_components(spark, extract):
    changes = [
        make_change_row(
            change_id,
            "HEMOCOMPONENTE",
            "INSERT",
            after={"ds_hemocomponente": component, "qt_volume": "9"},
            nr_seq_registro=1,
        )
        for change_id, component in enumerate(
            ["Plasma fresco", "Plaquetas", "d'água\\"]
        )
    ]
    append_to_extract(extract, log_alteracao=changes)
    terms = ["plasma", "'ÁGUA\\"]
    classified_rows = collect_sorted_rows(
        blood.classify_blood_components(spark, extract, terms),
        "ds_hemocomponente",
        "ie_valido",
    )
    assert classified_rows == [
        ("Plaquetas", "N"),
        ("Plasma fresco", "S"),
        ("d'água\\", "S"),
    ]
    log_df = blood.load_blood_components(spark, extract, terms=terms)
    assert collect_sorted_rows(log_df, "nr_alteracao", "ds_erro") == [
        (0, None),
        (1, "TIPO"),
        (2, None),
    ]


def test_rejection_lists_every_invalid_field(spark, extract, warehouse):
    changes = [
        make_change_row(
            1, "MAT_MARCA", "INSERT", after={"cd_referencia": "R1"}, nr_seq_marca=5
        ),
        *[
            make_change_row(
                2, "MAT_MARCA", "UPDATE", after={"cd_referencia": "r1"}, nr_seq_marca=6
            )
        ]
        * 2,
        make_change_row(3, "MAT_MARCA", "DELETE"),
        make_change_row(4, "LAUDO", "INSERT"),
    ]
    lookup_rows = [
        {"nr_sequencia": 5, "nm_tabela": "MARCA"},
        {"nr_sequencia": 6, "nm_tabela": "SETOR"},
    ]
    append_to_extract(extract, log_alteracao=changes, cadastro=lookup_rows)
    rules = [
        "MAT_MARCA.nr_seq_marca=@MARCA.nr_sequencia",
        FieldRule("MAT_MARCA", "cd_referencia", ("R1", "R2", "R1")),
    ]
    for _ in range(2):
        decisions_df = guard_fields_by_rules(spark, extract, warehouse.path, rules * 2)
    assert collect_sorted_rows(decisions_df.drop("nm_tabela")) == [
        (1, "S", None),
        (2, "N", "cd_referencia,nr_seq_marca"),
        (3, "S", None),
        (4, "S", None),
    ]
    assert collect_sorted_rows(
        warehouse.read(RULE_COMPLIANT_CHANGES), "nr_alteracao"
    ) == [(1,), (3,), (4,)]
    ((message,),) = collect_sorted_rows(
        warehouse.read(guards.REJECTED_CHANGES), "ds_mensagem"
    )
    assert message == (
        "Alteração recusada. Campo cd_referencia: valor 'r1' inválido. Informe um destes valores: R1, R2."
        " Campo nr_seq_marca: valor '6' inválido. Informe um valor do cadastro MARCA."
    )
    assert (
        collect_sorted_rows(
            guard_fields_by_rules(spark, extract, rules=[]), "ie_aceito"
        )
        == [("S",)] * 4
    )


@pytest.mark.parametrize(
    "rule", ["PESSOA.altura=1", "PESSOA.ie_sexo", "PESSOA.ie_sexo=@SEXO"]
)
def test_malformed_rule_or_unknown_field_raises_value_error(spark, extract, rule):
    with pytest.raises(ValueError):
        guard_fields_by_rules(spark, extract, rules=[rule])


def test_daily_stock_uses_highest_change_id_per_unit_as_of_each_day(spark, extract):
    def make_unit_change(
        change_id: int,
        unit_id: int,
        changed_at: str,
        component: str | None,
        reservation_id: int | None = None,
    ) -> dict:
        after_image = component and {
            "ds_hemocomponente": component,
            "nr_seq_reserva": reservation_id,
        }
        operation = "UPDATE" if component else "DELETE"
        return make_change_row(
            change_id,
            "HEMOCOMPONENTE",
            operation,
            after=after_image,
            nr_seq_registro=unit_id,
            dt_alteracao=parse_datetime(changed_at),
        )

    changes = [
        make_unit_change(1, 1, "2024-12-01", "plaquetas"),
        make_unit_change(2, 1, "2025-01-02 23:59", "plaquetas", 7),
    ]
    changes += [
        make_unit_change(3, 1, "2025-01-03", None),
        make_unit_change(5, 2, "2025-01-02", "Hemacia"),
        make_unit_change(4, 2, "2025-01-03", None),
    ]
    append_to_extract(
        extract,
        log_alteracao=[
            *changes,
            changes[0],
            make_unit_change(6, 3, "2025-01-01", "Hemácia"),
        ],
    )
    stock = collect_sorted_rows(
        blood.blood_stock_by_day(spark, extract, last_day=date(2025, 1, 3))
    )
    assert [(day.day, *rest) for day, *rest in stock] == [
        (1, "HEMACIA", 0, 0),
        (1, "PLAQUETA", 1, 0),
        (2, "HEMACIA", 1, 0),
        (2, "PLAQUETA", 1, 1),
        (3, "HEMACIA", 1, 0),
        (3, "PLAQUETA", 0, 0),
    ]


def test_change_feed_gaps_detects_missing_updates_deletes_and_inserts(spark, extract):
    steps = [
        ("UPDATE", "a", "b"),
        ("UPDATE", "b", "c"),
        ("UPDATE", "x", "d"),
        ("INSERT", None, "e"),
    ]
    steps += [
        ("DELETE", "e", None),
        ("UPDATE", "f", "g"),
        ("DELETE", "g", None),
        ("INSERT", None, "h"),
    ]
    changes = [
        make_change_row(
            change_id,
            "LAUDO",
            operation,
            old and {"ds_laudo": old},
            new and {"ds_laudo": new},
            nr_seq_registro=1,
        )
        for change_id, (operation, old, new) in enumerate(steps, 1)
    ]
    assert collect_sorted_rows(
        feed.change_feed_gaps(
            spark,
            append_to_extract(extract, log_alteracao=[*reversed(changes), changes[1]]),
        )
    ) == [
        (3, "LAUDO", 2, "ALTERACAO_PERDIDA"),
        (4, "LAUDO", 3, "EXCLUSAO_PERDIDA"),
        (6, "LAUDO", 5, "INSERCAO_PERDIDA"),
    ]
