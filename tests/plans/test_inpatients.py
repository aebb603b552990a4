from tests.support import parse_datetime, append_to_extract, collect_sorted_rows
from wardflow.plans.inpatients.discharge import discharge_delay_causes
from wardflow.plans.inpatients.readmissions import readmissions_within_30_days
from wardflow.plans.inpatients.wards import daily_ward_census


def make_stay(
    encounter_id: int, admitted_at: str, discharged_at: str, **columns
) -> dict:
    return {
        "nr_ficha": encounter_id,
        "cd_pessoa": "1",
        "ie_tipo": "I",
        "dt_entrada": parse_datetime(admitted_at),
        "dt_alta": parse_datetime(discharged_at),
    } | columns


def test_readmission_window_includes_calendar_day_30_and_excludes_day_31(
    spark, extract
):
    stays = [
        make_stay(1, "2025-01-01 00:00", "2025-01-01 00:00"),
        make_stay(2, "2025-01-31 23:00", "2025-03-01 23:00"),
        make_stay(3, "2025-04-01 00:00", "2025-04-01 08:00"),
    ]
    readmissions_df = readmissions_within_30_days(
        spark, append_to_extract(extract, atendimento=stays)
    )
    assert collect_sorted_rows(
        readmissions_df, "nr_ficha", "qt_dias", "ie_reinternacao"
    ) == [(1, 30, "S"), (2, 31, "N"), (3, None, "N")]


def test_discharge_delay_is_attributed_to_last_outstanding_request(spark, extract):
    def make_request(item_type: str, completed_at: str) -> dict:
        return {
            "tp_item": item_type,
            "dt_solicitacao": parse_datetime("2025-03-01"),
            "dt_conclusao": parse_datetime(completed_at),
        }

    late_requests = [
        make_request("TRANSPORTE", "2025-03-02 09:00"),
        make_request("EXAME", "2025-03-02 11:00"),
    ]
    on_time_requests = [make_request("EXAME", "2025-03-02 08:00")]
    stays = [
        make_stay(
            1,
            "2025-03-01",
            "2025-03-02 12:30",
            dt_pedido_alta=parse_datetime("2025-03-02 08:00"),
            solicitacoes=late_requests,
        ),
        make_stay(
            2,
            "2025-03-01",
            "2025-03-02 09:00",
            dt_pedido_alta=parse_datetime("2025-03-02 08:00"),
            solicitacoes=on_time_requests,
        ),
    ]
    causes_df = discharge_delay_causes(
        spark, append_to_extract(extract, atendimento=stays)
    )
    assert collect_sorted_rows(causes_df, "tp_item", "qt_horas") == [
        (None, 1.0),
        ("EXAME", 4.5),
    ]


def test_census_counts_inpatients_per_ward_at_midnight(spark, extract):
    def make_encounter(
        encounter_id: int,
        admitted_at: str,
        discharged_at: str,
        *transfers: tuple,
        encounter_type: str = "I",
    ) -> dict:
        ward_entries = [
            {
                "ds_setor": ward,
                "dt_entrada_setor": parse_datetime(f"2025-03-{entered_at}"),
            }
            for ward, entered_at in transfers
        ]
        period = {
            "dt_entrada": parse_datetime(f"2025-03-{admitted_at}"),
            "dt_alta": parse_datetime(f"2025-03-{discharged_at}"),
        }
        return {
            "nr_ficha": encounter_id,
            "ie_tipo": encounter_type,
            "movimentos": ward_entries,
        } | period

    encounters = [
        make_encounter(
            1,
            "01",
            "04",
            ("UTI", "03"),
            ("A", "01 10:00"),
            ("B", "01 10:00"),
            (None, "01 11:00"),
        ),
        make_encounter(2, "02 23:59", "03 00:01", ("UTI", "02 23:59")),
        make_encounter(3, "02 00:01", "02 23:59", ("A", "02 00:01")),
        make_encounter(4, "01", "04", ("A", "01"), encounter_type="i"),
    ]
    census = collect_sorted_rows(
        daily_ward_census(spark, append_to_extract(extract, atendimento=encounters))
    )
    assert [(census_date.day, ward, count) for census_date, ward, count in census] == [
        (1, None, 1),
        (2, "B", 1),
        (3, "UTI", 2),
    ]
