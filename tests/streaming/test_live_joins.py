"""Tests for streaming joins whose lookup tables also receive new rows. All patients, IDs and orders are synthetic."""

import time
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql.functions import spark_partition_id

from tests.support import (
    parse_datetime,
    make_change_row,
    append_to_extract,
    make_df,
    collect_sorted_rows,
)
from wardflow.plans.purchasing.alerts import (
    ALERT_EMAIL_QUEUE,
    read_queued_alerts,
    get_rejections,
)
from wardflow.streaming.purchasing import (
    join_pending_at_rejection,
    stream_alerts_on_live_orders,
)
from wardflow.streaming.registration import (
    BOOKING_STATES,
    read_released_bookings,
    stream_bookings_awaiting_registration,
)
from wardflow.streaming.runner import StreamTrigger

BRAND_EQUIPMENT_KEY = {"nr_seq_marca": 5, "cd_equipamento": 6}
LOOKUP_ROWS = [
    {"nr_sequencia": 5, "nm_tabela": "MARCA", "ds_nome": "Alfa"},
    {"nr_sequencia": 6, "nm_tabela": "EQUIPAMENTO", "ds_nome": "Bomba"},
]


def make_rejection_change(change_id: int, changed_at: str) -> dict:
    images = {"cd_referencia": "R1"}, {"nr_seq_status_aval": 2}
    return make_change_row(
        change_id,
        "MAT_MARCA",
        "UPDATE",
        *images,
        dt_alteracao=parse_datetime(changed_at),
        **BRAND_EQUIPMENT_KEY,
    )


def make_order_item(
    order_id: int,
    placed: str = "2025-01-01",
    closed: str | None = None,
    due: str = "2025-06-01",
) -> dict:
    header = {
        "dt_pedido": parse_datetime(placed),
        "dt_baixa": closed and parse_datetime(closed),
    }
    return {
        "nr_pedido": order_id,
        "nr_item_oci": 1,
        "pedido": header,
        "dt_prevista_entrega": [parse_datetime(due)],
        **BRAND_EQUIPMENT_KEY,
    }


def make_booking(
    sequence_number: int, slot_id: int, client_id: int | None, **columns
) -> dict:
    return {
        "nr_sequencia": sequence_number,
        "id_age_consulta_hor": slot_id,
        "cd_cliente": client_id,
    } | columns


def test_late_order_item_creates_or_updates_alert_after_restart(
    spark, extract, warehouse
):
    def run_and_collect_alerts() -> list[tuple]:
        return collect_sorted_rows(
            stream_alerts_on_live_orders(spark, extract, warehouse.path),
            "nr_alteracao",
            "ds_pedidos",
        )

    noon = "2025-03-01 12:00"
    non_pending_items = [
        make_order_item(1, "2025-02-05", closed=noon),
        make_order_item(2, "2025-02-05", due="2025-03-01 23:00"),
    ]
    changes = [make_rejection_change(1, "2025-02-01"), make_rejection_change(2, noon)]
    append_to_extract(
        extract,
        cadastro=LOOKUP_ROWS,
        log_alteracao=changes,
        oc_item=[*non_pending_items, make_order_item(9, noon)],
    )
    assert run_and_collect_alerts() == [(2, "9 ")]
    append_to_extract(
        extract,
        log_alteracao=changes,
        oc_item=[
            make_order_item(9, noon),
            make_order_item(10),
            make_order_item(11) | {"pedido": None},
        ],
    )
    assert run_and_collect_alerts() == [(1, "10;  "), (2, "10; 9;  ")]
    assert collect_sorted_rows(
        read_queued_alerts(warehouse),
        "nr_alteracao",
        "qt_itens",
        "ds_titulo",
        "ds_body_email",
    )[1] == (
        2,
        3,
        "Alerta: MARCA REPROVADA!",
        "\nPrezados!\n Foi REPROVADA a marca: Alfa (referência: R1)  do equipamento: 6 - Bomba"
        "\n Há no sistema as seguintes OC(s) pendentes de entrega, para deste equipamento: 10; 9;  ",
    )


def test_order_arriving_mid_stream_is_included_in_next_alert(spark, extract, warehouse):
    def wait_for_alerts(expected: list[tuple]) -> None:
        deadline = time.monotonic() + 180
        previous_labels = []
        while previous_labels == (labels := warehouse.labels(ALERT_EMAIL_QUEUE)) or (
            collect_sorted_rows(
                read_queued_alerts(warehouse), "nr_alteracao", "ds_pedidos"
            )
            != expected
        ):
            assert time.monotonic() < deadline and not stream_future.done()
            previous_labels = labels
            time.sleep(0.2)

    append_to_extract(
        extract,
        cadastro=LOOKUP_ROWS,
        log_alteracao=[make_rejection_change(1, "2025-02-01")],
        oc_item=[make_order_item(7)],
    )
    with ThreadPoolExecutor(1) as pool:
        stream_future = pool.submit(
            stream_alerts_on_live_orders,
            spark,
            extract,
            warehouse.path,
            pace=StreamTrigger("1 second"),
        )
        try:
            wait_for_alerts([(1, "7 ")])
            append_to_extract(
                extract,
                oc_item=[make_order_item(8, "2025-02-15")],
                log_alteracao=[make_rejection_change(2, "2025-03-01")],
            )
            wait_for_alerts([(1, "7 "), (2, "8; 7 ")])
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()


def test_skewed_join_key_is_spread_across_partitions(spark, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    rejections_df = get_rejections(
        make_df(spark, "log_alteracao", [make_rejection_change(1, "2025-02-01")] * 3)
    )
    joined_df = join_pending_at_rejection(
        rejections_df,
        make_df(
            spark, "oc_item", [make_order_item(order_id) for order_id in range(2000)]
        ),
    )
    partition_sizes = [
        size for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 2000 and max(partition_sizes) < 1000


def test_registrations_new_versions_and_cancellations_update_pending_bookings(
    spark, extract, warehouse
):
    def run_and_collect_pending() -> list[tuple]:
        return collect_sorted_rows(
            stream_bookings_awaiting_registration(spark, extract, warehouse.path)
        )

    def collect_released() -> list[tuple]:
        return collect_sorted_rows(
            read_released_bookings(warehouse),
            "id_age_consulta_hor",
            "nr_sequencia",
            "cd_pessoa",
        )

    staged_bookings = [
        make_booking(1, 10, 70, nr_cns=700, dt_agenda="09/05/2025"),
        make_booking(
            2, 11, 70, cpf="123.456.789-00", nm_cliente=" Ana ", dt_agenda="31/02/2025"
        ),
        make_booking(3, 12, None, nr_cns=0),
        make_booking(4, 13, 71, nr_cns=800),
        make_booking(5, 14, 72),
    ]
    patients = [{"cd_pessoa": "8", "nr_cns": 800}, {"cd_pessoa": "0", "nr_cns": 0}]
    append_to_extract(
        extract,
        tbl_agendamento_consulta=staged_bookings,
        tbl_cancel_consulta=[make_booking(1, 15, None)],
        pessoa=patients,
    )
    assert run_and_collect_pending() == [
        (None, 1, 3, None, 0, None, None),
        (
            70,
            2,
            2,
            " Ana ",
            None,
            "123.456.789-00",
            parse_datetime("2025-05-09").date(),
        ),
        (72, 1, 5, None, None, None, None),
    ]
    assert collect_released() == [(13, 4, "8")]

    append_to_extract(
        extract, pessoa=[{"cd_pessoa": "7", "nr_cns": 700, "cpf": "12345678900"}]
    )
    assert [row[0] for row in run_and_collect_pending()] == [None, 72]
    assert collect_sorted_rows(
        warehouse.read(BOOKING_STATES).filter("nr_lote = 1"), "id_age_consulta_hor"
    ) == [(10,), (11,)]

    booking_updates = [
        make_booking(6, 13, 71, nr_cns=801),
        make_booking(7, 14, 71),
        make_booking(8, 15, 73),
        make_booking(0, 10, 74),
    ]
    append_to_extract(
        extract,
        tbl_agendamento_consulta=booking_updates,
        tbl_cancel_consulta=[make_booking(2, 12, None)],
    )
    assert run_and_collect_pending() == [(71, 2, 7, None, None, None, None)]
    assert collect_released() == [(10, 1, "7"), (11, 2, "7")]
