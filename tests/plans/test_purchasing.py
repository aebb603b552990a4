import pytest

from tests.support import (
    parse_datetime,
    make_change_row,
    append_to_extract,
    get_final_plan,
    collect_sorted_rows,
)
from wardflow.plans.purchasing import evaluations
from wardflow.plans.purchasing.alerts import (
    ALERT_EMAIL_QUEUE,
    ALERT_ORDER_LISTS,
    read_queued_alerts,
    rejected_brand_alerts,
)
from wardflow.plans.purchasing.evaluations import (
    BRAND_STATUS_HISTORY,
    brand_status_history,
)
from wardflow.plans.purchasing.pending import pending_orders_by_supplier


def make_evaluation_change(
    change_id: int, status: int, was: int = 1, brand: int = 1
) -> dict:
    before = {"nr_seq_status_aval": was, "cd_referencia": "R-9"}
    after = {"nr_seq_status_aval": status}
    return make_change_row(
        change_id,
        "MAT_MARCA",
        "UPDATE",
        before,
        after,
        nr_seq_marca=brand,
        cd_equipamento=2,
    )


@pytest.fixture
def purchases(extract):
    def make_item(
        order_id: int,
        line_number: int,
        header: dict | None,
        delivery_date: str = "2025-04-02",
    ) -> tuple:
        return (
            order_id,
            line_number,
            2,
            1,
            None,
            header,
            [parse_datetime(delivery_date)],
        )

    items = [
        make_item(9, 1, {}),
        make_item(10, 1, {}),
        make_item(10, 2, {}),
        make_item(11, 1, None),
    ]
    items += [
        make_item(12, 1, {"dt_baixa": parse_datetime("2025-03-01")}),
        make_item(13, 1, {}, "2025-04-01 23:59"),
    ]
    reference_rows = [
        {"nr_sequencia": 1, "nm_tabela": "MARCA", "ds_nome": "Acme"},
        {"nr_sequencia": 2, "nm_tabela": "EQUIPAMENTO", "ds_nome": "Bomba"},
    ]
    return append_to_extract(
        extract,
        oc_item=items,
        cadastro=reference_rows,
        log_alteracao=[make_evaluation_change(1, 2)],
    )


def test_alert_is_queued_once_with_expected_body(spark, purchases, warehouse):
    for now in (parse_datetime("2025-04-01 08:00"), parse_datetime("2025-04-01 09:00")):
        rejected_brand_alerts(
            spark, purchases, warehouse.path, now, recipient="a@x.test"
        )
    columns = "dt_registro", "ds_nome_remetente", "ds_email_destino", "ds_body_email"
    expected_body = (
        "\nPrezados!\n Foi REPROVADA a marca: Acme (referência: R-9)  do equipamento: 2 - Bomba\n"
        " Há no sistema as seguintes OC(s) pendentes de entrega, para deste equipamento: 10; 10; 9;  "
    )
    queued_alerts = collect_sorted_rows(read_queued_alerts(warehouse), *columns)
    assert queued_alerts == [
        (parse_datetime("2025-04-01 08:00"), "Remetente", "a@x.test", expected_body)
    ]


def test_orders_and_repeated_rejections_can_be_deduplicated(spark, purchases):
    append_to_extract(purchases, log_alteracao=[make_evaluation_change(2, 2, was=2)])
    alerts_df = rejected_brand_alerts(
        spark, purchases, distinct_orders=True, on_transition_only=True
    )
    assert collect_sorted_rows(alerts_df, "nr_alteracao", "qt_itens", "ds_pedidos") == [
        (1, 4, "10; 9;  ")
    ]


def test_late_arriving_change_splits_existing_period_after_failed_run(
    spark, tmp_path, warehouse, stop_before_commit
):
    on_time_changes = [
        make_evaluation_change(1, 1),
        make_evaluation_change(3, 1),
        make_evaluation_change(4, 3, brand=7),
    ]
    early_extract = append_to_extract(
        str(tmp_path / "early"), log_alteracao=on_time_changes
    )
    late_extract = append_to_extract(
        str(tmp_path / "late"), log_alteracao=[make_evaluation_change(2, 2)]
    )
    history_df = brand_status_history(spark, early_extract, warehouse.path)
    assert collect_sorted_rows(history_df, "nr_alteracao", "qt_alteracoes") == [
        (1, 2),
        (4, 1),
    ]
    stop_before_commit(BRAND_STATUS_HISTORY)
    with pytest.raises(RuntimeError):
        brand_status_history(spark, late_extract, warehouse.path)
    history_df = brand_status_history(spark, late_extract, warehouse.path)
    assert collect_sorted_rows(
        history_df, "nr_alteracao", "nr_seq_status_aval", "dt_fim"
    ) == [
        (1, 1, parse_datetime("2025-03-01 02:00")),
        (2, 2, parse_datetime("2025-03-01 03:00")),
        (3, 1, None),
        (4, 3, None),
    ]


def test_history_run_preserves_changes_from_concurrent_run(
    spark, tmp_path, warehouse, monkeypatch
):
    older_extract = append_to_extract(
        str(tmp_path / "older"), log_alteracao=[make_evaluation_change(1, 1)]
    )
    newer_extract = append_to_extract(
        str(tmp_path / "newer"), log_alteracao=[make_evaluation_change(2, 2)]
    )

    def build_periods_after_concurrent_run(changes_df):
        monkeypatch.undo()
        brand_status_history(spark, newer_extract, warehouse.path)
        return evaluations.status_periods(changes_df)

    monkeypatch.setattr(
        evaluations, "status_periods", build_periods_after_concurrent_run
    )
    history_df = brand_status_history(spark, older_extract, warehouse.path)
    assert collect_sorted_rows(history_df, "nr_alteracao", "nr_seq_status_aval") == [
        (1, 1),
        (2, 2),
    ]


def test_long_order_list_is_stored_once_in_chunks_and_not_shuffled_after_assembly(
    spark, purchases, warehouse, tiny_blocks, stop_before_commit
):
    items = [
        (order_id, 1, 2, 1, None, {}, [parse_datetime("2025-04-02")])
        for order_id in range(100, 400)
    ]
    append_to_extract(
        purchases,
        oc_item=items,
        log_alteracao=[make_evaluation_change(2, 2), make_evaluation_change(3, 2)],
    )
    stop_before_commit(ALERT_ORDER_LISTS)
    with pytest.raises(RuntimeError):
        rejected_brand_alerts(spark, purchases, warehouse.path)
    alerts_df = rejected_brand_alerts(spark, purchases, warehouse.path)
    full_order_list = "; ".join(map(str, range(399, 99, -1))) + "; 10; 10; 9;  "
    assert (
        collect_sorted_rows(alerts_df, "qt_itens", "ds_pedidos")
        == [(304, full_order_list)] * 3
    )
    chunk_lengths = [
        len(chunk)
        for (chunk,) in collect_sorted_rows(
            warehouse.read(ALERT_ORDER_LISTS), "ds_pedidos"
        )
    ]
    assert 3 * max(chunk_lengths) < sum(chunk_lengths) < len(full_order_list)
    assert "399; 398" not in str(warehouse.read(ALERT_EMAIL_QUEUE).collect())
    assert "Exchange" not in get_final_plan(alerts_df).partition("collect_list")[0]


def test_item_is_pending_when_order_is_open_and_any_duplicate_ships_after_cutoff(
    spark, extract
):
    early = parse_datetime("1998-06-01 23:59")
    late = parse_datetime("1998-06-02")
    items = [
        (9, 1, 1, 1, early),
        (9, 1, 1, 1, late),
        (9, 1, 1, 2, early),
        (10, 1, 1, 1, late),
        (11, 1, 1, 1, late),
    ]
    items += [(12, 2, 1, 1, late), (10, 3, 1, 2, late), (10, 1, 1, None, late)]
    orders = [(9, "O"), (10, None), (11, "F")]
    append_to_extract(
        extract,
        lineitem=items,
        orders=orders,
        part=[(1, "A"), (2, None)],
        supplier=[(1, "Fornecedor")],
    )
    assert collect_sorted_rows(pending_orders_by_supplier(spark, extract)) == [
        (1, None, "Fornecedor", 1, 1, None),
        (1, "A", "Fornecedor", 3, 0, "10; 9"),
    ]
