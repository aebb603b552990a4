from itertools import islice, product

import pytest

from tests.support import (
    parse_datetime,
    append_to_extract,
    make_df,
    make_received_message,
    collect_sorted_rows,
    sample_extract_path,
    make_sent_message,
)
from wardflow.plans.chat.confirmations import confirmation_outcomes
from wardflow.plans.chat.conversations import conversation_sessions
from wardflow.plans.chat.history import (
    ALL_HISTORIES,
    PHONE_HISTORY,
    message_history,
    message_history_all_phones,
)
from wardflow.plans.chat.quality import message_log_quality
from wardflow.plans.chat.received import MALFORMED_DOCUMENTS, flatten_received_messages
from wardflow.plans.chat.topics import (
    NUM_TOPICS,
    assign_topics,
    message_topics,
    extract_typed_messages,
)
from wardflow.sources.extract import read_table
from wardflow.streaming.chat import stream_hourly_message_volume

# All chat messages and phone numbers in this file are synthetic test data.


def test_phone_history_is_overwritten_and_ordered_by_log_time(
    spark, extract, warehouse
):
    log = [
        make_received_message(1, "2025-03-02", "111", text={"body": "vou sim"}),
        make_sent_message(2, "2025-03-01", "111", request=5),
        make_received_message(3, "2025-03-01", "222", text={"body": "outro"}),
    ]
    append_to_extract(extract, tbl_whatsapp_log=log)
    history = message_history(spark, extract, warehouse.path, phone="111").collect()
    assert [row.ds_mensagem for row in history] == [
        "Confirmação do atendimento",
        "vou sim",
    ]
    message_history(spark, extract, warehouse.path, phone="222")
    assert collect_sorted_rows(warehouse.read(PHONE_HISTORY), "nr_sequencia") == [(3,)]


@pytest.mark.parametrize("phone", ["", "55%", "(11) 9"])
def test_rejects_non_numeric_phone(spark, extract, phone):
    with pytest.raises(ValueError):
        message_history(spark, extract, phone=phone)


def test_full_history_rebuild_can_be_retried_after_failure(
    spark, extract, warehouse, stop_before_commit
):
    append_to_extract(
        extract,
        tbl_whatsapp_log=[
            make_received_message(1, "2025-03-02"),
            make_received_message(2, "2025-03-01"),
        ],
    )
    stop_before_commit(ALL_HISTORIES)
    with pytest.raises(RuntimeError):
        message_history_all_phones(spark, extract, warehouse.path)
    histories_df = message_history_all_phones(spark, extract, warehouse.path)
    assert collect_sorted_rows(histories_df, "nr_sequencia", "nr_ordem") == [
        (1, 2),
        (2, 1),
    ]


def test_malformed_documents_are_quarantined_once(spark, extract, warehouse):
    truncated_row = (2, '{"entry": [{"chan', parse_datetime("2025-03-01"), "R", None)
    append_to_extract(
        extract,
        tbl_whatsapp_log=[
            make_received_message(1, "2025-03-01"),
            truncated_row,
            (3, "{}", None, "R", None),
        ],
    )
    for _ in range(2):
        assert collect_sorted_rows(
            flatten_received_messages(spark, extract, warehouse.path), "id_mensagem"
        ) == [("in.1",)]
    assert collect_sorted_rows(
        warehouse.read(MALFORMED_DOCUMENTS), "nr_sequencia", "ds_json"
    ) == [truncated_row[:2]]


def test_gap_equal_to_timeout_does_not_end_session(spark, extract):
    log = [
        make_sent_message(1, "2025-03-01 08:05"),
        make_received_message(2, "2025-03-01 08:10"),
        make_received_message(3, "2025-03-01 08:40"),
        make_sent_message(4, "2025-03-01 09:10"),
        make_received_message(5, "2025-03-01 09:40:00.000001"),
    ]
    sessions_df = conversation_sessions(
        spark, append_to_extract(extract, tbl_whatsapp_log=log)
    )
    assert collect_sorted_rows(
        sessions_df, "qt_recebidas", "qt_enviadas", "qt_seg_resposta"
    ) == [(1, 0, None), (2, 2, 3600)]


def test_each_distinct_text_gets_own_topic_when_fewer_texts_than_topics(
    spark, awkward_extract
):
    topics_df = message_topics(spark, awkward_extract)
    assert collect_sorted_rows(topics_df, "ds_termos") == [
        (None,),
        ("ligue",),
        ("nao 🙏",),
        ("x",),
    ]
    assert sum(
        share for (share,) in collect_sorted_rows(topics_df, "pr_mensagens")
    ) == pytest.approx(1)


def test_topics_cluster_similar_texts_and_report_unanswered_rate(spark, extract):
    parking_texts = [
        "Onde estaciono?",
        "onde estaciono o carro",
        "Bom dia, onde estaciono a moto?",
        "ONDE ESTACIONO",
    ]
    fasting_texts = [
        "Preciso de jejum?",
        "preciso ficar em jejum",
        "oi, preciso de jejum hoje",
    ]
    texts = [*parking_texts, *fasting_texts, "oi"]
    log = [
        make_received_message(n, "2025-03-01 08:00", str(n), text={"body": text})
        for n, text in enumerate(texts)
    ]
    redelivered_row = (50, *log[0][1:])
    replies = [
        make_sent_message(60 + n, "2025-03-01 08:30", str(n)) for n in (4, 5, 6)
    ] + [make_sent_message(70, "2025-03-01 08:31", "0")]
    topics_df = message_topics(
        spark,
        append_to_extract(extract, tbl_whatsapp_log=[*log, redelivered_row, *replies]),
        topics=2,
    )
    assert collect_sorted_rows(
        topics_df,
        "nr_topico",
        "ds_termos",
        "qt_mensagens",
        "pr_mensagens",
        "pr_sem_resposta",
    ) == [
        (1, "estaciono, onde, carro, moto", 4, 0.5, 1.0),
        (2, "jejum, ficar, hoje", 3, 0.375, 0.0),
        (3, None, 1, 0.125, 1.0),
    ]


def make_messages_df(spark, text_counts: dict[str, int]):
    """Build a DataFrame of synthetic messages, repeating each text the given number of times."""
    counts_df = make_df(spark, "text string, times int", list(text_counts.items()))
    return counts_df.selectExpr(
        "text", "false as is_reply", "explode(array_repeat(true, times)) as answered"
    )


def test_frequent_terms_get_own_topics_despite_many_rare_terms(spark):
    rare_terms = list(map("".join, islice(product("bcdfghjklmnpqr", repeat=4), 30_000)))
    noise_counts = {
        " ".join(rare_terms[start : start + 200]): 1
        for start in range(0, len(rare_terms), 100)
    }
    topics_df = assign_topics(
        make_messages_df(spark, noise_counts | {"cancelar": 30_000, "jejum": 30_000}),
        topics=3,
    )
    (_, cancellation_topic), (_, fasting_topic) = collect_sorted_rows(
        topics_df.filter("messages > 1"), "example", "topic"
    )
    assert cancellation_topic != fasting_topic
    assert (
        topics_df.filter(
            topics_df.topic.isin(cancellation_topic, fasting_topic)
        ).count()
        == 2
    )


def test_negated_term_gets_separate_topic(spark):
    texts = [
        "Confirmo",
        "pode confirmar",
        "ok, não vou faltar",
        "não confirmo",
        "Não posso confirmar",
    ]
    topic_by_text = dict(
        collect_sorted_rows(
            assign_topics(make_messages_df(spark, dict.fromkeys(texts, 1)), topics=5),
            "example",
            "topic",
        )
    )
    assert [topic_by_text[text] for text in texts] == ["confirm"] * 3 + [
        "nao confirm"
    ] * 2


def test_topics_merge_unlisted_inflections_and_synonyms_but_not_similar_spellings(
    spark,
):
    expected_clusters = [
        {"confirmado": 60, "confirmação": 5, "claro": 9, "beleza": 8, "positivo": 4}
        | {"claro, confirmo": 3, "beleza, confirmado": 3, "positivo, beleza": 1},
        {"transporte": 9, "tem transportes?": 2},
        {"transplante": 9},
        {"cancelar": 20, "cancelamento": 3, "cancelei": 1},
        {"remarcar": 20, "remarcação": 3},
        {"cancelar consulta": 30, "remarcar consulta": 30},
    ]
    topics_df = assign_topics(
        make_messages_df(
            spark,
            {text: n for cluster in expected_clusters for text, n in cluster.items()},
        ),
        NUM_TOPICS,
    )
    actual_clusters = (
        topics_df.groupBy("topic").agg({"example": "collect_list"}).collect()
    )
    assert sorted(sorted(texts) for _, texts in actual_clusters) == sorted(
        map(sorted, expected_clusters)
    )


def test_confirmation_variants_share_topic_with_default_settings(spark):
    messages_df = extract_typed_messages(
        read_table(spark, sample_extract_path("sf0.01"), "tbl_whatsapp_log"),
        answer_minutes=30,
    )
    topic_by_text = dict(
        collect_sorted_rows(assign_topics(messages_df, NUM_TOPICS), "example", "topic")
    )
    (confirmation_topic,) = {
        topic_by_text[text]
        for text in ("confirmo", "pode confirmar", "vou sim", "combinado")
    }
    assert confirmation_topic not in {
        topic_by_text[text]
        for text in ("favor cancelar", "não vou poder ir", "preciso de jejum?")
    }


def test_valid_json_edge_cases_are_parsed_without_coercion(spark, extract):
    def make_modified_message(sequence_id: int, old: str, new: str) -> tuple:
        row = make_received_message(
            sequence_id, "2025-03-01 08:00", text={"body": "oi"}, timestamp=1740000000
        )
        return row[0], row[1].replace(old, new), *row[2:]

    log = [
        make_modified_message(1, '{"entry"', '{"x":1,"x":1,"entry"'),
        make_modified_message(2, '"oi"', "1.50"),
    ]
    append_to_extract(
        extract,
        tbl_whatsapp_log=[*log, make_modified_message(3, "1740000000", "1740000000.0")],
    )
    event_time = parse_datetime("2025-02-19 21:20")
    log_time = parse_datetime("2025-03-01 08:00")
    expected = [(1, event_time, "oi"), (2, event_time, "1.50"), (3, log_time, "oi")]
    for result_df in (
        message_history(spark, extract, phone="5511900000000"),
        flatten_received_messages(spark, extract),
    ):
        assert (
            collect_sorted_rows(result_df, "nr_sequencia", "dt_msg", "ds_mensagem")
            == expected
        )
    assert collect_sorted_rows(
        message_log_quality(spark, extract), "tp_documento", "qt_linhas"
    ) == [("MENSAGEM", 3)]
    assert collect_sorted_rows(stream_hourly_message_volume(spark, extract)) == [
        (parse_datetime("2025-02-19 21:00"), "text", 2)
    ]


def test_latest_reply_per_request_is_reconciled_with_appointment_status(spark, extract):
    def make_button_reply(sequence_id: int, request_id: int, payload: str) -> tuple:
        return make_received_message(
            sequence_id,
            "2025-03-02",
            button={"payload": payload},
            context={"id": f"out.{request_id}"},
        )

    log = [
        make_sent_message(1, "2025-03-01 09:00", request=1),
        *(
            make_sent_message(1 + n, "2025-03-01 08:00", request=n)
            for n in (1, 2, 3, 4)
        ),
    ]
    log += [
        make_button_reply(11, 1, "CANCELAR"),
        make_button_reply(10, 1, "CONFIRMAR"),
        make_button_reply(12, 2, "CONFIRMAR"),
    ]
    log += [make_button_reply(13, 3, "REMARCAR"), make_button_reply(14, 5, "CANCELAR")]
    appointment_rows = [
        (1, 1, "N"),
        (2, 2, "C"),
        (3, 3, "C"),
        (4, 4, "N"),
        (5, 5, "N"),
        (6, None, "N"),
        (7, 3, None),
    ]
    appointments = [
        dict(zip(["nr_sequencia", "nr_seq_whatsapp", "ie_status_agenda"], row))
        for row in appointment_rows
    ]
    append_to_extract(extract, agenda_cliente=appointments, tbl_whatsapp_log=log)
    requested_at = parse_datetime("2025-03-01 08:00")
    assert collect_sorted_rows(confirmation_outcomes(spark, extract)) == [
        (1, 1, requested_at, "CANCELAR", "S"),
        (2, 2, requested_at, "CONFIRMAR", "S"),
        (3, 3, requested_at, "REMARCAR", "N"),
        (4, 4, requested_at, None, "N"),
        (5, 5, None, None, "N"),
        (7, 3, requested_at, "REMARCAR", "S"),
    ]
