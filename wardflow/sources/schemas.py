"""Explicit schemas for the extract's tables. Reads do not use schema inference."""

# Each column's name, type, and declared width in characters or digits.
Layout = tuple[tuple[str, str, int | None], ...]


def layout_to_schema(layout: Layout) -> str:
    """Convert a layout to a DDL schema string, dropping the column widths."""
    return ", ".join(f"{name} {data_type}" for name, data_type, _ in layout)


# Record layouts for the external scheduler's bookings and cancellations.
STAGED_BOOKING_COLUMNS: Layout = (
    ("nr_sequencia", "bigint", None),
    ("tp_consulta", "string", 100),
    ("cd_unidade_executante", "bigint", 11),
    ("id_age_consulta_hor", "bigint", 11),
    ("id_age_consulta", "bigint", 11),
    ("age_consulta_nome", "string", 60),
    ("id_especialidade", "bigint", 11),
    ("nm_especialidade", "string", 50),
    ("cd_dia", "int", 1),
    ("dt_agenda", "string", 10),
    ("hr_ini", "string", 8),
    ("hr_fim", "string", 8),
    ("tp_evento", "string", 1),
    ("id_motivo", "int", 3),
    ("id_profissional", "bigint", 11),
    ("doc_profissional", "string", 45),
    ("origem", "string", 45),
    ("nm_profissional", "string", 60),
    ("id_protocolo", "bigint", 11),
    ("subcateg", "string", 4),
    ("nm_protocolo", "string", 100),
    ("cd_unidade_solicitante", "bigint", 11),
    ("nm_unidade_solicitante", "string", 100),
    ("cnes_unidade_solicitante", "string", 7),
    ("nm_usuario_solicitante", "string", 100),
    ("dt_ultima_atualiz", "string", 20),
    ("cd_cliente", "bigint", 11),
    ("nm_cliente", "string", 60),
    ("ie_sexo", "string", 1),
    ("dt_nasc", "string", 10),
    ("rg", "string", 20),
    ("cpf", "string", 25),
    ("nm_mae", "string", 60),
    ("nm_pai", "string", 60),
    ("ds_endereco", "string", 60),
    ("ds_endereco_numero", "string", 5),
    ("ds_bairro", "string", 60),
    ("ds_municipio", "string", 60),
    ("uf", "string", 2),
    ("nr_cep", "string", 9),
    ("tel_res_ddd", "string", 2),
    ("tel_res", "string", 10),
    ("tel_celular_ddd", "string", 2),
    ("tel_celular", "string", 10),
    ("tel_com_ddd", "string", 2),
    ("tel_com", "string", 9),
    ("tel_com_ramal", "string", 5),
    ("ds_email", "string", 80),
    ("contato_nome", "string", 60),
    ("contato_tel_ddd", "string", 2),
    ("contato_tel", "string", 10),
    ("nr_cns", "bigint", 16),
    ("nr_prontuario", "bigint", 11),
    ("cd_raca", "int", 1),
    ("cd_etnia", "int", 1),
    ("dt_atualizacao", "timestamp_ntz", None),
    ("nr_seq_agend_sis", "bigint", 10),
    ("cd_pessoa_sis", "string", 10),
)
STAGED_CANCELLATION_COLUMNS: Layout = (
    ("nr_sequencia", "bigint", None),
    ("tp_consulta", "string", 100),
    ("cd_unidade_executante", "bigint", 11),
    ("id_age_consulta_hor", "bigint", 11),
    ("cd_cliente", "bigint", 11),
    ("tp_evento", "string", 1),
    ("id_motivo", "int", 2),
    ("cd_unidade_solicitante", "bigint", 11),
    ("nm_unidade_solicitante", "string", 200),
    ("cnes_unidade_solicitante", "string", 100),
    ("nm_usuario_solicitante", "string", 100),
    ("dt_ultima_atualiz", "string", 20),
    ("dt_atualizacao", "timestamp_ntz", None),
)
# Incoming cancellations do not yet have a staging sequence number or an ingestion timestamp.
DELIVERED_CANCELLATION_COLUMNS: Layout = STAGED_CANCELLATION_COLUMNS[1:-1]

# Fields of the before and after row images in the change data capture (CDC) feed.
IMAGE_FIELDS = {
    "dt_obito": "timestamp_ntz",
    "ie_sexo": "string",
    "nr_celular": "string",
    "nr_seq_status_aval": "int",
    "cd_referencia": "string",
    "ds_hemocomponente": "string",
    "qt_volume": "string",
    "nr_seq_emprestimo": "bigint",
    "nr_seq_producao": "bigint",
    "nr_seq_reserva": "bigint",
    "nr_seq_reserva_item": "bigint",
    "ds_laudo": "string",
}
IMAGE_COLUMNS = ", ".join(
    f"{name} {data_type}" for name, data_type in IMAGE_FIELDS.items()
)

SCHEMAS = {
    # Appointments.
    "agenda_cliente": """
        nr_sequencia bigint, cd_pessoa string, nr_ficha bigint, nr_seq_local bigint, dt_agenda timestamp_ntz,
        nr_minuto_duracao int, ie_status_agenda string, tp_agenda string, cd_classificacao bigint, cd_setor bigint,
        nr_seq_proc_interno bigint, nr_seq_proc_adic array<bigint>, dt_agendamento timestamp_ntz,
        dt_chegadas array<timestamp_ntz>, nr_seq_origem bigint, nr_seq_whatsapp bigint""",
    # Shifts during which each location is open.
    "agenda_turno": "nr_seq_local bigint, ds_local string, dt_agenda date, hr_ini timestamp_ntz, hr_fim timestamp_ntz",
    # Patient master data.
    "pessoa": """
        cd_pessoa string, nm_pessoa string, dt_nascimento timestamp_ntz, ie_sexo string, nr_prontuario bigint,
        nr_pront_dv string, dt_obito timestamp_ntz, nr_cliente string, nr_cliente_dv string, identificador_dw bigint,
        nr_cns bigint, cpf string, nr_celular string, ds_email string""",
    # Master identity index.
    "identificacao": "cd_cliente string, id_ident bigint",
    # Service records: inpatient stays and outpatient visits.
    "atendimento": """
        nr_ficha bigint, cd_pessoa string, ie_tipo string, dt_entrada timestamp_ntz, dt_alta timestamp_ntz,
        dt_prev_alta timestamp_ntz, dt_pedido_alta timestamp_ntz, ds_cid string, ds_clinica string,
        ds_espec_med string, movimentos array<struct<ds_setor string, dt_entrada_setor timestamp_ntz>>,
        solicitacoes array<struct<tp_item string, dt_solicitacao timestamp_ntz, dt_conclusao timestamp_ntz>>""",
    # Chat gateway log.
    "tbl_whatsapp_log": """
        nr_sequencia bigint, ds_json string, dt_registro timestamp_ntz, ie_envio_retorno string,
        nr_seq_whatsapp bigint""",
    # Bookings and cancellations staged by the external scheduler.
    "tbl_agendamento_consulta": layout_to_schema(STAGED_BOOKING_COLUMNS),
    "tbl_cancel_consulta": layout_to_schema(STAGED_CANCELLATION_COLUMNS),
    # Raw contents of the scheduler's cancellation files, one row per file.
    "arquivo_cancelamento": "nr_arquivo bigint, dt_entrega timestamp_ntz, ds_conteudo string",
    # Purchase order items, with their order header and planned deliveries.
    "oc_item": """
        nr_pedido bigint, nr_item_oci int, cd_equipamento bigint, nr_seq_marca bigint, vl_item decimal(12,2),
        pedido struct<dt_pedido timestamp_ntz, dt_baixa timestamp_ntz>, dt_prevista_entrega array<timestamp_ntz>""",
    # Row-level CDC feed.
    "log_alteracao": f"""
        nr_alteracao bigint, dt_alteracao timestamp_ntz, nm_tabela string, ie_operacao string, nm_usuario string,
        cd_pessoa string, nr_seq_marca bigint, cd_equipamento bigint, nr_seq_registro bigint,
        antes struct<{IMAGE_COLUMNS}>, depois struct<{IMAGE_COLUMNS}>""",
    # Recipients of the projects' messages.
    "regra_envio": """
        nr_sequencia bigint, nm_tabela_regra string, ds_titulo string, ds_nome_remetente string, ds_email string,
        nr_celular string""",
    # Small lookup tables that share one ID sequence.
    "cadastro": """
        nr_sequencia bigint, nm_tabela string, ds_nome string, ds_proc_exame string, cd_grupo bigint,
        ie_remoto string, nr_min_antecedencia int, ds_endereco string, ds_endereco_tratamento string,
        nm_tabela_regra string, ds_mensagem string""",
    # Normalized central purchasing tables: items, order headers, products and suppliers. Only used columns are declared.
    "lineitem": "l_orderkey bigint, l_partkey bigint, l_suppkey bigint, l_linenumber int, l_shipdate timestamp_ntz",
    "orders": "o_orderkey bigint, o_orderstatus string",
    "part": "p_partkey bigint, p_brand string",
    "supplier": "s_suppkey bigint, s_name string",
}
