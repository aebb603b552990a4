"""SQL expressions over service record columns, shared by the inpatient jobs."""

IS_INPATIENT = "ie_tipo = 'I'"

# Request types that block a discharge until they are completed.
BLOCKING_REQUEST_TYPES = ("EXAME", "CONSULTA")
HAS_PENDING_REQUEST = f"exists(solicitacoes, r -> r.tp_item in {BLOCKING_REQUEST_TYPES} and r.dt_conclusao is null)"

# Ward entries with a non-null time and ward, as (since, place, ward) structs sorted by time, then by array index.
WARD_ENTRIES = """
    sort_array(filter(
        transform(coalesce(movimentos, array()),
                  (m, i) -> struct(m.dt_entrada_setor as since, i as place, m.ds_setor as ward)),
        entry -> entry.since is not null and entry.ward is not null))"""
