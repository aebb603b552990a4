"""Error log for staged rows that could not be loaded."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, create_map, expr, lit

from wardflow.functions.times import instant
from wardflow.sources.warehouse import Table, Warehouse

# Error message for each failure phase. The first five apply to bookings and the rest to cancellations.
ERROR_MESSAGES = {
    "CHAVE": "Agendamento sem o identificador do horário.",
    "DATA": "Data do agendamento ausente, inexistente ou fora dos formatos dd/mm/aaaa e aaaa-mm-dd.",
    "HORA": "Hora de início ou de fim ausente ou inválida, ou fim que não é posterior ao início.",
    "CLIENTE": "Nenhum paciente cadastrado com o CNS ou o CPF informado.",
    "DOCUMENTO": "Paciente sem CNS nem CPF válido: não é possível cadastrá-lo.",
    "SEM_CHAVE": "Cancelamento sem o identificador do horário.",
    "DESCONHECIDO": "Cancelamento de um horário que não está agendado.",
}

# `tp_registro` identifies the staging table that `nr_sequencia` refers to: AGENDAMENTO or CANCELAMENTO.
INTEGRATION_ERRORS = Table(
    "integration_errors",
    """nr_sequencia bigint, id_age_consulta_hor bigint, dt_agenda string, hr_ini string, cd_cliente bigint,
    nm_cliente string, dt_nasc string, ds_fase string, ds_observacao string, tp_registro string, nm_rotina string,
    dt_log timestamp_ntz""",
    key=("nr_sequencia", "tp_registro"),
)


def log_failures(
    warehouse: Warehouse, failed: DataFrame, job_name: str, now: datetime
) -> None:
    """Log failed staged rows with their `ds_fase`. Each row is logged once, by the first job that reports it."""
    message_map = create_map(
        *(lit(text) for entry in ERROR_MESSAGES.items() for text in entry)
    )
    log_columns = {
        "ds_observacao": message_map[col("ds_fase")],
        "tp_registro": expr(
            "if(ds_fase in ('SEM_CHAVE', 'DESCONHECIDO'), 'CANCELAMENTO', 'AGENDAMENTO')"
        ),
        "nm_rotina": lit(job_name),
        "dt_log": instant(now),
    }
    warehouse.append_new(INTEGRATION_ERRORS, failed.withColumns(log_columns))
