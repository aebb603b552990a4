"""The e-mail, SMS and WhatsApp outbox tables consumed by the gateways.

Input messages must have `cd_chave` (a key that identifies why the message was created, unique per channel), `ie_canal`,
`ds_destino` and `ds_mensagem`. They may also include any other outbox column.
"""

from datetime import datetime
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, posexplode

from wardflow.functions.times import instant
from wardflow.sources.warehouse import Table, Warehouse

_COMMON_SCHEMA = """cd_chave string, dt_registro timestamp_ntz, nr_seq_projeto bigint, nr_seq_regra bigint, cd_pessoa string,
    nr_ficha bigint"""

EMAIL_OUTBOX = Table(
    "email_outbox",
    f"""{_COMMON_SCHEMA}, ds_email_destino string, ds_body_email string, ds_titulo string, ds_nome_remetente string,
    ds_anexo string, dt_agendamento timestamp_ntz""",
    key=("cd_chave",),
)
SMS_OUTBOX = Table(
    "sms_outbox",
    f"""{_COMMON_SCHEMA}, nr_telefone string, ds_mensagem string, dt_agendamento timestamp_ntz, nr_seq_envio int,
    cd_tipo_agenda int""",
    key=("cd_chave",),
)
WHATSAPP_OUTBOX = Table(
    "whatsapp_outbox",
    f"{_COMMON_SCHEMA}, nr_telefone string, ds_mensagem string, nr_seq_processo int",
    key=("cd_chave",),
)

# Maps each channel to its outbox table, destination column and message body column.
_CHANNELS = {
    "EMAIL": (EMAIL_OUTBOX, "ds_email_destino", "ds_body_email"),
    "SMS": (SMS_OUTBOX, "nr_telefone", "ds_mensagem"),
    "WHATSAPP": (WHATSAPP_OUTBOX, "nr_telefone", "ds_mensagem"),
}
# Fixed codes that the SMS gateway (the first two) and the WhatsApp gateway expect on every row.
GATEWAY_CODES = {"nr_seq_envio": 1, "cd_tipo_agenda": 3, "nr_seq_processo": 1}


def fan_out(df: DataFrame, addresses: Column, phone: Column) -> DataFrame:
    """Expand to one row per channel and destination: an e-mail per address, plus an SMS and a WhatsApp to the phone.

    `nr_destino` is the address's index in its list. Each channel is a separate branch of a union, so writing one
    outbox does not compute the other channels.
    """
    email_rows = df.select("*", posexplode(addresses).alias("nr_destino", "ds_destino"))
    phone_rows = df.withColumns({"nr_destino": lit(0), "ds_destino": phone}).filter(
        "ds_destino is not null"
    )
    branches = {"EMAIL": email_rows, "SMS": phone_rows, "WHATSAPP": phone_rows}
    return reduce(
        DataFrame.union,
        (
            branch.withColumn("ie_canal", lit(channel))
            for channel, branch in branches.items()
        ),
    )


def queue_messages(
    warehouse: Warehouse, messages: DataFrame, now: datetime, label: str = ""
) -> None:
    """Append messages to their outboxes. Idempotent per `label` if one is given, otherwise per message key."""
    enriched = messages.withColumns(
        {"dt_registro": instant(now), "dt_agendamento": instant(now)}
        | {name: lit(code) for name, code in GATEWAY_CODES.items()}
    )

    def write_outbox(channel: str) -> None:
        outbox, destination_col, body_col = _CHANNELS[channel]
        outbox_rows = enriched.filter(col("ie_canal") == channel)
        outbox_rows = outbox_rows.withColumnsRenamed(
            {"ds_destino": destination_col, "ds_mensagem": body_col}
        )
        if label:
            warehouse.append(outbox, outbox_rows, label)
        else:
            warehouse.append_new(outbox, outbox_rows)

    warehouse.together(*(partial(write_outbox, channel) for channel in _CHANNELS))


def queue_email_with_attachment(
    warehouse: Warehouse,
    key: str,
    subject: str,
    attachment_path: str,
    recipient: str,
    now: datetime,
) -> None:
    """Queue an e-mail with an attachment, once per key. Only the path is stored, so the file can be any size."""
    email = warehouse.spark.range(1, numPartitions=1).withColumns(
        {
            "cd_chave": lit(key),
            "ds_titulo": lit(subject),
            "ds_body_email": lit(subject),
            "ds_anexo": lit(attachment_path),
            "ds_email_destino": lit(recipient),
            "dt_registro": instant(now),
            "dt_agendamento": instant(now),
        }
    )
    warehouse.append(EMAIL_OUTBOX, email, label=key)


def read_queued_messages(warehouse: Warehouse) -> DataFrame:
    """Return the union of all three outboxes, with the column names that `queue_messages` takes as input."""
    outboxes = (
        warehouse.read(outbox)
        .withColumnsRenamed({destination_col: "ds_destino", body_col: "ds_mensagem"})
        .withColumn("ie_canal", lit(channel))
        for channel, (outbox, destination_col, body_col) in _CHANNELS.items()
    )
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), outboxes
    )
