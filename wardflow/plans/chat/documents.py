"""Schema and parsing helpers for the chat gateway's JSON documents.

A sent document ('E') is flat. A received document ('R') is a webhook payload with a list of entries, which the gateway
sometimes wraps in a top-level `body` object. The first change of the first entry holds the document's content.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    expr,
    inline,
    lit,
    lower,
    regexp_extract_all,
    struct,
    translate,
    trim,
    when,
)

from wardflow.functions import ColumnOrName
from wardflow.functions.identifiers import ACCENTED_LETTERS, UNACCENTED_LETTERS
from wardflow.functions.json import get_json_string, with_parsed_json

IS_SENT = "ie_envio_retorno = 'E'"
IS_RECEIVED = "ie_envio_retorno = 'R'"
IS_CONFIRMATION_REQUEST = f"{IS_SENT} and nr_seq_whatsapp is not null"

_ENTRIES_SCHEMA = """
    entry array<struct<changes array<struct<value struct<
        contacts array<struct<wa_id variant>>,
        statuses array<struct<status variant>>,
        messages array<struct<
            id variant, from variant, type variant, timestamp variant,
            text struct<body variant>, button struct<payload variant>, context struct<id variant>
        >>
    >>>>>"""
DOCUMENT_SCHEMA = (
    f"struct<id variant, to variant, {_ENTRIES_SCHEMA}, body struct<{_ENTRIES_SCHEMA}>>"
)


def content_sql(entries_sql: str) -> str:
    """Return the SQL expression that extracts the content from an array of entries."""
    return f"get(get({entries_sql}, 0).changes, 0).value"


def parse_documents(log: DataFrame) -> DataFrame:
    """Parse `ds_json`, adding `well_formed`, `document`, and the unwrapped `entries`, `content` and first `message`."""
    return with_parsed_json(log, "ds_json", DOCUMENT_SCHEMA).selectExpr(
        "*",
        "if(document.body is null, document.entry, document.body.entry) as entries",
        f"{content_sql('entries')} as content",
        "get(content.messages, 0) as message",
    )


def read_fields(log: DataFrame, *columns: str, **fields: Column) -> DataFrame:
    """Select `columns` from the log, plus `fields` computed from the output of `parse_documents`."""
    # As with the parsed document, an optimizer barrier stops a filter on a field from evaluating it a second time.
    fields_struct = struct(*(value.alias(name) for name, value in fields.items()))
    return parse_documents(log).select(*columns, inline(array(fields_struct)))


def patient_phone() -> Column:
    """Return the patient's phone: the recipient of a sent document or the sender of a received one."""
    sender = get_json_string("get(content.contacts, 0).wa_id")
    return when(expr(IS_SENT), get_json_string("document.to")).when(
        expr(IS_RECEIVED), sender
    )


def typed_text() -> Column:
    """Return the patient's message text, lowercased and trimmed."""
    return lower(trim(get_json_string("message.text.body")))


def document_hash() -> Column:
    """Return the SHA-256 of the raw document, used to detect retries without shuffling the full text."""
    return expr("unhex(sha2(ds_json, 256))")


def words(text: ColumnOrName) -> Column:
    """Tokenize a message into lowercase, unaccented words and emoji."""
    normalized = translate(
        lower(text), ACCENTED_LETTERS.lower(), UNACCENTED_LETTERS.lower()
    )
    return regexp_extract_all(normalized, lit(r"\p{L}+|\p{So}"), 0)
