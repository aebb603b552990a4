"""Mailings that read their rule tables from the catalog, where the owners may alter or drop them at any time."""

import re
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, count_if, lag, lit

from wardflow.defaults import EXTRACT_TIME
from wardflow.functions.text import yes_no_flag
from wardflow.plans.outreach.outboxes import queue_messages, read_queued_messages
from wardflow.plans.outreach.routing import route_joined_rules, get_projects
from wardflow.plans.outreach.rule_tables import (
    RECIPIENTS,
    read_referenced_tables,
    contact_source_column,
    union_recipient_rules,
)
from wardflow.sources.extract import read_catalog_table, list_catalog_tables, read_table
from wardflow.sources.warehouse import Table, Warehouse

# Catalog snapshot for each mailing: one row per project with its `ds_origem`, plus one per project and recipient.
MAILING_LISTS = Table(
    "mailing_lists",
    f"nr_envio int, nr_seq_projeto bigint, ds_origem string, ds_mensagem string, {RECIPIENTS.schema}",
)
MAILINGS = Table(
    "mailings",
    "nr_envio int, nr_seq_projeto bigint, ds_origem string, qt_emails bigint, qt_sms bigint, qt_whatsapp bigint",
    key=("nr_envio", "nr_seq_projeto"),
)
_COUNT_COLUMNS = {"EMAIL": "qt_emails", "SMS": "qt_sms", "WHATSAPP": "qt_whatsapp"}

_HEX_PREFIX = "hex__"


def encode_catalog_name(rule_table: str) -> str:
    """Return a rule table's catalog name, hex-encoded if needed, as the catalog allows only letters, digits and '_'."""
    is_plain = re.fullmatch("[a-z0-9_]+", rule_table) and not rule_table.startswith(
        _HEX_PREFIX
    )
    return rule_table if is_plain else _HEX_PREFIX + rule_table.encode().hex()


def load_rule_tables(projects: DataFrame, database: str) -> dict[str, DataFrame]:
    """Load the current version of each table in `database` that a project references, with lowercase column names."""
    spark = projects.sparkSession
    catalog_names = {
        _decode_catalog_name(name.lower()): name
        for name in list_catalog_tables(spark, database)
    }
    return read_referenced_tables(
        projects, catalog_names, lambda name: read_catalog_table(spark, database, name)
    )


def flag_source_changes(mailings: DataFrame) -> DataFrame:
    """Add `ie_mudou`, which flags whether the project's table or contact columns changed since its previous mailing."""
    previous_source = lag("ds_origem").over(
        Window.partitionBy("nr_seq_projeto").orderBy("nr_envio")
    )
    return mailings.withColumn(
        "ie_mudou", yes_no_flag(col("ds_origem") != previous_source)
    )


def mail_from_catalog(
    spark: SparkSession,
    data_dir: str,
    database: str,
    warehouse_dir: str | None = None,
    now: datetime = EXTRACT_TIME,
) -> DataFrame:
    """Queue a new mailing to the contacts in each project's rule table in `database`, and return the mailing history.

    If a project's table or contact column was dropped, it is flagged and queues fewer messages or none. Other projects
    are unaffected. After an interrupted run, the next call resumes the same mailing from its recipient snapshot.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    mailing_id = len(warehouse.labels(MAILINGS)) + 1
    label = f"mailing-{mailing_id}"
    projects = get_projects(read_table(spark, data_dir, "cadastro")).withColumn(
        "nr_envio", lit(mailing_id)
    )

    def build_catalog_snapshot() -> DataFrame:
        tables = load_rule_tables(projects, database)
        recipients = union_recipient_rules(spark, tables).join(projects, "rule_table")
        return projects.withColumn(
            "ds_origem", contact_source_column(tables)
        ).unionByName(recipients, allowMissingColumns=True)

    warehouse.extend(MAILING_LISTS, build_catalog_snapshot, label)
    snapshot = warehouse.read(MAILING_LISTS).filter(col("nr_envio") == mailing_id)
    queue_messages(warehouse, route_joined_rules(snapshot, label), now, label)

    queued = read_queued_messages(warehouse).filter(
        col("cd_chave").startswith(f"{label}/")
    )
    count_exprs = (
        count_if(col("ie_canal") == channel).alias(name)
        for channel, name in _COUNT_COLUMNS.items()
    )
    totals = queued.groupBy("nr_seq_projeto").agg(*count_exprs)
    project_sources = snapshot.filter("ds_origem is not null")
    warehouse.append(
        MAILINGS,
        project_sources.join(totals, "nr_seq_projeto", "left").fillna(0),
        label,
    )
    return flag_source_changes(warehouse.read(MAILINGS))


def _decode_catalog_name(name: str) -> str:
    hex_match = re.fullmatch(f"{_HEX_PREFIX}((?:[0-9a-f]{{2}})*)", name)
    return bytes.fromhex(hex_match[1]).decode(errors="replace") if hex_match else name
