"""Route each project's message to the recipients in its rule table."""

import hashlib
from dataclasses import astuple, dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, expr, lit, lower

from wardflow.defaults import EXTRACT_TIME
from wardflow.functions.text import (
    render_template,
    yes_no_flag,
    null_if_empty,
    split_list,
)
from wardflow.plans.outreach.outboxes import (
    fan_out,
    queue_messages,
    read_queued_messages,
)
from wardflow.sources.extract import read_table, read_tables, register
from wardflow.sources.warehouse import Warehouse

ROUTE_COLUMNS = ("nr_seq_projeto", "nr_seq_regra", "ie_canal", "ds_destino")

# Rule table names and their column names are matched case-insensitively.
RULE_TABLE_EXPR = "lower(nm_tabela_regra) as rule_table"


def get_projects(registers: DataFrame) -> DataFrame:
    """Return every project with its message and `rule_table` name."""
    return register(
        registers,
        "PROJETO",
        "nr_sequencia as nr_seq_projeto",
        RULE_TABLE_EXPR,
        "ds_mensagem",
    )


def drop_stale_contacts(rules: DataFrame, registers: DataFrame) -> DataFrame:
    """Null out contact values whose column is no longer listed in the catalog for the rule's table."""
    catalog = (
        register(registers, "COLUNA", RULE_TABLE_EXPR, "lower(ds_nome) as name")
        .groupBy("rule_table")
        .agg(
            expr("any(name = 'ds_email') as has_email"),
            expr("any(name = 'nr_celular') as has_phone"),
        )
    )
    return (
        rules.selectExpr("*", RULE_TABLE_EXPR)
        .join(catalog, "rule_table")
        .selectExpr(
            "rule_table",
            "nr_sequencia as nr_seq_regra",
            "ds_titulo",
            "ds_nome_remetente",
            "if(has_email, ds_email, null) as ds_email",
            "if(has_phone, nr_celular, null) as nr_celular",
        )
    )


def route(recipients: DataFrame, projects: DataFrame, run_id: str) -> DataFrame:
    """Build one message per project, rule and destination. `run_id` identifies the run and prefixes every key."""
    return route_joined_rules(recipients.join(projects, "rule_table"), run_id)


def route_joined_rules(rules: DataFrame, run_id: str) -> DataFrame:
    """Build messages like `route`, for rules already joined to their project and its message."""
    messages = fan_out(rules, split_list("ds_email"), null_if_empty("nr_celular"))
    message_key = render_template(
        "{dispatch}/{nr_seq_projeto}/{nr_seq_regra}/{nr_destino}", dispatch=lit(run_id)
    )
    return messages.withColumn("cd_chave", message_key)


@dataclass(frozen=True)
class MailingRun:
    """A single run that queues the projects' messages. Rerunning it with the same values is idempotent.

    `project` limits the run to one project, which must exist, and `text` overrides the registered message. `patient`
    and `record` tag the queued rows with the patient and record they refer to.
    """

    now: datetime
    project: int | None = None
    text: str | None = None
    patient: str | None = None
    record: int | None = None

    def projects(self, registers: DataFrame) -> DataFrame:
        """Return the projects included in this run, each with its message."""
        projects = get_projects(registers)
        if self.project is not None:
            projects = projects.filter(col("nr_seq_projeto") == self.project)
            if projects.isEmpty():
                raise ValueError(f"Unknown project: {self.project}")
        if self.text is not None:
            projects = projects.withColumn("ds_mensagem", lit(self.text))
        return projects.withColumns(
            {"cd_pessoa": lit(self.patient), "nr_ficha": lit(self.record)}
        )

    def queue(
        self,
        warehouse: Warehouse,
        recipients: DataFrame,
        projects: DataFrame,
        job_name: str,
    ) -> DataFrame:
        """Queue the messages and return them as stored in the outboxes."""
        run_id = f"{job_name}-{hashlib.sha256(repr(astuple(self)).encode()).hexdigest()[:16]}"
        queue_messages(
            warehouse, route(recipients, projects, run_id), self.now, label=run_id
        )
        queued = read_queued_messages(warehouse).filter(
            col("cd_chave").startswith(run_id)
        )
        return queued.select(
            *ROUTE_COLUMNS, "ds_titulo", "ds_nome_remetente", "ds_mensagem"
        )


def build_address_directory(rules: DataFrame) -> DataFrame:
    """Return each e-mail address in the rules with its occurrence and rule counts, rule tables and a validity flag."""
    addresses = rules.select(
        "nr_sequencia",
        expr(RULE_TABLE_EXPR),
        explode(split_list(lower("ds_email"))).alias("ds_email"),
    )
    # Each rule belongs to one table, so the per-table distinct counts can be summed. Pre-aggregating also means each
    # table name is collected only once per address.
    counts_per_table = addresses.groupBy("ds_email", "rule_table").agg(
        expr("count(*) as pieces"), expr("count(distinct nr_sequencia) as rules")
    )
    return counts_per_table.groupBy("ds_email").agg(
        expr("sum(pieces) as qt_ocorrencias"),
        expr("sum(rules) as qt_regras"),
        expr(
            "nullif(array_join(sort_array(collect_list(nullif(rule_table, ''))), ','), '') as ds_tabelas"
        ),
        yes_no_flag(col("ds_email").rlike(r"\A[^ @]+@[^ @]+\z")).alias("ie_valido"),
    )


def route_messages(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    project: int | None = None,
    text: str | None = None,
    patient: str | None = None,
    record: int | None = None,
    now: datetime = EXTRACT_TIME,
) -> DataFrame:
    """Queue each project's message for its recipients by e-mail, SMS and WhatsApp, and return the queued messages.

    Recipients come from the combined rules table. See `MailingRun` for the options.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    rules, registers = read_tables(spark, data_dir, "regra_envio", "cadastro")
    mailing_run = MailingRun(now, project, text, patient, record)
    return mailing_run.queue(
        warehouse,
        drop_stale_contacts(rules, registers),
        mailing_run.projects(registers),
        "route",
    )


def email_address_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the rules' address lists into a directory that shows over-mailed and malformed addresses."""
    return build_address_directory(read_table(spark, data_dir, "regra_envio"))
