"""Read recipients from rule tables that are stored separately, each with its own schema."""

from collections.abc import Callable, Mapping
from datetime import datetime
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    monotonically_increasing_id,
    when,
)

from wardflow.defaults import EXTRACT_TIME
from wardflow.plans.outreach.routing import MailingRun, get_projects
from wardflow.sources.extract import read_table
from wardflow.sources.files import list_names
from wardflow.sources.warehouse import Table, Warehouse

RECIPIENTS = Table(
    "recipients",
    """rule_table string, nr_seq_regra bigint, ds_titulo string, ds_nome_remetente string, ds_email string,
    nr_celular string""",
    key=("rule_table", "nr_seq_regra"),
)

# A table's contact source, keyed by (has e-mail column, has phone column).
_CONTACT_SOURCE_BY_COLUMNS = {
    (True, True): "AMBOS",
    (True, False): "EMAIL",
    (False, True): "CELULAR",
    (False, False): "NENHUM",
}


def load_rule_tables(projects: DataFrame, rule_tables_dir: str) -> dict[str, DataFrame]:
    """Load the rule tables referenced by any project, keyed by lowercase name and with lowercase column names.

    Each table is stored as `<name>.parquet`, with the name percent-encoded. Referenced names are only matched against
    the directory listing, so no path is built from data and the driver collects at most one name per stored table.
    """
    spark = projects.sparkSession
    entries = (
        entry
        for entry in list_names(spark, rule_tables_dir)
        if entry.endswith(".parquet")
    )
    file_names = {
        unquote(entry.removesuffix(".parquet")).lower(): entry for entry in entries
    }
    return read_referenced_tables(
        projects,
        file_names,
        lambda entry: spark.read.parquet(f"{rule_tables_dir}/{entry}"),
    )


def read_referenced_tables(
    projects: DataFrame,
    storage_names: Mapping[str, str],
    reader: Callable[[str], DataFrame],
) -> dict[str, DataFrame]:
    """Read the rule tables referenced by any project. `storage_names` maps each existing table to its stored name."""
    referenced = (
        projects.select("rule_table")
        .filter(col("rule_table").isin(*storage_names))
        .distinct()
        .collect()
    )
    tables = {name: reader(storage_names[name]) for (name,) in referenced}
    return {
        name: table.toDF(*map(str.lower, table.columns))
        for name, table in tables.items()
    }


def union_recipient_rules(
    spark: SparkSession, tables: dict[str, DataFrame]
) -> DataFrame:
    """Union the rules from all tables, conformed to the `RECIPIENTS` schema.

    Missing columns are filled with null, except for the rule ID, which is generated if the table has none.
    """

    def to_recipients(name: str, table: DataFrame) -> DataFrame:
        rule_id = (
            col("nr_sequencia")
            if "nr_sequencia" in table.columns
            else monotonically_increasing_id()
        )
        return RECIPIENTS.conform(
            table.withColumns({"rule_table": lit(name), "nr_seq_regra": rule_id})
        )

    empty_df = RECIPIENTS.conform(spark.range(1).limit(0))
    return reduce(
        DataFrame.union, map(to_recipients, tables, tables.values()), empty_df
    )


def contact_source_column(tables: dict[str, DataFrame]) -> Column:
    """Return an expression indicating which contact columns a project's `rule_table` has."""
    source_exprs = (
        when(
            col("rule_table") == name,
            _CONTACT_SOURCE_BY_COLUMNS[
                "ds_email" in table.columns, "nr_celular" in table.columns
            ],
        )
        for name, table in tables.items()
    )
    return coalesce(*source_exprs, lit("SEM_TABELA"))


def collect_recipients(
    spark: SparkSession,
    data_dir: str,
    rule_tables_dir: str,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Rebuild the combined recipients table from the rule tables; return each project's contact source and counts."""
    warehouse = Warehouse(spark, warehouse_dir)
    projects = get_projects(read_table(spark, data_dir, "cadastro"))
    tables = load_rule_tables(projects, rule_tables_dir)
    warehouse.replace(RECIPIENTS, union_recipient_rules(spark, tables))

    counts = (
        warehouse.read(RECIPIENTS)
        .groupBy("rule_table")
        .agg(
            expr("count(*) as qt_regras"),
            expr("count_if(ds_email != '') as qt_email"),
            expr("count_if(nr_celular != '') as qt_celular"),
        )
    )
    summary = projects.join(counts, "rule_table", "left").withColumn(
        "ds_origem", contact_source_column(tables)
    )
    return summary.select(
        "nr_seq_projeto", "ds_origem", "qt_regras", "qt_email", "qt_celular"
    ).fillna(0)


def send_by_rule_tables(
    spark: SparkSession,
    data_dir: str,
    rule_tables_dir: str,
    warehouse_dir: str | None = None,
    project: int | None = None,
    text: str | None = None,
    now: datetime = EXTRACT_TIME,
) -> DataFrame:
    """Queue each project's message for the contacts in its own rule table.

    Return the queued messages, plus one row with the reason for each project that queued nothing.
    `project` limits the run to one project, which must exist, and `text` overrides the registered message.
    """
    mailing_run = MailingRun(now, project, text)
    projects = mailing_run.projects(read_table(spark, data_dir, "cadastro"))
    tables = load_rule_tables(projects, rule_tables_dir)
    queued = mailing_run.queue(
        Warehouse(spark, warehouse_dir),
        union_recipient_rules(spark, tables),
        projects,
        "rule-tables",
    )
    reason_expr = "case origin when 'SEM_TABELA' then origin when 'NENHUM' then 'SEM_COLUNA' else 'SEM_DESTINO' end"
    skipped_projects = (
        projects.join(
            queued.select("nr_seq_projeto").distinct(), "nr_seq_projeto", "left_anti"
        )
        .withColumn("origin", contact_source_column(tables))
        .selectExpr("nr_seq_projeto", f"{reason_expr} as ds_resultado")
    )
    return skipped_projects.unionByName(
        queued.withColumn("ds_resultado", lit("ENFILEIRADO")), allowMissingColumns=True
    )
