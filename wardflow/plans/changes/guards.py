"""Validation rules that determine whether a change can be applied.

Spark cannot block a write in the source system, so guards validate the change feed instead. Valid changes continue
downstream, and invalid ones are quarantined with a message for their author. Each change is validated independently.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    expr,
    lit,
    sort_array,
    when,
)

from wardflow.defaults import EXTRACT_TIME
from wardflow.functions.text import render_template, yes_no_flag
from wardflow.functions.times import instant
from wardflow.operators.keyed import semi_join
from wardflow.operators.temporal import add_max_interval_end
from wardflow.plans.changes.feed import filter_changes, deduplicate_changes
from wardflow.sources.extract import read_table, read_tables, register
from wardflow.sources.schemas import IMAGE_COLUMNS, SCHEMAS
from wardflow.sources.scratch import materialize
from wardflow.sources.warehouse import Table, Warehouse

PROTECTED_TABLES = ("LAUDO",)

REJECTION_MESSAGES = {
    "IMUTAVEL": "Registros de {nm_tabela} não podem ser alterados nem excluídos.",
    "VALOR_INVALIDO": "Valor '{ds_valor}' inválido. Informe um destes valores: {ds_permitidos}.",
    "CAMPOS_INVALIDOS": "Alteração recusada. {ds_problemas}",
    "FICHA_ABERTA": "Óbito não registrado: encerre antes os atendimentos em aberto do paciente.",
    "SEM_PERMISSAO": "Óbito não registrado: o usuário '{nm_usuario}' não tem permissão para registrá-lo.",
}
DEATH_REJECTION_REASONS = ("FICHA_ABERTA", "SEM_PERMISSAO")
# Rejection reasons that `apply_guards` can return.
GUARD_REASONS = ("IMUTAVEL", "VALOR_INVALIDO", *DEATH_REJECTION_REASONS)

IS_DEATH_UPDATE = "nm_tabela = 'PESSOA' and ie_operacao = 'UPDATE' and depois.dt_obito is not null and antes.dt_obito is null"

REJECTED_CHANGES = Table(
    "rejected_changes",
    f"""{SCHEMAS["log_alteracao"]}, nm_rotina string, ds_motivo string, ds_permitidos string, ds_mensagem string,
    dt_registro timestamp_ntz""",
    key=("nr_alteracao", "nm_rotina"),
)
VALID_PERSON_CHANGES = Table(
    "valid_person_changes", SCHEMAS["log_alteracao"], key=("nr_alteracao",)
)
PROTECTED_ROWS = Table(
    "protected_rows",
    f"""nr_alteracao bigint, dt_alteracao timestamp_ntz, nm_tabela string, nm_usuario string, cd_pessoa string,
    nr_seq_marca bigint, cd_equipamento bigint, nr_seq_registro bigint, {IMAGE_COLUMNS}""",
    key=("nr_alteracao",),
)
DEATH_FOLLOW_UPS = Table(
    "death_follow_ups",
    """nr_alteracao bigint, cd_pessoa string, dt_obito timestamp_ntz, nm_usuario string, nm_rotina string,
    dt_registro timestamp_ntz""",
    key=("nr_alteracao",),
)


def alters_protected_row(protected_tables: Sequence[str] = PROTECTED_TABLES) -> Column:
    """Return whether a change updates or deletes a row of an append-only table."""
    return col("nm_tabela").isin(*protected_tables) & expr(
        "ie_operacao in ('UPDATE', 'DELETE')"
    )


def check_allowed_values(
    changes: DataFrame,
    lookups: DataFrame,
    field: str = "ie_sexo",
    lookup_name: str = "SEXO",
) -> DataFrame:
    """Add `ds_valor` (the field's new value) and `ds_permitidos` (null if valid, otherwise the allowed values)."""
    lookup_values = register(lookups, lookup_name, "ds_nome").filter("ds_nome != ''")
    allowed_values = lookup_values.agg(sort_array(collect_set("ds_nome"))).scalar()
    allowed_values_sql = "if(array_contains(allowed, ds_valor), null, array_join(allowed, ', ')) as ds_permitidos"
    with_allowed_values = changes.withColumns(
        {"ds_valor": col(f"depois.{field}"), "allowed": allowed_values}
    )
    return with_allowed_values.selectExpr("* except (allowed)", allowed_values_sql)


def validate_deaths(
    feed: DataFrame, encounters: DataFrame, lookups: DataFrame
) -> DataFrame:
    """Deduplicate death updates and add the rejection reason as `ds_motivo` (null if valid).

    Every input change is assumed to record a death. It is rejected if the patient had an open encounter at the time
    of the change or if the user lacks permission, checked in that order.
    """
    deaths = materialize(deduplicate_changes(feed))
    if deaths.isEmpty():
        return deaths.withColumn("ds_motivo", lit(None).cast("string"))
    intervals = semi_join(encounters, deaths, ["cd_pessoa"]).select(
        "cd_pessoa",
        "dt_entrada",
        coalesce("dt_alta", instant(datetime.max)).alias("dt_alta"),
    )
    with_max_end = add_max_interval_end(
        deaths,
        intervals,
        ["cd_pessoa"],
        ("dt_alteracao", "nr_alteracao"),
        ("dt_entrada", "dt_alta"),
    )
    authorized_users = register(
        lookups, "PERMISSAO_OBITO", "ds_nome as nm_usuario", "true as permitted"
    ).distinct()
    return with_max_end.join(authorized_users, "nm_usuario", "left").selectExpr(
        *feed.columns,
        "case when reach > dt_alteracao then 'FICHA_ABERTA' when permitted is null then 'SEM_PERMISSAO' end ds_motivo",
    )


def apply_guards(
    feed: DataFrame,
    encounters: DataFrame,
    lookups: DataFrame,
    protected_tables: Sequence[str],
) -> DataFrame:
    """Add `ds_motivo` from the first failing guard, or null if all three pass. Duplicates may remain."""
    deaths = materialize(
        validate_deaths(feed.filter(IS_DEATH_UPDATE), encounters, lookups)
    )
    changes = deaths.unionByName(
        feed.filter(f"not ({IS_DEATH_UPDATE})"), allowMissingColumns=True
    )
    is_person_upsert = "nm_tabela = 'PESSOA' and ie_operacao in ('INSERT', 'UPDATE')"
    reason = (
        when(alters_protected_row(protected_tables), "IMUTAVEL")
        .when(
            expr(f"{is_person_upsert} and ds_permitidos is not null"), "VALOR_INVALIDO"
        )
        .otherwise(col("ds_motivo"))
    )
    return check_allowed_values(changes, lookups).withColumn("ds_motivo", reason)


def quarantine_changes(
    warehouse: Warehouse,
    rejected: DataFrame,
    reasons: Sequence[str],
    job_name: str,
    now: datetime,
) -> None:
    """Quarantine changes with a user-facing message. Expects deduplicated rows whose `ds_motivo` is in `reasons`."""
    messages = (
        when(col("ds_motivo") == reason, render_template(REJECTION_MESSAGES[reason]))
        for reason in reasons
    )
    audit_columns = {
        "ds_mensagem": coalesce(*messages),
        "nm_rotina": lit(job_name),
        "dt_registro": instant(now),
    }
    warehouse.append_new(REJECTED_CHANGES, rejected.withColumns(audit_columns))


def quarantine_invalid_values(
    warehouse: Warehouse, validated: DataFrame, job_name: str, now: datetime
) -> None:
    """Quarantine the changes that failed `check_allowed_values`."""
    invalid = deduplicate_changes(
        validated.filter("ds_permitidos is not null")
    ).withColumn("ds_motivo", lit("VALOR_INVALIDO"))
    quarantine_changes(warehouse, invalid, ["VALOR_INVALIDO"], job_name, now)


def queue_death_follow_ups(
    warehouse: Warehouse, deaths: DataFrame, job_name: str, now: datetime
) -> None:
    """Queue accepted death updates for administrative follow-up. Expects deduplicated rows."""
    follow_up_columns = {
        "dt_obito": col("depois.dt_obito"),
        "nm_rotina": lit(job_name),
        "dt_registro": instant(now),
    }
    warehouse.append_new(DEATH_FOLLOW_UPS, deaths.withColumns(follow_up_columns))


def retract_changes(
    warehouse: Warehouse, table: Table, changes: DataFrame, job_name: str
) -> None:
    """Delete the rows a job wrote for the given changes. The table is rewritten only if it has matching rows."""
    stale_keys = changes.select("nr_alteracao", lit(job_name).alias("nm_rotina"))
    if (
        warehouse.exists(table)
        and not warehouse.read(table)
        .join(stale_keys, stale_keys.columns, "left_semi")
        .isEmpty()
    ):
        warehouse.rebuild(
            table,
            lambda: warehouse.read(table).join(
                stale_keys, stale_keys.columns, "left_anti"
            ),
        )


def guard_immutable_rows(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    protected_tables: Sequence[str] = PROTECTED_TABLES,
    now: datetime = EXTRACT_TIME,
) -> DataFrame:
    """Keep protected tables, such as signed reports, append-only and return whether each change was accepted."""
    warehouse = Warehouse(spark, warehouse_dir)
    reason = when(alters_protected_row(protected_tables), "IMUTAVEL")
    validated = read_table(spark, data_dir, "log_alteracao").withColumn(
        "ds_motivo", reason
    )
    protected_changes = validated.filter(col("nm_tabela").isin(*protected_tables))
    inserts = deduplicate_changes(
        protected_changes.filter("ie_operacao = 'INSERT'")
    ).select("*", "depois.*")
    rejected = deduplicate_changes(protected_changes.filter("ds_motivo is not null"))
    warehouse.together(
        lambda: warehouse.append_new(PROTECTED_ROWS, inserts),
        lambda: quarantine_changes(
            warehouse, rejected, ["IMUTAVEL"], "guard_immutable_rows", now
        ),
    )
    results = validated.select(
        "nr_alteracao",
        "nm_tabela",
        "ie_operacao",
        yes_no_flag("ds_motivo is null").alias("ie_aceito"),
    )
    message = when(
        col("ie_aceito") == "N", render_template(REJECTION_MESSAGES["IMUTAVEL"])
    )
    return results.distinct().withColumn("ds_mensagem", message)


def validate_allowed_values(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    now: datetime = EXTRACT_TIME,
) -> DataFrame:
    """Reject patient changes whose sex value is not in the lookup table, and report the allowed values."""
    warehouse = Warehouse(spark, warehouse_dir)
    job_name = "validate_allowed_values"
    feed, lookups = read_tables(spark, data_dir, "log_alteracao", "cadastro")
    validated = check_allowed_values(
        filter_changes(feed, "PESSOA", "INSERT", "UPDATE"), lookups
    )
    warehouse.together(
        lambda: warehouse.append_new(
            VALID_PERSON_CHANGES,
            deduplicate_changes(validated.filter("ds_permitidos is null")),
        ),
        lambda: quarantine_invalid_values(warehouse, validated, job_name, now),
    )
    rejected = warehouse.read(REJECTED_CHANGES).filter(col("nm_rotina") == job_name)
    results = warehouse.read(VALID_PERSON_CHANGES).unionByName(
        rejected, allowMissingColumns=True
    )
    new_value = expr("depois.ie_sexo as ds_valor")
    accepted_flag = yes_no_flag("ds_permitidos is null").alias("ie_aceito")
    return results.select(
        "nr_alteracao", "cd_pessoa", new_value, accepted_flag, "ds_permitidos"
    )


def validate_death_date(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    now: datetime = EXTRACT_TIME,
) -> DataFrame:
    """Accept a death update only if the user is authorized and the patient has no open encounter.

    Return every patient update with its outcome and the resulting date of death.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    feed, encounters, lookups = read_tables(
        spark, data_dir, "log_alteracao", "atendimento", "cadastro"
    )
    deaths = materialize(
        validate_deaths(feed.filter(IS_DEATH_UPDATE), encounters, lookups)
    )
    rejected = deaths.filter("ds_motivo is not null")
    warehouse.together(
        lambda: queue_death_follow_ups(
            warehouse, deaths.filter("ds_motivo is null"), "validate_death_date", now
        ),
        lambda: quarantine_changes(
            warehouse, rejected, DEATH_REJECTION_REASONS, "validate_death_date", now
        ),
    )
    other_updates = (
        filter_changes(feed, "PESSOA", "UPDATE")
        .filter(f"not ({IS_DEATH_UPDATE})")
        .selectExpr(
            "nr_alteracao",
            "cd_pessoa",
            "'SEM_OBITO' as ds_resultado",
            "depois.dt_obito",
        )
    )
    return deaths.selectExpr(
        "nr_alteracao",
        "cd_pessoa",
        "coalesce(ds_motivo, 'REGISTRADO') as ds_resultado",
        "if(ds_motivo is null, depois.dt_obito, null) as dt_obito",
    ).unionByName(other_updates.distinct())
