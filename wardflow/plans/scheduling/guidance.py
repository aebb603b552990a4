"""Patient guidance on how and when to attend an appointment."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, when

from wardflow.functions.text import yes_no_flag
from wardflow.sources.extract import read_tables, register

REMOTE_GUIDANCE_TEXT = (
    "Atendimento remoto: aguarde o contato da equipe no horário marcado."
)


def in_person_guidance_sql(address_sql: str, minutes_early_sql: str) -> str:
    """Build the SQL expression for the in-person guidance text. Both arguments are nullable SQL expressions."""
    return f"""'Atendimento presencial: compareça ' || coalesce('ao endereço ' || {address_sql}, 'à unidade')
        || coalesce(' com ' || {minutes_early_sql} || ' minutos de antecedência.', ' no horário marcado.')"""


def with_arrival_rules(appointments: DataFrame, registers: DataFrame) -> DataFrame:
    """Add the group's `remote` flag and the classification's early-arrival minutes, falling back to the group's."""
    classifications = register(
        registers,
        "CLASSIFICACAO",
        "nr_sequencia as cd_classificacao",
        "cd_grupo",
        "nr_min_antecedencia as own",
    )
    groups = register(
        registers,
        "GRUPO",
        "nr_sequencia as cd_grupo",
        "ie_remoto",
        "nr_min_antecedencia as inherited",
    )
    # Join the lookup tables one at a time: Spark can estimate the size of each up front, but not of their join.
    return (
        appointments.join(classifications, "cd_classificacao", "left")
        .join(groups, "cd_grupo", "left")
        .selectExpr(
            *appointments.columns,
            "ie_remoto <=> 'S' as remote",
            "nvl(own, inherited) as nr_min_antecedencia",
        )
    )


def build_guidance(appointments: DataFrame, registers: DataFrame) -> DataFrame:
    """Build the guidance for each appointment. Treatments use the sector's treatment address, if it has one."""
    sectors = register(
        registers,
        "SETOR",
        "nr_sequencia as cd_setor",
        "ds_endereco",
        "ds_endereco_tratamento",
    )
    address_sql = "coalesce(if(tp_agenda = 'TRATAMENTO', ds_endereco_tratamento, null), ds_endereco)"
    in_person_text = expr(in_person_guidance_sql("ds_endereco", "nr_min_antecedencia"))
    return (
        with_arrival_rules(appointments, registers)
        .join(sectors, "cd_setor", "left")
        .select(
            "nr_sequencia",
            yes_no_flag("remote").alias("ie_remoto"),
            expr("if(remote, null, nr_min_antecedencia) as nr_min_antecedencia"),
            expr(f"if(remote, null, {address_sql}) as ds_endereco"),
        )
        .withColumn(
            "ds_orientacao",
            when(col("ie_remoto") == "S", REMOTE_GUIDANCE_TEXT).otherwise(
                in_person_text
            ),
        )
    )


def attendance_guidance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate patient guidance for each appointment: remote instructions, or the address and how early to arrive."""
    return build_guidance(*read_tables(spark, data_dir, "agenda_cliente", "cadastro"))
