"""Data quality checks for service records."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, expr

from wardflow.functions.times import instant
from wardflow.operators.temporal import count_overlaps
from wardflow.plans.inpatients.stays import HAS_PENDING_REQUEST, IS_INPATIENT
from wardflow.sources.extract import read_tables

# Row-level rules that need only a record and its patient, mapped to their violation conditions.
RECORD_RULES = {
    "SEM_PACIENTE": "registered is null",
    "SEM_ENTRADA": "dt_entrada is null",
    "ALTA_ANTES_DA_ENTRADA": "dt_alta < dt_entrada",
    "ENTRADA_APOS_OBITO": "dt_entrada > dt_obito",
    "ALTA_COM_PENDENCIA": "dt_alta is not null and waits_for_request",
}


def find_rule_violations(records: DataFrame, patients: DataFrame) -> DataFrame:
    """Return one row per record and violated rule, covering `RECORD_RULES` and overlapping stays."""
    checks = ", ".join(
        f"if({condition}, '{rule}', null)" for rule, condition in RECORD_RULES.items()
    )
    row_violations = (
        records.withColumn(
            "waits_for_request", expr(f"{IS_INPATIENT} and {HAS_PENDING_REQUEST}")
        )
        .join(
            patients.selectExpr("cd_pessoa", "dt_obito", "true as registered"),
            "cd_pessoa",
            "left",
        )
        .selectExpr("nr_ficha", f"explode(array({checks})) as ds_regra")
        .filter("ds_regra is not null")
    )
    stays = (
        records.filter(f"{IS_INPATIENT} and cd_pessoa is not null")
        .withColumn("dt_alta", coalesce("dt_alta", instant(datetime.max)))
        .filter("dt_alta > dt_entrada")
    )
    overlapping = count_overlaps(
        stays, ["cd_pessoa"], "nr_ficha", ("dt_entrada", "dt_alta")
    ).filter("overlaps > 0")
    return row_violations.unionByName(
        overlapping.selectExpr("nr_ficha", "'INTERNACAO_SOBREPOSTA' as ds_regra")
    )


def service_record_inconsistencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """List service records that are internally inconsistent or conflict with the patient register or another stay."""
    return find_rule_violations(*read_tables(spark, data_dir, "atendimento", "pessoa"))
