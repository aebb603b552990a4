"""Inpatient readmissions after discharge."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wardflow.functions.text import yes_no_flag
from wardflow.operators.temporal import join_next_other_event
from wardflow.plans.inpatients.stays import IS_INPATIENT
from wardflow.sources.extract import read_table


def find_readmissions(records: DataFrame, within_days: int) -> DataFrame:
    """Join each discharge to the patient's next admission at or after it, flagging those within `within_days`."""
    stays = records.filter(f"{IS_INPATIENT} and cd_pessoa is not null")
    with_next_admission = join_next_other_event(
        stays.filter("dt_alta >= dt_entrada").select(
            "cd_pessoa", "nr_ficha", "dt_alta"
        ),
        stays.select("cd_pessoa", "nr_ficha", "dt_entrada"),
        ["cd_pessoa"],
        probe_at=("dt_alta", "nr_ficha"),
        event_at=("dt_entrada", "nr_ficha"),
        subject="nr_ficha",
        strictly_later=False,
    )
    return with_next_admission.selectExpr(
        "nr_ficha",
        "cd_pessoa",
        "event.nr_ficha as nr_ficha_seguinte",
        "datediff(date(event.dt_entrada), date(dt_alta)) as qt_dias",
    ).withColumn("ie_reinternacao", yes_no_flag(col("qt_dias") <= within_days))


def readmissions_within_30_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each discharge that was followed by a readmission within 30 days."""
    return find_readmissions(read_table(spark, data_dir, "atendimento"), within_days=30)
