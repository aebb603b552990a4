"""Exam method lists and rankings for appointments."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, expr, row_number

from wardflow.functions.times import truncate_to_month
from wardflow.operators.ordered import concat_in_order
from wardflow.plans.scheduling.appointments import IS_ACTIVE
from wardflow.sources.extract import read_tables, register

# Abbreviated prefixes of method descriptions, mapped to their expansions.
ABBREVIATIONS = {
    "TC ": "TOMOGRAFIA COMPUTADORIZADA ",
    "RM ": "RESSONÂNCIA MAGNÉTICA ",
    "RX ": "RAIO-X ",
    "USG": "ULTRASSONOGRAFIA",
    "MMG": "MAMOGRAFIA",
}

# Output column for each option: principal, additional, or all methods.
OPTION_COLUMNS = {"P": "ds_principal", "A": "ds_adicionais", "T": "ds_todos"}
INVALID_OPTION_MESSAGE = "Opção inválida!"

# An appointment's principal method code, followed by its additional method codes.
METHOD_CODES_SQL = (
    "concat(array(nr_seq_proc_interno), coalesce(nr_seq_proc_adic, array()))"
)


def method_label_sql(prefix_column: str) -> str:
    """Build SQL for a label: the expanded three-character prefix, then up to 300 more characters of `ds_proc_exame`."""
    prefix = f"substring({prefix_column}, 1, 3)"
    when_clauses = " ".join(
        f"when '{short}' then '{full}'" for short, full in ABBREVIATIONS.items()
    )
    return f"concat_ws('', case {prefix} {when_clauses} else {prefix} end, substring(ds_proc_exame, 4, 300), ', ')"


def explode_method_codes(appointments: DataFrame) -> DataFrame:
    """Explode to one row per appointment and method code. `place` is 0 for the principal method, above 0 for the rest."""
    return appointments.selectExpr(
        "*", f"posexplode({METHOD_CODES_SQL}) as (place, nr_seq_metodo)"
    )


def build_method_lists(appointments: DataFrame, registers: DataFrame) -> DataFrame:
    """Build the three method lists in `OPTION_COLUMNS` for each service record, in appointment order."""
    labels = register(
        registers, "METODO", "nr_sequencia as nr_seq_metodo", "ds_nome", "ds_proc_exame"
    ).selectExpr(
        "nr_seq_metodo",
        f"{method_label_sql('ds_nome')} as_principal",
        f"{method_label_sql('ds_proc_exame')} as_additional",
    )
    methods = explode_method_codes(appointments.filter("nr_ficha is not null")).join(
        labels, "nr_seq_metodo", "left"
    )
    label_exprs = {
        "ds_principal": expr("if(place = 0, as_principal, null)"),
        "ds_adicionais": expr("if(place > 0, as_additional, null)"),
    }
    lists = concat_in_order(
        methods, ["nr_ficha"], ["nr_sequencia", "place"], label_exprs
    )
    return lists.withColumn(
        "ds_todos", expr("nullif(concat_ws('', ds_principal, ds_adicionais), '')")
    )


def get_top_booked_methods(
    appointments: DataFrame, registers: DataFrame, top: int
) -> DataFrame:
    """Return the `top` methods per sector and month, aggregating to one row per registered method before ranking."""
    counts = (
        explode_method_codes(
            appointments.filter(IS_ACTIVE).dropna(subset=["cd_setor", "dt_agenda"])
        )
        .groupBy(
            "cd_setor", truncate_to_month("dt_agenda").alias("dt_mes"), "nr_seq_metodo"
        )
        .agg(
            expr("count_if(place = 0) as qt_principal"),
            expr("count_if(place > 0) as qt_adicional"),
        )
        .join(
            register(
                registers,
                "METODO",
                "nr_sequencia as nr_seq_metodo",
                "ds_nome as ds_metodo",
            ),
            "nr_seq_metodo",
        )
    )
    total_count = expr("qt_principal + qt_adicional")
    rank = row_number().over(
        Window.partitionBy("cd_setor", "dt_mes").orderBy(
            total_count.desc(), "nr_seq_metodo"
        )
    )
    return counts.select(
        "cd_setor",
        "dt_mes",
        rank.alias("nr_posicao"),
        "nr_seq_metodo",
        "ds_metodo",
        "qt_principal",
        "qt_adicional",
    ).filter(col("nr_posicao") <= top)


def appointment_methods(
    spark: SparkSession,
    data_dir: str,
    option: str | None = None,
    record: int | None = None,
) -> DataFrame:
    """List each service record's exam methods as readable text: all three lists, or the one selected by `option`.

    If `record` is given, only that service record's appointments are read.
    """
    if option is not None and option not in OPTION_COLUMNS:
        raise ValueError(INVALID_OPTION_MESSAGE)
    appointments, registers = read_tables(spark, data_dir, "agenda_cliente", "cadastro")
    lists = build_method_lists(
        (
            appointments
            if record is None
            else appointments.filter(col("nr_ficha") == record)
        ),
        registers,
    )
    return lists.select("nr_ficha", OPTION_COLUMNS[option]) if option else lists


def top_methods_by_sector(
    spark: SparkSession, data_dir: str, top: int = 5
) -> DataFrame:
    """Rank the most-booked exam methods per sector and month, counting both principal and additional bookings."""
    return get_top_booked_methods(
        *read_tables(spark, data_dir, "agenda_cliente", "cadastro"), top
    )
