"""Trace chains of rescheduled appointments."""

from pyspark.sql import DataFrame, SparkSession

from wardflow.operators.graph import find_roots
from wardflow.operators.keyed import lookup_join
from wardflow.sources.extract import read_table
from wardflow.sources.scratch import materialize


def trace_reschedules(appointments: DataFrame) -> DataFrame:
    """Return the root appointment, reschedule count and delay in days for each replacement appointment.

    An appointment whose parent is missing is its own root. One whose chain reaches a cycle has no root.
    Only replaced appointments are traversed, once each, regardless of how many replacements they have.
    """
    replacements = appointments.filter("nr_seq_origem is not null")
    replaced = materialize(
        appointments.selectExpr(
            "nr_sequencia as node", "nr_seq_origem as parent", "dt_agenda as planned"
        ).join(
            replacements.selectExpr("nr_seq_origem as node").distinct(),
            "node",
            "left_semi",
        )
    )
    edges = materialize(
        replaced.join(replaced.selectExpr("node as parent"), "parent", "left_semi")
    )
    root_nodes = replaced.join(edges, "node", "left_anti").selectExpr(
        "node", "node as root", "0L as steps"
    )
    origins = (
        find_roots(edges)
        .unionByName(root_nodes)
        .join(replaced.selectExpr("node as root", "planned"), "root", "left")
        .selectExpr(
            "node as nr_seq_origem", "true as origin_exists", "root", "steps", "planned"
        )
    )
    return lookup_join(replacements, origins, "nr_seq_origem").selectExpr(
        "nr_sequencia",
        "if(origin_exists, root, nr_sequencia) as nr_seq_raiz",
        "int(if(origin_exists, steps + 1, 0)) as qt_remarcacoes",
        "datediff(date(dt_agenda), date(if(origin_exists, planned, dt_agenda))) as qt_dias_adiados",
        "if(nr_seq_raiz is null, 'S', 'N') as ie_ciclo",
    )


def reschedule_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each rescheduled appointment back to the original one, and measure how long care was delayed."""
    return trace_reschedules(read_table(spark, data_dir, "agenda_cliente"))
