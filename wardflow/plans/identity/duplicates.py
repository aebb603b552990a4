"""Detect duplicate registrations linked directly or transitively by a health card or tax number.

Pairwise comparison is avoided because a single identifier may be shared by a very large number of registrations.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, expr

from wardflow.functions.identifiers import build_document_keys
from wardflow.operators.graph import connected_components, find_nearest_labels
from wardflow.operators.keyed import lookup_join
from wardflow.plans.identity.register import IS_RESOLVED, IS_UNRESOLVED
from wardflow.sources.extract import read_table
from wardflow.sources.scratch import materialize


def cluster_duplicates(patients: DataFrame) -> DataFrame:
    """Return each registration's master code (the smallest patient code in its cluster) and cluster size."""
    shared_ids = _find_shared_identifiers(patients)
    duplicates = materialize(
        connected_components(
            shared_ids.selectExpr("first_holder as a", "cd_pessoa as b")
        )
    )
    sizes = duplicates.groupBy("component").agg(expr("count(*) + 1 as size"))
    members = lookup_join(duplicates, sizes, "component").unionByName(
        sizes.withColumn("node", col("component"))
    )
    return patients.join(members, expr("cd_pessoa = node"), "left").selectExpr(
        "cd_pessoa",
        "coalesce(component, cd_pessoa) as cd_pessoa_mestre",
        "coalesce(size, 1) as qt_cadastros",
    )


def propagate_identities(patients: DataFrame) -> DataFrame:
    """Return the hop count from unresolved registrations to the nearest resolved ones, and their identity if unique.

    The graph's nodes are identifiers: an unresolved registration with two identifiers forms an edge between them.
    """
    shared_ids = materialize(_find_shared_identifiers(patients).drop("first_holder"))
    start_nodes = shared_ids.filter(IS_UNRESOLVED).selectExpr(
        "cd_pessoa as asker", "number as node"
    )
    edges = start_nodes.groupBy("asker").agg(
        expr("min(node) as a"), expr("max(node) as b")
    )
    labels = shared_ids.filter(IS_RESOLVED).selectExpr(
        "number as node", "identificador_dw as label"
    )
    return find_nearest_labels(edges, labels, start_nodes).selectExpr(
        "asker as cd_pessoa",
        "int(distance + 1) as qt_passos",
        "labels as qt_identidades",
        "if(labels = 1, label, null) as id_ident",
    )


def duplicate_patient_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each person's duplicate registrations under one master registration."""
    return cluster_duplicates(read_table(spark, data_dir, "pessoa"))


def inherit_identity_from_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer missing master identities from each patient's nearest resolved duplicate registration."""
    return propagate_identities(read_table(spark, data_dir, "pessoa"))


def _find_shared_identifiers(patients: DataFrame) -> DataFrame:
    """Return one row per registration and shared identifier (`number`), with its lowest patient code (`first_holder`)."""
    identifiers = patients.select(
        "cd_pessoa",
        "identificador_dw",
        explode(array(*build_document_keys())).alias("number"),
    )
    identifiers = identifiers.filter("number is not null")
    id_stats = identifiers.groupBy("number").agg(
        expr("count(*) as holders"), expr("min(cd_pessoa) as first_holder")
    )
    return lookup_join(
        identifiers, id_stats.filter("holders > 1").drop("holders"), "number", "inner"
    )
