"""The warehouse copy of the staged bookings, which the load jobs update with the hospital's internal IDs."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import zeroifnull

from wardflow.operators.keyed import latest_per_key
from wardflow.sources.schemas import SCHEMAS
from wardflow.sources.warehouse import Table, Warehouse

# Extends the staging schema with a flag for numbered rows, patient match metadata and a row version.
STORED_BOOKINGS = Table(
    "stored_bookings",
    f"""{SCHEMAS["tbl_agendamento_consulta"]}, ie_numerado string, ds_criterio string, qt_candidatos bigint,
    nr_versao int""",
    key=("nr_sequencia",),
    merge=lambda df: latest_per_key(df, ["nr_sequencia"], ["nr_versao"]),
)


def upsert_bookings(
    warehouse: Warehouse,
    extracted: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
) -> None:
    """Apply `transform` to the stored and newly extracted bookings, and upsert only the rows it returns."""

    def build_updates() -> DataFrame:
        new_bookings = STORED_BOOKINGS.conform(
            warehouse.unseen(STORED_BOOKINGS, extracted)
        )
        updates = transform(warehouse.read(STORED_BOOKINGS).unionByName(new_bookings))
        return updates.withColumn("nr_versao", zeroifnull("nr_versao") + 1)

    warehouse.extend(STORED_BOOKINGS, build_updates)
