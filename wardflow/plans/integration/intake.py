"""Ingest the scheduler's files into staging."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from wardflow.sources.delimited import (
    SEPARATOR,
    CORRUPT_RECORD_COLUMN,
    parse_records,
    stream_files,
)
from wardflow.sources.extract import stream_table
from wardflow.sources.schemas import (
    DELIVERED_CANCELLATION_COLUMNS,
    STAGED_BOOKING_COLUMNS,
    STAGED_CANCELLATION_COLUMNS,
    Layout,
    layout_to_schema,
)
from wardflow.sources.scratch import materialize
from wardflow.sources.warehouse import Table, Warehouse
from wardflow.streaming.runner import (
    AVAILABLE_NOW,
    MicroBatch,
    StreamTrigger,
    run_stream,
)


@dataclass(frozen=True)
class FileSource:
    """A file type delivered by the scheduler, with its staging and quarantine tables."""

    name: str
    layout: Layout
    separator: str = SEPARATOR

    @property
    def staged(self) -> Table:
        """The staging table for records that pass layout validation."""
        return Table(
            f"staged_{self.name}",
            f"{layout_to_schema(self.layout)}, nm_arquivo string, nr_registro int",
        )

    @property
    def quarantined(self) -> Table:
        """The quarantine table for invalid records and their rejection reasons."""
        rejection_schema = f"ds_motivo string, ds_colunas_longas string, {CORRUPT_RECORD_COLUMN} string"
        return Table(
            f"quarantined_{self.name}", f"{self.staged.schema}, {rejection_schema}"
        )


BOOKING_FILES = FileSource("bookings", STAGED_BOOKING_COLUMNS)
CANCELLATION_FILES = FileSource("cancellations", STAGED_CANCELLATION_COLUMNS)
STORED_CANCELLATION_FILES = FileSource(
    "delivered_cancellations", DELIVERED_CANCELLATION_COLUMNS, ","
)


def validate_layout(records: DataFrame, layout: Layout) -> DataFrame:
    """Add `ds_colunas_longas` (columns that exceed their width) and `ds_motivo` (rejection reason, null if valid).

    An invalid header rejects every record in the file, because any value could be in the wrong column.
    """
    width_checks = []
    for name, data_type, width in sorted(layout):
        if width:
            limit = "9" * width
            exceeds_width = (
                f"length({name}) > {width}"
                if data_type == "string"
                else f"{name} > {limit} or {name} < -{limit}"
            )
            width_checks.append(f"if({exceeds_width}, '{name}', null)")
    return records.selectExpr(
        "*", f"concat_ws(',', {', '.join(width_checks)}) as too_long"
    ).selectExpr(
        "* except (too_long)",
        "nullif(too_long, '') as ds_colunas_longas",
        f"""case when not has_header then 'CABECALHO_INVALIDO'
                 when {CORRUPT_RECORD_COLUMN} is not null then 'LINHA_ILEGIVEL'
                 when too_long != '' then 'VALOR_LONGO' end as ds_motivo""",
    )


def ingest_files(
    warehouse: Warehouse, source: FileSource, files: DataFrame, pace: StreamTrigger
) -> DataFrame:
    """Stage the valid records from a file stream, quarantine the rest, and return all records with `ie_aceito`.

    The stream's checkpoint tracks ingested files, so they are not loaded again.
    """

    def load_batch(batch: MicroBatch) -> None:
        parsed = materialize(parse_records(batch.rows, source.layout, source.separator))
        records = validate_layout(parsed, source.layout)
        warehouse.together(
            lambda: warehouse.append(
                source.staged, records.filter("ds_motivo is null"), batch.label
            ),
            lambda: warehouse.append(
                source.quarantined, records.filter("ds_motivo is not null"), batch.label
            ),
        )

    run_stream(files, warehouse, f"{source.name}-files", load_batch, pace)
    staged = warehouse.read(source.staged).withColumn("ie_aceito", lit("S"))
    quarantined = warehouse.read(source.quarantined).withColumn("ie_aceito", lit("N"))
    return staged.unionByName(quarantined, allowMissingColumns=True)


def take_in_booking_files(
    spark: SparkSession,
    delivery_dir: str,
    warehouse_dir: str | None = None,
    pace: StreamTrigger = AVAILABLE_NOW,
) -> DataFrame:
    """Ingest the scheduler's new booking files into staging and return every record's validation result."""
    files = stream_files(spark, delivery_dir, pace.files_per_batch)
    records = ingest_files(Warehouse(spark, warehouse_dir), BOOKING_FILES, files, pace)
    return records.select(
        "nr_sequencia",
        "ie_aceito",
        "ds_colunas_longas",
        "nm_cliente",
        "ds_endereco",
        "nr_cep",
    )


def take_in_cancellation_files(
    spark: SparkSession,
    delivery_dir: str,
    warehouse_dir: str | None = None,
    pace: StreamTrigger = AVAILABLE_NOW,
) -> DataFrame:
    """Ingest the scheduler's new cancellation files into staging and return every record's validation result."""
    files = stream_files(spark, delivery_dir, pace.files_per_batch)
    records = ingest_files(
        Warehouse(spark, warehouse_dir), CANCELLATION_FILES, files, pace
    )
    return records.select(
        "nr_sequencia",
        "ie_aceito",
        "ds_colunas_longas",
        "id_age_consulta_hor",
        "id_motivo",
    )


def stored_cancellation_intake(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    pace: StreamTrigger = AVAILABLE_NOW,
) -> DataFrame:
    """Ingest new cancellation files stored as text in the extract and return every record's validation result."""
    files = stream_table(spark, data_dir, "arquivo_cancelamento", pace.files_per_batch)
    files = files.selectExpr("string(nr_arquivo) as nm_arquivo", "ds_conteudo")
    return ingest_files(
        Warehouse(spark, warehouse_dir), STORED_CANCELLATION_FILES, files, pace
    ).selectExpr(
        "bigint(nm_arquivo) as nr_arquivo",
        "nr_registro",
        "ie_aceito",
        "ds_motivo",
        "ds_colunas_longas",
        "id_age_consulta_hor",
        "id_motivo",
    )
