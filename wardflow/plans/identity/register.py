"""The warehouse copy of the patient register, which several jobs upsert into.

Each extract is loaded once and bucketed by patient code. Updates append only the changed patients, as newer row
versions in the same buckets, so neither updates nor reads shuffle the register.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import desc_nulls_last, row_number, zeroifnull

from wardflow.sources.extract import read_table, get_table_version
from wardflow.sources.schemas import SCHEMAS
from wardflow.sources.warehouse import Table, Warehouse


def _keep_latest_versions(rows: DataFrame) -> DataFrame:
    # Each patient has few versions, and a window allows column pruning, unlike an aggregate over whole rows.
    version_rank = row_number().over(
        Window.partitionBy("cd_pessoa").orderBy(desc_nulls_last("nr_versao"))
    )
    return rows.withColumn("_age", version_rank).filter("_age = 1").drop("_age")


# Columns added to the source schema: the run that resolved the identity, the last applied change, a soft-delete flag,
# the last change applied to the date of death and the extracted date it replaced, a flag for patients enrolled from an
# external booking, and the row version.
PATIENTS = Table(
    "patient_register",
    f"""{SCHEMAS["pessoa"]}, nr_processamento bigint, nr_alteracao bigint, ie_excluido string,
    nr_alteracao_obito bigint, dt_obito_extraido timestamp_ntz, ie_encaminhado string, nr_versao int""",
    key=("cd_pessoa",),
    merge=_keep_latest_versions,
    bucketed=True,
)
# Legacy register table from before version 0.3. It is read once, to migrate to the bucketed table.
UNBUCKETED_PATIENTS = Table("patients", PATIENTS.schema, PATIENTS.key)

IS_NOT_DELETED = "not ie_excluido <=> 'S'"
IS_UNRESOLVED = "identificador_dw is null or identificador_dw = 0"
IS_RESOLVED = "identificador_dw != 0"

# Columns set by jobs, mapped to the condition under which their stored values override a new extract. The source system
# takes precedence when it supplies an identity or has since changed the date of death.
_JOB_MANAGED_COLUMNS = {
    "identificador_dw nr_processamento": "stored.nr_processamento is not null and nvl(fresh.identificador_dw, 0) = 0",
    "ie_sexo nr_celular ie_excluido nr_alteracao": "stored.nr_alteracao is not null",
    "dt_obito nr_alteracao_obito dt_obito_extraido": (
        "stored.nr_alteracao_obito is not null and stored.dt_obito_extraido <=> fresh.dt_obito"
    ),
    "nr_versao": "true",
}
_IS_ENROLLED_ONLY = "is_extracted is null and stored.ie_encaminhado = 'S'"
_EXTRACT_LABEL_PREFIX = "extract-"


class PatientRegister:
    """The stored patient register, reconciled with a given extract."""

    def __init__(self, warehouse: Warehouse, data_dir: str):
        self._warehouse = warehouse
        # Get the version before the data, so a file arriving in between triggers a reload next time and is not missed.
        self._version = get_table_version(warehouse.spark, data_dir, "pessoa")
        self._extracted = read_table(warehouse.spark, data_dir, "pessoa")

    def patients(self) -> DataFrame:
        """Return the extract's patients with job updates applied, including soft-deleted patients.

        Patients missing from the extract are kept only if they were enrolled here or appear in the change feed.
        """
        return self._warehouse.read(PATIENTS) if self._is_copied() else self._overlaid()

    def update(
        self, transform: Callable[[DataFrame], DataFrame], label: str = ""
    ) -> None:
        """Apply `transform` to the stored patients and upsert the rows it returns, once per label."""

        def build_next_versions() -> DataFrame:
            updates = PATIENTS.conform(transform(self._warehouse.read(PATIENTS)))
            return updates.withColumn("nr_versao", zeroifnull("nr_versao") + 1)

        if not self._is_copied():
            self._warehouse.rebuild(
                PATIENTS,
                self._overlaid,
                f"{_EXTRACT_LABEL_PREFIX}{len(self._copies())}-{self._version}",
            )
        self._warehouse.extend(PATIENTS, build_next_versions, label)

    def _copies(self) -> list[str]:
        return [
            label
            for label in self._warehouse.labels(PATIENTS)
            if label.startswith(_EXTRACT_LABEL_PREFIX)
        ]

    def _is_copied(self) -> bool:
        return any(label.endswith(f"-{self._version}") for label in self._copies()[-1:])

    def _overlaid(self) -> DataFrame:
        extracted = PATIENTS.conform(self._extracted)
        table = next(
            filter(self._warehouse.exists, (PATIENTS, UNBUCKETED_PATIENTS)), None
        )
        if table is None:
            return extracted
        override_rules = {
            name: _IS_ENROLLED_ONLY for name in extracted.columns if name != "cd_pessoa"
        }
        for names, condition in _JOB_MANAGED_COLUMNS.items():
            override_rules |= dict.fromkeys(names.split(), condition)
        is_modified = "coalesce(nr_processamento, nr_alteracao, nr_alteracao_obito) is not null or ie_encaminhado = 'S'"
        columns = (
            f"if({condition}, stored.{name}, fresh.{name}) as {name}"
            for name, condition in override_rules.items()
        )
        return (
            extracted.selectExpr("*", "true as is_extracted")
            .alias("fresh")
            .join(
                self._warehouse.read(table).filter(is_modified).alias("stored"),
                "cd_pessoa",
                "full",
            )
            .filter(
                f"is_extracted or stored.nr_alteracao is not null or {_IS_ENROLLED_ONLY}"
            )
            .selectExpr("cd_pessoa", *columns)
        )
