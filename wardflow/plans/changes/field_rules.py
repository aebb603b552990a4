"""Validate fields of any source table against configurable allowed values."""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    isnotnull,
    lit,
    sort_array,
    struct,
    when,
)

from wardflow.defaults import EXTRACT_TIME
from wardflow.functions.text import render_template, yes_no_flag, null_if_empty
from wardflow.plans.changes.feed import ROW_KEYS, deduplicate_changes
from wardflow.plans.changes.guards import quarantine_changes
from wardflow.sources.extract import read_tables, register
from wardflow.sources.schemas import IMAGE_FIELDS, SCHEMAS
from wardflow.sources.scratch import materialize
from wardflow.sources.warehouse import Table, Warehouse

DEFAULT_RULES = (
    "PESSOA.ie_sexo=@SEXO.ds_nome",
    "MAT_MARCA.nr_seq_marca=@MARCA.nr_sequencia",
    "MAT_MARCA.cd_equipamento=@EQUIPAMENTO.nr_sequencia",
    "MAT_MARCA.nr_seq_status_aval=1,2,3",
)
FIELD_MESSAGE = "Campo {field}: valor '{value}' inválido. Informe {allowed}."

RULE_COMPLIANT_CHANGES = Table(
    "changes_within_rules", SCHEMAS["log_alteracao"], key=("nr_alteracao",)
)

_RULE_PATTERN = re.compile(r"(\w+)\.(\w+)=(?:@(\w+)\.(\w+)|([^@].*))")


@dataclass(frozen=True)
class FieldRule:
    """An allowed-values constraint on a key column or field of a source table.

    The allowed values are either listed in `values` or looked up in `column` of the reference table `register`.
    """

    table: str
    field: str
    values: tuple[str | int, ...] = ()
    register: str | None = None
    column: str = "ds_nome"

    def __post_init__(self):
        if self.field not in (*ROW_KEYS, *IMAGE_FIELDS):
            raise ValueError(f"Unknown field: {self.field}")

    @classmethod
    def parse(cls, text: str) -> "FieldRule":
        """Parse a rule of the form `TABLE.field=a,b,c` or `TABLE.field=@REGISTER.column`."""
        if not (match := _RULE_PATTERN.fullmatch(text)):
            raise ValueError(
                f"A rule is TABLE.field=a,b,c or TABLE.field=@REGISTER.column, not {text!r}"
            )
        table, field, register_name, column, values = match.groups()
        return (
            cls(table, field, tuple(values.split(",")))
            if values
            else cls(table, field, (), register_name, column)
        )

    @property
    def value(self) -> Column:
        """The field's value in a change, cast to string, or null if it is empty."""
        return null_if_empty(
            col(self.field if self.field in ROW_KEYS else f"depois.{self.field}").cast(
                "string"
            )
        )


def add_rule_violations(
    changes: DataFrame, rules: Sequence[FieldRule], reference_data: DataFrame
) -> DataFrame:
    """Validate inserts and updates, adding the invalid fields as `ds_campos` and error messages as `ds_problemas`.

    Both columns are null for changes with no violations.
    """
    joined = changes
    violations = [lit(None).cast("struct<field string, message string>")]
    for i, rule in enumerate(rules):
        if rule.register:
            lookup_col = f"listed_{i}"
            values = register(
                reference_data, rule.register, f"string({rule.column}) as {lookup_col}"
            ).distinct()
            joined = joined.join(values, rule.value == col(lookup_col), "left")
            is_allowed = isnotnull(lookup_col)
            hint = f"um valor do cadastro {rule.register}"
        else:
            values = list(dict.fromkeys(map(str, rule.values)))
            is_allowed = rule.value.isin(values).eqNullSafe(True)
            hint = f"um destes valores: {', '.join(values)}"
        rule_applies = (col("nm_tabela") == rule.table) & col("ie_operacao").isin(
            "INSERT", "UPDATE"
        )
        message = render_template(
            FIELD_MESSAGE, field=lit(rule.field), value=rule.value, allowed=lit(hint)
        )
        violation = struct(lit(rule.field).alias("field"), message.alias("message"))
        violations.append(when(rule_applies & ~is_allowed, violation))
    return joined.withColumn(
        "problems", sort_array(array_distinct(array(*violations)))
    ).selectExpr(
        *changes.columns,
        "nullif(array_join(array_distinct(problems.field), ','), '') as ds_campos",
        "nullif(array_join(problems.message, ' '), '') as ds_problemas",
    )


def guard_fields_by_rules(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    rules: Sequence[str] | Sequence[FieldRule] = DEFAULT_RULES,
    now: datetime = EXTRACT_TIME,
) -> DataFrame:
    """Quarantine changes that violate a field rule, and return each change's validation result and invalid fields.

    Each rule is a `FieldRule` or a string of the form `TABLE.field=a,b,c` or `TABLE.field=@REGISTER.column`.
    """
    rules = [FieldRule.parse(rule) if isinstance(rule, str) else rule for rule in rules]
    warehouse = Warehouse(spark, warehouse_dir)
    feed, reference_data = read_tables(spark, data_dir, "log_alteracao", "cadastro")
    validated = materialize(
        add_rule_violations(deduplicate_changes(feed), rules, reference_data)
    )
    rejected = validated.filter("ds_campos is not null").withColumn(
        "ds_motivo", lit("CAMPOS_INVALIDOS")
    )
    warehouse.together(
        lambda: warehouse.append_new(
            RULE_COMPLIANT_CHANGES, validated.filter("ds_campos is null")
        ),
        lambda: quarantine_changes(
            warehouse, rejected, ["CAMPOS_INVALIDOS"], "guard_fields_by_rules", now
        ),
    )
    return validated.select(
        "nr_alteracao",
        "nm_tabela",
        yes_no_flag("ds_campos is null").alias("ie_aceito"),
        "ds_campos",
    )
