"""HTML reports for identity resolution runs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, date_format, desc, get, lit, when

from wardflow.functions.text import render_template
from wardflow.functions.times import truncate_to_day
from wardflow.sources.files import publish_files

# Report text, kept exactly as its readers expect it.
SECTIONS = ("Pacientes atualizados", "Pacientes não atualizados")
PATIENT_LINE = (
    "{nm_pessoa} - Dta. nasc.: {born} - COD CLIENTE: {nr_prontuario}{nr_pront_dv}<br>"
)
REASON_LINE = "Motivo: <i>{reason}</i><br>"
ERROR_REASON = "Erro Oracle - TI observar logs."
HEADING = "{number} - EXECUÇÃO ROTINA ATUALIZACAO IDENTIFICACAO"
EMPTY_REPORT_TEXT = "Sem atualizações"

FILE_NAME_TEMPLATE = "identity-run-{}.html"

_PAGE_HEADER = """<!DOCTYPE html>
<html lang="pt-BR">
<head><meta charset="UTF-8"><title>{heading}</title></head>
<body style="font-family: sans-serif">
<header><h1>{heading}</h1><p>Data: {day}</p></header>"""
_PAGE_FOOTER = (
    "<footer><hr>Fim da execução {nr_processamento}</footer>\n</body>\n</html>"
)


def build_report_lines(log: DataFrame, patients: DataFrame) -> DataFrame:
    """Build one report line per run and patient in the log, with `section` as an index into `SECTIONS`.

    Patient names are rendered verbatim; any HTML in them is not escaped.
    """
    birth_date = _format_date("dt_nascimento")
    reason = when(col("ie_atualizacao_sistema") == "E", ERROR_REASON).otherwise(
        col("ds_observacao")
    )
    is_updated = col("id_ident_atual") == "S"
    reason_line = when(is_updated, "").otherwise(
        render_template(REASON_LINE, reason=reason)
    )
    return log.join(patients.drop("nr_processamento"), "cd_pessoa").select(
        "nr_processamento",
        "cd_pessoa",
        "id_ident",
        when(is_updated, 0).otherwise(1).alias("section"),
        concat(render_template(PATIENT_LINE, born=birth_date), reason_line).alias(
            "ds_linha"
        ),
    )


def write_html_reports(runs: DataFrame, lines: DataFrame, output_dir: str) -> None:
    """Write one HTML file per row of `runs` (nr_processamento, dt_execucao), in a single job on the executors.

    Lines in each section are sorted by descending patient code, and empty sections are omitted. The surrounding markup
    is added as extra rows, which are positioned by sorting on `section` and `part`.
    """

    def build_markup(
        df: DataFrame, section: Column | int, part: int, line: Column | str
    ) -> DataFrame:
        columns = {"section": lit(section), "part": lit(part), "line": lit(line)}
        return df.withColumns(columns).select("nr_processamento", *columns)

    lines = lines.join(runs, "nr_processamento", "left_semi")
    sections = lines.select("nr_processamento", "section").distinct()
    heading = render_template(HEADING, number=col("nr_processamento"))
    title = get(lit(list(SECTIONS)), "section")
    markup_rows = (
        build_markup(
            runs,
            -1,
            0,
            render_template(
                _PAGE_HEADER, heading=heading, day=_format_date("dt_execucao")
            ),
        )
        .union(
            build_markup(
                runs.join(sections, "nr_processamento", "left_anti"),
                0,
                0,
                f"<p><b>{EMPTY_REPORT_TEXT}</b></p>",
            )
        )
        .union(
            build_markup(
                sections,
                col("section"),
                -1,
                render_template("<section><h2>{title}:</h2><p>", title=title),
            )
        )
        .union(build_markup(sections, col("section"), 1, "</p></section>"))
        .union(build_markup(runs, len(SECTIONS), 0, render_template(_PAGE_FOOTER)))
    )
    body_rows = lines.selectExpr(
        "nr_processamento", "section", "0 as part", "ds_linha as line", "cd_pessoa"
    )
    page_rows = body_rows.unionByName(markup_rows, allowMissingColumns=True)
    publish_files(
        page_rows,
        "nr_processamento",
        ["section", "part", desc("cd_pessoa")],
        output_dir,
        FILE_NAME_TEMPLATE,
    )


def _format_date(timestamp_col: str) -> Column:
    return date_format(truncate_to_day(timestamp_col), "dd/MM/yyyy")
