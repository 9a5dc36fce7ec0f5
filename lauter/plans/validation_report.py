"""Render the stored results of a validation run as a self-contained HTML report."""

from __future__ import annotations

from collections.abc import Sequence
from html import escape

from pyspark.sql import Row

from lauter.operators.expectations import RESULT_COLUMNS, TOLERANCE_COLUMNS

_REPORT_COLUMNS = (*RESULT_COLUMNS, *TOLERANCE_COLUMNS)

_HTML_TEMPLATE = """<!DOCTYPE html>
<html lang="en">
<head>
<meta charset="utf-8">
<title>{suite}: {verdict}</title>
<style>
  body {{ font-family: sans-serif; margin: 2em; }}
  table {{ border-collapse: collapse; }}
  th, td {{ border-bottom: 1px solid #ccc; padding: 0.4em 0.8em; text-align: left; }}
  tr.failed {{ background: #fde8e8; font-weight: bold; }}
</style>
</head>
<body>
<h1>{suite} on {target}: {verdict}</h1>
<p>Run {run_id}. {successful} of {evaluated} expectations were met.</p>
<table>
<tr>{header}</tr>
{lines}
</table>
</body>
</html>
"""


def render_report(results: Sequence[Row]) -> str:
    """Render the HTML report from one run's rows in the `validation_results` table."""
    first_result = results[0]
    return _HTML_TEMPLATE.format(
        suite=escape(first_result.expectation_suite_name),
        target=escape(first_result.validation_target),
        run_id=escape(first_result.run_id),
        verdict=_format_cell(first_result.suite_success),
        successful=sum(row.success for row in results),
        evaluated=len(results),
        header="".join(
            f"<th>{name.replace('_', ' ')}</th>" for name in _REPORT_COLUMNS
        ),
        lines="\n".join(
            map(_render_row, sorted(results, key=lambda row: row.entry_no))
        ),
    )


def _render_row(row: Row) -> str:
    values = row.asDict() | {"mostly": row.mostly and 100 * row.mostly}
    cells = "".join(
        f"<td>{_format_cell(values[name])}</td>" for name in _REPORT_COLUMNS
    )
    return f'<tr class="{_format_cell(row.success)}">{cells}</tr>'


def _format_cell(value: object) -> str:
    match value:
        case None:
            return ""
        case bool():
            return "passed" if value else "failed"
        case float():
            return f"{value:.3g}%"
    return escape(str(value))
