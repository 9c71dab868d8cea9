"""Render the Markdown report that accompanies an evaluation's summary tables."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Row

MAX_FILES_SHOWN = 50

_SECTION_TITLES = {
    "metric": "Metrics",
    "method": "Method",
    "config": "Settings",
    "input": "Taxonomy versions",
    "file": "Input digests (SHA-256)",
}


def _escape_cell(value: object) -> str:
    if isinstance(value, float):
        return f"{value:.0f}" if value.is_integer() else f"{value:.4g}"
    return " ".join(str(value).split()).replace("|", "\\|").replace("<", "&lt;")


def _render_section(title: str, header: Sequence[str], rows: Iterable[Sequence]) -> str:
    lines = (
        f"| {' | '.join(map(_escape_cell, row))} |"
        for row in (header, ["---"] * len(header), *rows)
    )
    return f"## {title}\n\n" + "\n".join(lines)


def render_report(
    run_id: str, items: list[Row], worst: list[Row], best: list[Row]
) -> str:
    """Render the rows of the three :mod:`taxolink.operators.report` tables as Markdown."""
    parts = [
        f"# Evaluation of run {run_id}",
        "Scores measure how alike two titles are spelled. A probability is a score's share of its "
        "list, not the chance that the mapping is right.",
    ]
    for section, title in _SECTION_TITLES.items():
        rows = [
            (
                item.item,
                item.number_value if item.text_value is None else item.text_value,
            )
            for item in items
            if item.section == section
        ]
        if len(rows) > MAX_FILES_SHOWN:
            rows[MAX_FILES_SHOWN:] = [("...", "the table `report` lists all files")]
        if rows:
            parts.append(_render_section(title, ["item", "value"], rows))
    for title, rows in (
        ("Sources without a correct prediction", worst),
        ("Best matches", best),
    ):
        if rows:
            parts.append(_render_section(title, list(rows[0].asDict()), sorted(rows)))
    return "\n\n".join(parts) + "\n"
