"""Plain-text and Markdown formatting for small result sets."""

from collections.abc import Mapping, Sequence

MISSING_VALUE = "n/a"


def render_table(
    columns: Sequence[str], rows: Sequence[Sequence], title: str | None = None
) -> str:
    """Render a right-aligned text table with a header row and an optional title."""
    cells = [
        list(columns),
        *(
            [MISSING_VALUE if value is None else str(value) for value in row]
            for row in rows
        ),
    ]
    widths = [max(map(len, column)) for column in zip(*cells)]
    lines = [
        "  ".join(cell.rjust(width) for cell, width in zip(row, widths))
        for row in cells
    ]
    heading = [f"# {title}", ""] if title else []
    return "\n".join([*heading, *lines, ""])


def render_sections(title: str, sections: Mapping[str, Mapping[str, str]]) -> str:
    """Render a Markdown page with one list of labelled metrics per section."""
    lines = [f"# {title}", ""]
    for heading, metrics in sections.items():
        lines += [
            f"## {heading}",
            "",
            *(f"- {label}: {value}" for label, value in metrics.items()),
            "",
        ]
    return "\n".join(lines)


def render_number(value: float | None, decimals: int = 0) -> str:
    """Format a number to ``decimals`` decimal places, or return ``MISSING_VALUE`` for ``None``."""
    return MISSING_VALUE if value is None else f"{value:.{decimals}f}"
