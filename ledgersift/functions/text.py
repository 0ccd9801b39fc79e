"""SQL templating for human-readable alert messages built from each alert's metrics."""

from string import Formatter

from ledgersift.functions.expressions import quote_literal

# ``format_number`` and ``rint`` round half to even; ``format_string`` does not.
FORMAT_STYLES = {
    "": "CAST({0} AS STRING)",
    "usd": "concat('$', format_number({0}, 0))",
    "usd_list": "array_join(transform({0}, usd -> concat('$', format_number(usd, 0))), ', ')",
    "percent": "concat(CAST(rint({0} * 100) AS DECIMAL(38, 0)), '%')",
    "minute": "substring_index(CAST({0} AS STRING), ':', 2)",
    "short": "concat(substring({0}, 1, 10), '…')",
}


def render_template(template: str) -> str:
    """Return a SQL expression that fills the ``{column:style}`` placeholders in ``template``.

    ``"max {top:usd}"`` renders as ``max $162,400`` if ``top`` is 162400.50. See ``FORMAT_STYLES``.
    """
    parts = []
    for literal, column, style, _ in Formatter().parse(template):
        if literal:
            parts.append(quote_literal(literal))
        if column:
            if style not in FORMAT_STYLES:
                raise ValueError(f"unknown style {style!r} in {template!r}")
            parts.append(FORMAT_STYLES[style].format(column))
    return f"concat({', '.join(parts)})"
