"""Extract all visible text from HTML pages, with a layout similar to a text browser's.

Pages are processed independently, in a single pass with no shuffle.
"""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from pairloom.llm.common.rows import text_or_empty
from pairloom.llm.html_text.layout import render
from pairloom.llm.html_text.tree import build_tree


def visible_text(markup: str) -> str:
    """Return the visible text of one HTML page."""
    return render(build_tree(markup))


def extract_text(
    pages: DataFrame, html_column: str = "html", text_column: str = "text"
) -> DataFrame:
    """Add or replace ``text_column`` with each page's visible text.

    Blocks start new lines, paragraphs and headings are separated by a blank line, list items are
    marked and indented, and table cells are aligned in columns. Navigation and footers are
    visible, so they are included. Only inline styles are read, and scripts are not executed.

    Accepts any markup, including malformed, very long or deeply nested HTML. Null and empty pages
    produce an empty string. The result depends only on the markup, so nulls in other columns and
    duplicate rows do not affect it. Empty input returns an empty DataFrame.
    """

    @arrow_udf("string")
    def render_pages(markup: pa.Array) -> pa.Array:
        texts = [visible_text(page.as_py().decode(errors="replace")) for page in markup]
        return pa.array(texts, pa.string())

    return pages.withColumn(
        text_column, render_pages(text_or_empty(html_column).cast("binary"))
    )
