"""Extract the visible text of web pages, laid out as a browser would display it.

Each page is rendered within its input partition, so no shuffle is needed.
"""

import pyarrow as pa
from pyspark.sql import DataFrame

from polypin.llm.frames import make_text_udf, with_struct_fields
from polypin.llm.kernels.html_layout import render
from polypin.llm.kernels.html_style import apply_style_sheets
from polypin.llm.kernels.html_tree import Element, parse
from polypin.llm.kernels.texts import as_strings


def extract_text(pages: DataFrame) -> DataFrame:
    """Add ``text`` and ``title`` columns extracted from each row's ``html``.

    Keeps all visible content, including menus and footers. Drops scripts, styles, templates,
    comments, closed dialogs and details, and anything definitely hidden by ``hidden``, an inline
    style or an embedded style sheet; external style sheets are not fetched. Paragraphs and headings
    are separated by blank lines, list items are indented and bulleted or numbered, table cells are
    aligned in columns, and preformatted text keeps its whitespace.

    Malformed HTML never raises: missing tags are inferred and unmatched tags are ignored. Null HTML
    yields empty text, and a missing title yields null. Long pages are not truncated. Returns one
    row per input row; empty input produces empty output. Added columns overwrite existing columns
    with the same names.
    """
    return with_struct_fields(
        pages, make_text_udf(_render_pages, "title: string, text: string")("html")
    )


def _render_pages(pages: pa.Array) -> dict[str, pa.Array]:
    titles, texts = [], []
    for html in as_strings(pages):
        root = parse(html.removeprefix("\ufeff").replace("\0", ""))
        apply_style_sheets(root)
        titles.append(_extract_title(root))
        texts.append("\n".join(render(root.children)))
    return {
        "title": pa.array(titles, pa.string()),
        "text": pa.array(texts, pa.string()),
    }


def _extract_title(root: Element) -> str | None:
    for child in root.children:
        if isinstance(child, Element) and child.tag == "title":
            return " ".join("".join(child.children).split())
    return None
