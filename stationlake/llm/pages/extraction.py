"""Extract visible text from a DataFrame of HTML pages."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from stationlake.llm.pages.layout import render
from stationlake.llm.pages.tree import build_tree
from stationlake.scaling.parallelism import repartition_if_small


def visible_text(html: str | None) -> str:
    """Return all visible text on a page, including menus and footers.

    Excludes comments, the title, scripts, styles, templates, fallback content, and anything hidden
    by ``hidden``, ``display: none`` or ``visibility: hidden``. Styles apply if they are inline, or
    declared anywhere in the page with a simple tag, class or id selector. Collapsed ``<details>``
    elements count as visible, since a reader can expand them.
    """
    return render(build_tree(html or ""))


def extract_text(pages: DataFrame) -> DataFrame:
    """Replace ``html`` with a ``text`` column holding its ``visible_text``, without a shuffle.

    Null or empty pages produce empty text. Returns one row per input row and preserves the other
    columns, except that an existing ``text`` column is overwritten.
    """

    @arrow_udf("string")
    def extract(batch: pa.Array) -> pa.Array:
        return pa.array([visible_text(html.as_py()) for html in batch], pa.string())

    repartitioned = repartition_if_small(pages, pages)
    return repartitioned.withColumn("text", extract(make_valid_utf8("html"))).drop(
        "html"
    )
