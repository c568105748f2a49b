"""Extract the main text of web pages using line-block text density."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from tillcast.llm import corpus
from tillcast.llm.kernels import line_blocks


def extract_text(
    pages_df: DataFrame,
    html_col: str = "html",
    window: int = 3,
    peak_ratio: float = 0.4,
) -> DataFrame:
    """Replace ``html_col`` with ``text``, each page's main content with one block per line, without a shuffle.

    Strips markup and the boilerplate it identifies: scripts, styles, menus, headers, footers,
    sidebars, notices, ads, forms and comments. Text lengths are then summed over a sliding window of
    ``window`` lines, with link lists and unrelated containers counting as blank. All text is kept from
    the first rise that reaches ``peak_ratio`` of the page's peak until the sum drops to zero after the
    last such rise. Character entities are decoded, and whitespace within a block is collapsed.

    Returns one row per input row and preserves other columns; an existing ``text`` is overwritten.
    Malformed HTML is parsed on a best-effort basis. Null, empty or boilerplate-only pages yield empty text.
    """
    if window < 1 or not 0 <= peak_ratio <= 1:
        raise ValueError("window must be positive and surge lie in [0, 1].")

    def extract(pages):
        return pa.array(
            (
                line_blocks.extract_main_text(page.as_py(), window, peak_ratio)
                for page in pages
            ),
            pa.string(),
        )

    extracted_df = pages_df.withColumn(
        "text", arrow_udf(extract, "string")(corpus.text(html_col))
    )
    return extracted_df if html_col == "text" else extracted_df.drop(html_col)
