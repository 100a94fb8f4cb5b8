"""Small sets of texts, such as benchmark items, read to the driver in blocks of bounded size."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tabforge.llm.tables import stored, text_of


def item_blocks(items: DataFrame, id_column: str, text_column: str,
                block_bytes: int) -> Iterator[list[Row]]:
    """The items as rows of ``item_id`` and ``text``, about ``block_bytes`` of text at a time.

    Each block can go to every task, and a larger set only takes more blocks. Null texts are
    empty. An item's block depends on its id and text alone.
    """
    rows = stored(items.select(F.col(id_column).alias("item_id"), text_of(text_column)
                               .alias("text")), "items")
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // block_bytes + 1
    for block in range(blocks):
        yield (rows.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
               .orderBy("item_id", "text").collect())
