"""Filter documents by id with minimal shuffling of their text."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    bitmap_construct_agg,
    floor,
    lit,
    pmod,
    xxhash64,
)

from sitetally.llm.arrays import flatten_bytes
from sitetally.llm.frames import share, store, unwrap_rows, wrap_rows
from sitetally.operators.joins import lookup
from sitetally.sinks.scratch import scratch_scope

# Size of the bitmaps produced by Spark's bitmap_construct_agg.
_PAGE_BYTES = 4096
_BYTES_PER_ID, _MOST_PAGES = 8, 8192


def filter_by_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the rows of `docs` whose `doc_id` is in `ids`, unchanged. Both id columns must have the same type.

    Two bitmaps of at most 32 MB filter the rows without a shuffle. The first is built from `ids`, and the second
    from the first's false positives in `docs`. Only the few rows that match both are ambiguous and need a join;
    their share grows beyond 100 million ids. Null ids never match, and duplicate ids count once.
    """
    ids = ids.select("doc_id")
    candidates = docs.filter(_build_bitmap_filter(ids, seed=0))
    with scratch_scope(docs.sparkSession):
        is_ambiguous = _build_bitmap_filter(
            store(lookup(candidates.select("doc_id"), ids, "doc_id", "left_anti")),
            seed=1,
        )
    confirmed = lookup(
        wrap_rows(candidates.filter(is_ambiguous), "doc_id"), ids, "doc_id", "left_semi"
    )
    return candidates.filter(~is_ambiguous).union(unwrap_rows(confirmed, {}))


def _build_bitmap_filter(ids: DataFrame, seed: int) -> Column:
    """Return a predicate that matches every `doc_id` in `ids`, with a false positive rate of about 1 in 64."""
    num_pages = min(ids.count() * _BYTES_PER_ID // _PAGE_BYTES + 1, _MOST_PAGES)
    page_bits = 8 * _PAGE_BYTES
    bit_position = pmod(xxhash64("doc_id", lit(seed)), lit(num_pages * page_bits))
    by_page = ids.groupBy(floor(bit_position / page_bits).alias("page"))
    page_bitmaps = by_page.agg(
        bitmap_construct_agg(bit_position % page_bits).alias("bits")
    ).toArrow()
    bitmap = np.zeros((num_pages, _PAGE_BYTES), np.uint8)
    bitmap[page_bitmaps["page"].to_numpy()] = flatten_bytes(page_bitmaps["bits"])[
        0
    ].reshape(-1, _PAGE_BYTES)
    broadcast_bitmap = share(ids.sparkSession, bitmap.ravel())

    def is_bit_set(positions: pa.Array) -> pa.Array:
        byte, bit = np.divmod(positions.to_numpy(), 8)
        return pa.array(broadcast_bitmap.value[byte] >> bit & 1 == 1)

    return arrow_udf(is_bit_set, "boolean")(bit_position)
