"""Helpers for building small synthetic test corpora."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from sitetally.llm.queries import SCHEMAS
from tests.support import NO_BROADCAST_CONF, create_df

# Make a small corpus use the execution plan of a large one: many partitions and no broadcast joins.
AT_SCALE_CONF = NO_BROADCAST_CONF | {
    "spark.sql.adaptive.coalescePartitions.enabled": "false"
}

SYLLABLES = {
    "north": "th an er on re ing wh ou ble st".split(),
    "south": "ción que ñ as do ll mente ó ja ez".split(),
    "east": "ст но ка ли ов пр ен жи ть ра".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "x",
    "12 34 !",
    "\x00",
    "🦔 İ ß é    ",
    "a" * 3000,
]

# Names that the operators use for temporary columns, plus some that need quoting.
CONFLICTING_COLUMNS = [
    "row",
    "key",
    "tag",
    "node",
    "count",
    "rank",
    "position",
    "part",
    "_route",
    "_key",
    "a.b",
    "x`y",
]


def generate_text(seed: object, num_words: int, lang: str = "north") -> str:
    rng = random.Random(f"{seed}")
    syllables = SYLLABLES[lang]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.choice((1, 2, 2, 3, 4))))
        for _ in range(num_words)
    )


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def create_documents_df(
    spark: SparkSession, rows: Iterable[tuple], num_partitions: int = 3
) -> DataFrame:
    """Create a DataFrame from rows of doc_id, text and optionally lang and source, adding all CONFLICTING_COLUMNS."""
    docs_df = create_df(spark, rows, SCHEMAS["documents"]).repartition(
        num_partitions, "doc_id"
    )
    return docs_df.select(
        "*", *(lit(f"own {name}").alias(name) for name in CONFLICTING_COLUMNS)
    )


def assert_keeps_columns(result_df: DataFrame) -> None:
    table = result_df.toArrow()
    assert len(set(table.column_names)) == table.num_columns
    assert all(
        set(table[name].to_pylist()) == {f"own {name}"} for name in CONFLICTING_COLUMNS
    )
