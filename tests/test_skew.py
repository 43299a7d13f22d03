import pytest
from pyspark.sql.functions import rand

from sitetally.operators.joins import Salt, lookup
from sitetally.operators.skew import HotKeys
from tests.support import NO_BROADCAST_CONF, create_df, collect_sorted_rows, settings

ORDER_ITEM_KEYS = ["document", "item"]


def collect_hot_keys(hot_keys: HotKeys, df, keys: list[str]) -> dict[tuple, int]:
    hot_keys_df = (
        df.select(*keys, hot_keys.ways(keys).alias("ways"))
        .filter("ways > 1")
        .distinct()
    )
    return {row[:-1]: row[-1] for row in collect_sorted_rows(hot_keys_df)}


@pytest.fixture(scope="module")
def lines(spark):
    """Return skewed lines: one order has a third of the rows, half of them for one item; 10% have a null order."""
    return spark.range(0, 300_000, 1, 6).selectExpr(
        "id",
        "CASE WHEN id % 3 = 0 THEN 'standing' WHEN id % 30 NOT IN (1, 2, 4) THEN string(id) END AS document",
        "if(id % 2 = 0, 'cement', string(id)) AS item",
    )


def test_detects_hot_keys_per_key_set_with_proportional_salt_buckets(lines):
    hot_keys = HotKeys(lines, ORDER_ITEM_KEYS, ["document"])
    assert collect_hot_keys(hot_keys, lines, ["document"]) == {
        ("standing",): 22,
        (None,): 7,
    }
    assert collect_hot_keys(hot_keys, lines, ORDER_ITEM_KEYS) == {
        ("standing", "cement"): 11,
        (None, "cement"): 5,
    }


def test_hot_key_summary_is_independent_of_row_order_and_partitioning(lines):
    input_dfs = [
        lines,
        lines,
        lines.coalesce(1),
        lines.repartition(13, rand()).sortWithinPartitions("item"),
    ]
    summaries = [HotKeys(df, ORDER_ITEM_KEYS)._hot_cells for df in input_dfs]
    assert all(summary == summaries[0] for summary in summaries)


def test_uniform_keys_are_not_hot_with_many_shuffle_partitions(spark, lines):
    hot_keys = HotKeys(lines, ["id"])
    with settings(spark, {"spark.sql.shuffle.partitions": "2000"}):
        num_salt_buckets = hot_keys.ways(["id"])
    assert lines.filter(num_salt_buckets > 1).count() == 0


def test_hot_key_summary_applies_to_renamed_column(lines):
    renamed_df = lines.withColumnRenamed("document", "order")
    assert set(
        collect_hot_keys(HotKeys(lines, ["document"]), renamed_df, ["order"])
    ) == {("standing",), (None,)}


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [(1, "a", None)],
        [(1, None, None)],
        [(1, "a", None)] * 2,
        [(1, None, "a")] * 99,
    ],
)
def test_salted_join_handles_empty_input_single_rows_and_null_keys(spark, rows):
    input_df = create_df(spark, rows, "id int, document string, item string")
    lookup_df = create_df(
        spark, [("a", None, 7)], "document string, item string, v int"
    )
    salt = Salt("id", HotKeys(input_df, ORDER_ITEM_KEYS, ["document"]))
    with settings(spark, NO_BROADCAST_CONF):
        joined_by_item = collect_sorted_rows(
            lookup(input_df, lookup_df, ORDER_ITEM_KEYS, salt=salt, nulls_match=True),
            "v",
        )
        joined_by_order = collect_sorted_rows(
            lookup(input_df, lookup_df.drop("item"), "document", salt=salt), "v"
        )
    assert (
        joined_by_item
        == joined_by_order
        == [(7 if document else None,) for _, document, _ in rows]
    )
