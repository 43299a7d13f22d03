import pytest

from sitetally.llm import selection
from sitetally.llm.selection import filter_by_ids
from tests.llm.corpus import AT_SCALE_CONF, assert_keeps_columns, create_documents_df
from tests.support import create_df, collect_sorted_rows, settings

ROWS = [(n, f"text {n}") for n in range(3000)] + [
    (None, "no id"),
    (7, "same id"),
    (7, None),
]


@pytest.mark.parametrize("most_id", [-1, 3000, 700_000])
def test_filter_by_ids_matches_semi_join_at_any_bitmap_saturation(
    spark, monkeypatch, most_id
):
    monkeypatch.setattr(selection, "_MOST_PAGES", 2)
    selected_ids = range(0, most_id, 7)
    ids_df = create_df(
        spark,
        zip([*selected_ids, *selected_ids[:5], *[None] * bool(selected_ids)]),
        "doc_id long",
    )
    with settings(spark, AT_SCALE_CONF):
        actual = collect_sorted_rows(
            filter_by_ids(create_documents_df(spark, ROWS), ids_df), "doc_id"
        )
    assert actual == sorted(
        (doc_id,) for doc_id, _ in ROWS if doc_id is not None and doc_id in selected_ids
    )


def test_prefilter_keeps_most_text_out_of_joins(spark, monkeypatch):
    join_inputs = []
    original_lookup = selection.lookup

    def lookup_spy(df, *args):
        join_inputs.append(df)
        return original_lookup(df, *args)

    monkeypatch.setattr(selection, "lookup", lookup_spy)
    filtered_df = filter_by_ids(
        create_documents_df(spark, ROWS),
        create_df(spark, zip(range(0, 3000, 5)), "doc_id long"),
    )
    candidate_ids_df, ambiguous_df = join_inputs
    assert (
        candidate_ids_df.columns == ["doc_id"] and 600 <= candidate_ids_df.count() < 700
    )
    assert filtered_df.count() == 600 and 0 < ambiguous_df.count() < 60
    assert_keeps_columns(filtered_df)
