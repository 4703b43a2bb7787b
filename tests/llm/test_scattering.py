from collections import Counter

from tallyhouse.llm.scattering import SHARING_BYTES, SHARING_ROWS, assign_shuffle_keys
from tests.llm.support import EDGE_CASE_TEXTS, make_documents_df
from tests.support import rows


def collect_scatter_keys(docs_df):
    return rows(assign_shuffle_keys(docs_df).rows.select("scatter", "size", "row.*"))


def test_only_small_infrequent_duplicates_share_a_shuffle_key(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *[(None, None)] * 500,
        *[(20, "often")] * (SHARING_ROWS + 1),
    ]
    texts += [*[(21, "x" * SHARING_BYTES)] * 2, *[(22, "seldom")] * SHARING_ROWS]
    docs_df = make_documents_df(spark, texts)
    keyed = assign_shuffle_keys(docs_df)
    assert rows(keyed.rows.select("row.*")) == rows(docs_df)
    assert rows(keyed.sizes) == rows(keyed.rows, "scatter", "size")
    key_counts = Counter(rows(keyed.rows.select("scatter", "row.doc_id")))
    assert {doc_id: n for (_, doc_id), n in key_counts.items() if n > 1} == {
        22: SHARING_ROWS
    }


def test_shuffle_keys_do_not_depend_on_partitioning(spark, as_if_large):
    docs_df = make_documents_df(
        spark, [*EDGE_CASE_TEXTS, *[(20, "often"), (21, "as often")] * 100]
    )
    assert collect_scatter_keys(docs_df) == collect_scatter_keys(docs_df.repartition(5))


def test_empty_input(spark):
    assert collect_scatter_keys(make_documents_df(spark, [])) == []
