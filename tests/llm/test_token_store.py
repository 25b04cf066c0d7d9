"""Test the token store's lossless round trip and Parquet file layout."""

from itertools import accumulate

import pyarrow.parquet as pq
import pytest

from countylens.llm.token_store import StorageLayout, TokenStore
from countylens.llm.tokens import Encoder
from tests.llm.corpus import documents, edge_case_rows, get_executed_plan, random_text


@pytest.mark.parametrize(
    "encoding, stored_as",
    [("dictionary", "RLE_DICTIONARY"), ("delta", "DELTA_BINARY_PACKED")],
)
def test_round_trip_and_layout(
    spark, many_tasks, tmp_path, ids_of, encoding, stored_as
):
    rows = [(i * 37 % 800, random_text(150, i)) for i in range(800)] + edge_case_rows()
    layout = StorageLayout(
        encoding, row_group_bytes=16 << 10, page_bytes=4 << 10, page_rows=8
    )
    store = TokenStore(spark, str(tmp_path)).write(
        documents(spark, rows), Encoder(2), layout
    )

    actual = sorted(store.documents().collect(), key=lambda row: row.start)
    expected = [(doc_id, ids_of(text) + [2]) for doc_id, text in rows]
    assert sorted(((row.doc_id, row.ids) for row in actual), key=repr) == sorted(
        expected, key=repr
    )
    assert [row.doc_id for row in actual] == [
        None,
        None,
        *sorted(row[0] for row in rows if row[0] is not None),
    ]
    assert [row.start + row.n_tokens for row in actual] == list(
        accumulate(len(row.ids) for row in actual)
    )

    files = [
        pq.ParquetFile(path) for path in sorted((tmp_path / "tokens").glob("*.parquet"))
    ]
    assert [
        doc_id for file in files for doc_id in file.read()["doc_id"].to_pylist()
    ] == [row.doc_id for row in actual]
    assert len(files) > 1 and files[0].metadata.num_row_groups > 1
    id_column, *_, token_column, _ = map(
        files[0].metadata.row_group(0).column, range(5)
    )
    assert (
        stored_as in token_column.encodings
        and token_column.has_offset_index
        and id_column.has_column_index
    )

    assert "EqualTo(doc_id,74)" in get_executed_plan(
        store.documents().filter("doc_id = 74")
    )
    assert (
        "ids"
        not in get_executed_plan(store.documents().select("doc_id", "start")).partition(
            "ReadSchema"
        )[2]
    )
    overlapping_df = store.overlapping(actual[300].start + 1, actual[302].start + 1)
    assert (
        sorted(overlapping_df.collect(), key=lambda row: row.start) == actual[300:303]
    )


def test_empty_input_creates_empty_store(spark, tmp_path):
    store = TokenStore(spark, str(tmp_path)).write(documents(spark, []), Encoder(2))
    assert store.documents().collect() == store.overlapping(0, 10).collect() == []
