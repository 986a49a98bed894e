import pyarrow as pa

from spanmill.functions.slices import iter_row_slices


def test_slices_preserve_rows_in_order_and_only_single_rows_exceed_byte_limit():
    rows = [None, [], *(["word"] * n for n in range(40)), ["x" * 5000], None]
    slices = list(iter_row_slices([pa.array(rows), pa.array(range(len(rows)))], 1000))
    assert [row for token_lists, _ in slices for row in token_lists.to_pylist()] == rows
    assert [row_id for _, row_ids in slices for row_id in row_ids.to_pylist()] == list(
        range(len(rows))
    )
    assert [
        len(token_lists)
        for token_lists, row_ids in slices
        if token_lists.nbytes + row_ids.nbytes > 1000
    ] == [1]
