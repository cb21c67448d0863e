"""Columns made from whole texts, without Spark."""

from __future__ import annotations

import pyarrow as pa

from ledgerline.llm.columns import add_by_block


def test_long_texts_come_back_in_small_batches():
    texts = [None, "", *["a" * 100_000] * 60, None]
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(len(texts))), "text": texts})
    out = list(add_by_block([batch, batch.slice(0, 0)], "size", pa.int64(), lambda data, bounds: bounds[1:] - bounds[:-1]))
    assert max(b.nbytes for b in out) < 1_000_000
    rows = pa.Table.from_batches(out).to_pylist()
    assert rows == [{"doc_id": i, "text": t, "size": len(t or "")} for i, t in enumerate(texts)]
