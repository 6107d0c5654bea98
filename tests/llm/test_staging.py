"""Memory that Python functions leave to the steps after them."""

import pyarrow as pa

from strata.llm import staging


def test_memory_is_returned_after_the_last_batch(monkeypatch):
    class Pool:
        released = 0

        def release_unused(self):
            self.released += 1

    pool = Pool()
    monkeypatch.setattr(staging.pa, "default_memory_pool", lambda: pool)
    batch = pa.RecordBatch.from_arrays([pa.array([1, 2])], ["n"])
    rows = staging.memory_returned(lambda batches: (b.slice(1) for b in batches))(iter([batch, batch]))
    assert next(rows).num_rows == 1 and pool.released == 0
    assert [b.num_rows for b in rows] == [1] and pool.released == 1
