"""What a task holds while it looks for repeated passages does not grow with the batch it is given."""

from __future__ import annotations

import tracemalloc

import pyarrow as pa

from keyway.llm import repeats


def test_passages_are_looked_for_in_small_blocks():
    texts = [f"{i} " * 300 for i in range(1000, 4000)]
    batch = pa.RecordBatch.from_pydict({"text": texts})
    tracemalloc.start()
    try:
        found = sum(len(repeats.Anchors(part.column("text"), 400).at) for part in repeats._blocks(batch))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert found and peak < 64 << 20
