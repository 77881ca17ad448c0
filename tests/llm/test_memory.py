"""What Python workers hold between stages."""

from __future__ import annotations

import re
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc

from stockflow.llm.common import returns_memory


def own_megabytes() -> float:
    found = re.findall(r"\nPss_Anon:\s+(\d+)", Path("/proc/self/smaps_rollup").read_text())
    return sum(map(int, found)) / 1024


def test_a_step_gives_its_memory_back():
    """Made-up texts of some 100 MB, in small pieces as operators make them."""
    def double(batches):
        for batch in batches:
            parts = [pc.binary_repeat(batch.column("text").slice(i, 50), 2) for i in range(0, len(batch), 50)]
            yield pa.RecordBatch.from_arrays([pa.concat_arrays(parts)], ["text"])

    def batches():
        yield pa.RecordBatch.from_arrays([pc.binary_repeat(pa.array(["word "] * 10_000), 1000)], ["text"])
        yield pa.RecordBatch.from_arrays([pa.array(["word"])], ["text"])

    pa.default_memory_pool().release_unused()
    before = own_megabytes()
    assert sum(len(b) for b in returns_memory(double)(batches())) == 10_001
    assert own_megabytes() - before < 60
