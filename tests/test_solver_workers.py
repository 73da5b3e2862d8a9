"""Tests for the ALS solver's memory usage and garbage collection in reused Python workers."""

import subprocess
import sys
from pathlib import Path

WORKER_SCRIPT = """
import gc
import pyarrow as pa
from likemind.operators.solver_blocks import per_block

for _ in range(20):
    garbage = [[] for _ in range(100)]
    garbage.append(garbage)
    [batch] = per_block(lambda table: table, [pa.record_batch({"key": [1, 2]})])
    print(len(batch), gc.get_freeze_count(), len(gc.get_objects()))
"""

READER_SCRIPT = """
import tracemalloc
import numpy as np
import pandas
import pyarrow as pa
from likemind.operators.solver_blocks import PARTNERS, Cells, matrix_of, messages

vectors = np.random.default_rng(0).random((100_000, 50))
parts = [messages(PARTNERS, np.zeros(10_000), key, vectors[key * 10_000 :][:10_000]) for key in reversed(range(10))]
received, cells = pa.concat_tables(parts), Cells(np.full(10_000, 10), np.arange(100_000), np.ones(100_000))
tracemalloc.start()
batches = cells.batches(matrix_of(received, PARTNERS, 100_000))
assert all((padded == vectors.reshape(-1, 10, 50)[rows]).all() for rows, padded, *_ in batches)
print((tracemalloc.get_traced_memory()[1] + pa.default_memory_pool().max_memory()) / vectors.nbytes)
"""

HALF_STEP_SCRIPT = """
import tracemalloc
import numpy as np
import pandas
import pyarrow as pa
from likemind.functions.ridge import Ridge
from likemind.operators.solver_blocks import PARTNERS, HalfStep, messages, pack_block, per_half_step

cell, no, rule = np.arange(200_000), np.zeros(200_000, bool), Ridge(50, 0.1)
own = {"block": 0 * cell, "number": cell // 100, "draw": cell // 100, "is_giant": no, "rating": 1.0 + cell % 5}
packed = pack_block(pa.table(own | {"partner": cell, "to": cell % 100, "to_giant": no}))

def received():
    for key in reversed(range(100)):
        yield from messages(PARTNERS, np.zeros(2_000), key, np.random.default_rng(key).random((2_000, 50))).to_batches()
    yield from packed.to_batches()

tracemalloc.start()
step = HalfStep("user", rule, rule, None, 0)
sent = [
    sum(value.as_buffer().size for kind, value in zip(batch["kind"], batch["values"]) if kind.as_py() == PARTNERS)
    for batch in per_half_step(step, received())
]
held = tracemalloc.get_traced_memory()[1] + pa.default_memory_pool().max_memory()
print(*np.array([held, max(sent), sum(sent)]) / (200_000 * 50 * 8))
"""


def test_block_copies_incoming_vectors_only_once():
    stdout = subprocess.check_output(
        [sys.executable, "-c", READER_SCRIPT],
        cwd=Path(__file__).parents[1],
        timeout=120,
    )
    assert float(stdout) < 1.5


def test_worker_gc_freezes_modules_once_and_never_freezes_later_garbage():
    stdout = subprocess.check_output(
        [sys.executable, "-c", WORKER_SCRIPT],
        cwd=Path(__file__).parents[1],
        timeout=120,
    )
    row_counts, frozen_counts, tracked_counts = zip(
        *(map(int, line.split()) for line in stdout.splitlines())
    )
    assert set(row_counts) == {2}
    assert max(frozen_counts) == frozen_counts[0] > 5 * max(tracked_counts)


def test_half_step_does_not_buffer_entire_input_or_output():
    stdout = subprocess.check_output(
        [sys.executable, "-c", HALF_STEP_SCRIPT],
        cwd=Path(__file__).parents[1],
        timeout=120,
    )
    peak_memory_ratio, max_batch_ratio, output_ratio = map(float, stdout.split())
    assert peak_memory_ratio < 1.8 and max_batch_ratio < 0.1 and output_ratio == 1
