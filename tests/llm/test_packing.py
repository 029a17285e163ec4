import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from reelmetrics.llm.packing import pack_runs, run_sizes, unpack_runs
from reelmetrics.llm.workers import lengths_to_offsets

NUMBERS = st.integers(0, 2**64 - 1) | st.sampled_from(
    [0, 1, 2**32, 2**32 + 1, 2**63, 2**64 - 1]
)
RUNS = st.lists(st.lists(NUMBERS, min_size=1, max_size=6), max_size=5)


def pack_lists(runs: list[list[int]], ascending: bool) -> pa.Array:
    values = np.array([value for run in runs for value in run], np.uint64)
    return pack_runs(values, lengths_to_offsets(list(map(len, runs)))[:-1], ascending)


@settings(deadline=None, max_examples=300)
@given(st.lists(RUNS, max_size=3), st.booleans(), st.integers(0, 1))
def test_packed_runs_round_trip_across_chunks(chunks, ascending, offset):
    chunks = [[sorted(run) if ascending else run for run in runs] for runs in chunks]
    column = pa.chunked_array(
        [pack_lists(runs, ascending)[offset:] for runs in chunks], pa.binary()
    )
    runs = [run for runs in chunks for run in runs[offset:]]
    assert unpack_runs(column, ascending).tolist() == [
        value for run in runs for value in run
    ]
    assert run_sizes(column).tolist() == list(map(len, runs))


def test_repeated_values_and_unused_bits_do_not_increase_packed_size():
    (single,), (repeated,) = (
        pack_lists([[7] * size], False).to_pylist() for size in (1, 1000)
    )
    (strided,) = pack_lists(
        [[2**63 + (i << 37) for i in range(1000)]], True
    ).to_pylist()
    assert len(repeated) == len(single) == len(strided) - 1000
