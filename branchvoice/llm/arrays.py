"""NumPy and Arrow helpers used inside executor tasks."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa


def find_runs(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of consecutive entries that are equal in all ``keys``."""
    is_run_start = np.zeros(len(keys[0]), bool)
    is_run_start[:1] = True
    for key in keys:
        is_run_start[1:] |= key[1:] != key[:-1]
    starts = np.flatnonzero(is_run_start)
    return starts, np.append(starts[1:], len(is_run_start)) - starts


def positions_within_runs(lengths: np.ndarray) -> np.ndarray:
    """Return each entry's zero-based index within its run: lengths 2 and 3 give 0, 1, 0, 1, 2."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def columns(table: pa.Table | pa.RecordBatch, *names: str) -> list[np.ndarray]:
    return [table[name].to_numpy(zero_copy_only=False) for name in names]


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, target_rows: int
) -> Iterator[pa.Table]:
    """Combine batches into tables of about ``target_rows`` rows, splitting only where the ``key`` column changes."""
    buffer, buffered_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_rows += batch.num_rows
        if buffered_rows >= target_rows:
            table = pa.Table.from_batches(buffer)
            last_group_start = find_runs(table[key].to_numpy())[0][-1]
            if last_group_start:
                yield table.slice(0, last_group_start)
                buffer = table.slice(last_group_start).to_batches()
                buffered_rows = buffered_rows - last_group_start
    if buffered_rows:
        yield pa.Table.from_batches(buffer)
