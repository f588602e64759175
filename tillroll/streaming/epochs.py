"""Micro-batches of a stream as batches of a stored table."""

from __future__ import annotations

from tillroll.sources.snapshots import MergedTable
from tillroll.sources.storage import list_names

_PREFIX = "epoch-"


def epoch_batch(epoch_id: int) -> str:
    """Batch id under which a micro-batch is merged."""
    return f"{_PREFIX}{epoch_id:012d}"


def refuse_foreign_checkpoint(table: MergedTable, checkpoint: str) -> None:
    """Raise when ``table`` holds micro-batches that ``checkpoint`` has never
    planned. A stream with a new checkpoint numbers its batches from 0 again,
    and the table would take new sales for ones it has merged."""
    merged = [int(b.removeprefix(_PREFIX)) for _, kind, _, b in table.log() if kind == "d" and b.startswith(_PREFIX)]
    planned = [int(name) for name in list_names(table.spark, f"{checkpoint}/offsets") if name.isdigit()]
    if max(merged, default=-1) > max(planned, default=-1):
        raise RuntimeError(f"{table.root} was filled by a stream with another checkpoint than {checkpoint}")
