"""A stored keyed table updated by merging batches, exactly once per batch.

Without a transactional table format, a table whose merges combine the rows of
a key (a sum, a maximum or a union of sketches) is kept as immutable Parquet
folders plus a commit log:

* merging a batch writes only that batch's rows, combined per key, as a
  *delta* folder, then adds the log entry ``commits/<number>``, a small file
  that names the folder and the batch;
* every ``compact_every`` deltas, the current table is written as a new
  *base* folder with a log entry of its own;
* readers take the newest base and the deltas after it and combine them
  per key.

So a merge writes the size of its batch, not of the table, and a merge that
stops part-way, at whatever step, leaves only files that nothing refers to:
the table stays as it was and the next merge goes on. Old folders are kept.

Several writers may merge at once. A log entry is written in full under
another name and moved to the number after the end of the log, which the file
system refuses if that number is taken. A writer that loses reads the log
again, stops if its batch is there by now, and otherwise takes the next number:
no batch is ever merged twice.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillroll.sources.storage import create_complete, list_names, read_text

#: How the rows of one key are combined, per column.
COMBINE = {
    "sum": F.sum,
    "max": F.max,
    "sketch": lambda column: F.hll_union_agg(column, F.lit(False)),
}


class MergedTable:
    """A table at ``root`` with the given schema, unique on ``keys``; each
    other column is combined per key with ``combine[column]``, a name in
    ``COMBINE``."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType,
        keys: list[str],
        combine: dict[str, str],
        compact_every: int = 32,
    ):
        if set(keys) | set(combine) != set(schema.fieldNames()) or set(keys) & set(combine):
            raise ValueError("every column must be a key or have a combine function, not both")
        if any(how not in COMBINE for how in combine.values()):
            raise ValueError(f"combine functions must be among {tuple(COMBINE)}")
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.keys = list(keys)
        self.combine = dict(combine)
        self.compact_every = compact_every
        self.log_path = f"{self.root}/commits"
        # Entries never change, so each is read once.
        self._entries: dict[str, tuple[int, str, str, str]] = {}

    def log(self) -> list[tuple[int, str, str, str]]:
        """``(seq, kind, folder id, batch_id)`` of every commit, oldest first;
        the kind is ``d`` (a delta) or ``b`` (a base, which has no batch)."""
        for name in list_names(self.spark, self.log_path):
            if name.isdigit() and name not in self._entries:
                entry = json.loads(read_text(self.spark, f"{self.log_path}/{name}"))
                self._entries[name] = (int(name), entry["kind"], entry["folder"], entry["batch"])
        return sorted(self._entries.values())

    def _folder(self, folder: str) -> str:
        return f"{self.root}/data/{folder}"

    def contains(self, batch_id: str) -> bool:
        """True when the batch has been merged."""
        return any(kind == "d" and b == batch_id for _, kind, _, b in self.log())

    def _live(self, log) -> list[tuple[int, str, str, str]]:
        """The newest base and the deltas after it."""
        bases = [i for i, entry in enumerate(log) if entry[1] == "b"]
        return log[bases[-1] :] if bases else log

    def _combined(self, df: DataFrame) -> DataFrame:
        aggs = [COMBINE[how](c).cast(self.schema[c].dataType).alias(c) for c, how in self.combine.items()]
        return df.groupBy(*self.keys).agg(*aggs).select(*self.schema.fieldNames())

    def read(self) -> DataFrame:
        """The current table: one row per key (empty before the first merge)."""
        return self._read(self.log())

    def _read(self, log) -> DataFrame:
        live = self._live(log)
        if not live:
            return self.spark.createDataFrame([], self.schema)
        folders = [self._folder(folder) for _, _, folder, _ in live]
        df = self.spark.read.schema(self.schema).parquet(*folders)
        return df if len(folders) == 1 else self._combined(df)

    def batches(self) -> list[str]:
        """Ids of the merged batches, in the order of their merges."""
        return [batch_id for _, kind, _, batch_id in self.log() if kind == "d"]

    def read_batches(self, batch_ids: list[str]) -> DataFrame:
        """What the given merged batches alone add up to, one row per key."""
        folders = [self._folder(folder) for _, kind, folder, b in self.log() if kind == "d" and b in batch_ids]
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self._combined(self.spark.read.schema(self.schema).parquet(*folders))

    def _write(self, df: DataFrame) -> str:
        """Write rows as a data folder that no marker names yet."""
        folder = uuid.uuid4().hex
        df.select(*self.schema.fieldNames()).write.mode("errorifexists").parquet(self._folder(folder))
        return folder

    def _append(self, log, kind: str, folder: str, batch_id: str = "") -> bool:
        """Make ``folder`` the commit after ``log``; False when another
        writer has taken that place."""
        seq = (log[-1][0] if log else 0) + 1
        entry = json.dumps({"kind": kind, "folder": folder, "batch": batch_id})
        return create_complete(self.spark, f"{self.log_path}/{seq:010d}", entry)

    def commit(self, batch: DataFrame, batch_id: str) -> bool:
        """Merge ``batch`` (rows of the table's schema, keys may repeat) as
        ``batch_id``. Returns False, and adds nothing to the table, when the
        batch was merged before. Compacts after every ``compact_every``
        deltas."""
        if self.contains(batch_id):
            return False
        folder = self._write(self._combined(batch))
        while True:
            log = self.log()
            if any(kind == "d" and b == batch_id for _, kind, _, b in log):
                return False
            if self._append(log, "d", folder, batch_id):
                break
        if len(self._live(log)) + 1 > self.compact_every:
            self.compact()
        return True

    def compact(self) -> None:
        """Write the current table as a new base, so readers combine one
        folder instead of many. Gives way to a merge made meanwhile."""
        log = self.log()
        if len(self._live(log)) > 1:
            self._append(log, "b", self._write(self._read(log)))
