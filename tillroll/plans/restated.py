"""A stored rollup that follows customers when they move.

All sales of a customer, old ones too, count under the customer's latest known
state. The table is kept right by adding differences: a new export of the
customer file moves only the totals of the customers whose state it changes
out of their old state's groups and into the new one's. Each group also
counts its sale lines, so a group whose last sale has moved away disappears
while a group whose sales cancel out stays.

Three stored tables lie under one folder: ``rollup`` (the groups), ``hours``
(sales per customer and hour) and ``states`` (each customer's state per
export). ``rollup`` is written last, and its log alone tells which sales and
exports are applied, so a run that stops between two tables leaves nothing
half applied. One writer at a time.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.calendar import hour_number, hour_parts
from tillroll.operators.aggregate import ROLLUP_COLUMNS, sales_rollup
from tillroll.operators.exports import export_states, is_dated
from tillroll.sources.report_io import publish
from tillroll.sources.snapshots import MergedTable

_SALES, _EXPORT = "sales ", "export "
_MEASURES = ("sales", "sale_lines")


def _table(spark: SparkSession, root: str, schema: str, combine: dict[str, str]) -> MergedTable:
    fields = spark.createDataFrame([], schema).schema
    return MergedTable(spark, root, fields, [name for name in fields.fieldNames() if name not in combine], combine)


class RestatedRollup:
    """The stored rollup under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.root = root.rstrip("/")
        sums = {"sales": "sum", "sale_lines": "sum"}
        parts = "grain string, state string, year int, month int, day int, hour int"
        self.rollup = _table(spark, f"{self.root}/rollup", f"{parts}, sales bigint, sale_lines bigint", sums)
        self.hours = _table(
            spark, f"{self.root}/hours", "customer_id string, hour_no bigint, sales bigint, sale_lines bigint", sums
        )
        self.states = _table(
            spark, f"{self.root}/states", "export_date date, customer_id string, state string", {"state": "max"}
        )

    def applied_exports(self) -> list[date]:
        """Dates of the exports that the rollup follows, in order."""
        batches = self.rollup.batches()
        return [date.fromisoformat(b.removeprefix(_EXPORT)) for b in batches if b.startswith(_EXPORT)]

    def current_states(self) -> DataFrame:
        """``customer_id, state``: the state in the latest applied export
        that has the customer."""
        applied = self.states.read().where(F.col("export_date").isin(self.applied_exports()))
        return applied.groupBy("customer_id").agg(F.max_by("state", "export_date").alias("state"))

    def _totals(self, customer_hours: DataFrame) -> DataFrame:
        """Five-grain sums of ``state, hour_no`` and the measures."""
        hourly = customer_hours.groupBy("state", "hour_no").agg(*[F.sum(m).alias(m) for m in _MEASURES])
        return sales_rollup(hourly.select("state", *hour_parts("hour_no"), *_MEASURES), _MEASURES)

    def add_sales(self, sales: DataFrame, batch_id: str) -> bool:
        """Add a batch of sales (``epoch_s, customer_id, amount``) under the
        customers' current states. Sales outside the UTC years 1 to 9999 are
        left out; sales of customers in no export so far wait for the export
        that first has them. False when the batch was added before."""
        batch_id = _SALES + batch_id
        if self.rollup.contains(batch_id):
            return False
        self._finish_sales()
        dated = sales.where(is_dated("epoch_s"))
        self.hours.commit(
            dated.select(
                "customer_id",
                hour_number("epoch_s").alias("hour_no"),
                F.col("amount").cast("bigint").alias("sales"),
                F.lit(1).cast("bigint").alias("sale_lines"),
            ),
            batch_id,
        )
        self._finish_sales()
        return True

    def _finish_sales(self) -> None:
        """Bring sales into the rollup that a stopped run only stored."""
        added = set(self.rollup.batches())
        for batch_id in self.hours.batches():
            if batch_id not in added:
                placed = self.hours.read_batches([batch_id]).join(self.current_states(), "customer_id")
                self.rollup.commit(self._totals(placed), batch_id)

    def apply_export(self, lines: DataFrame, export_date: date) -> bool:
        """Follow the moves in one export of the customer file (``value``).
        Exports are applied in the order of their dates; False when this one
        was applied before."""
        batch_id = f"{_EXPORT}{export_date.isoformat()}"
        applied = self.applied_exports()
        if export_date in applied:
            return False
        if applied and export_date < max(applied):
            raise ValueError(f"the export of {export_date} is older than that of {max(applied)}, which is applied already")
        self._finish_sales()
        states = export_states(lines.withColumn("export_date", F.lit(export_date)))
        self.states.commit(states, batch_id)
        new = self.states.read().where(F.col("export_date") == F.lit(export_date)).select("customer_id", F.col("state").alias("new"))
        old = self.current_states().withColumnRenamed("state", "old")
        moved = new.join(old, "customer_id", "left").where(~F.col("new").eqNullSafe(F.col("old")))
        # Out of the old state's groups, if there was one, and into the new one's.
        moves = F.explode(
            F.filter(
                F.array(
                    F.struct(F.col("old").alias("state"), F.lit(-1).alias("sign")),
                    F.struct(F.col("new").alias("state"), F.lit(1).alias("sign")),
                ),
                lambda move: move["state"].isNotNull(),
            )
        )
        moving = self.hours.read().join(moved.select("customer_id", moves.alias("move")), "customer_id")
        signed = [(F.col(m) * F.col("move.sign")).alias(m) for m in _MEASURES]
        return self.rollup.commit(self._totals(moving.select(F.col("move.state"), "hour_no", *signed)), batch_id)

    def waiting_sales(self) -> DataFrame:
        """``customer_id, hour_no, sales, sale_lines`` of customers in no
        applied export: the sales that no group holds."""
        return self.hours.read().join(self.current_states(), "customer_id", "left_anti")

    def set_waiting_aside(self) -> str:
        """Write ``waiting_sales`` as a table of its own, one folder for each
        state of the rollup, and return its path."""
        return publish(self.waiting_sales(), f"{self.root}/waiting/{len(self.rollup.log()):010d}", if_complete="skip")

    def read(self) -> DataFrame:
        """The current rollup: one row per group with at least one sale."""
        return self.rollup.read().where(F.col("sale_lines") > 0).select(*ROLLUP_COLUMNS)


def restate_by_exports(spark: SparkSession, root: str, exports: DataFrame) -> RestatedRollup:
    """Apply every export of ``exports`` (``export_date, value``) that the
    rollup under ``root`` doesn't follow yet, in order. One date per export is
    collected."""
    table = RestatedRollup(spark, root)
    dates = sorted(row[0] for row in exports.select("export_date").distinct().collect())
    for export_date in dates:
        table.apply_export(exports.where(F.col("export_date") == F.lit(export_date)), export_date)
    table.set_waiting_aside()
    return table
