"""Reading inputs and writing outputs: typed tables, raw text lines, the
text report sink, and stored tables that are updated by merging batches."""

from tillroll.sources.lines import (
    classify_customer_lines,
    classify_sale_lines,
    parse_customer_lines,
    parse_sale_lines,
    scan_lines,
)
from tillroll.sources.snapshots import MergedTable
from tillroll.sources.storage import new_output_path, shared_dir
from tillroll.sources.tables import read_table

__all__ = [
    "MergedTable",
    "classify_customer_lines",
    "classify_sale_lines",
    "new_output_path",
    "parse_customer_lines",
    "parse_sale_lines",
    "read_table",
    "scan_lines",
    "shared_dir",
]
