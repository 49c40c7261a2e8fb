"""Sources and sinks: raw tables, the rule database, streams, and table writers."""

from tallyho.sources.histories import read_histories, require_user_id
from tallyho.sources.rules import read_rules, typed_rules, write_rules
from tallyho.sources.sinks import overwrite_table, preview, replace_partition, write_batch
from tallyho.sources.streams import read_event_stream, read_line_stream
from tallyho.sources.tables import read_table, table_path

__all__ = [
    "overwrite_table", "preview", "read_event_stream", "read_histories", "read_line_stream",
    "read_rules", "read_table", "replace_partition", "require_user_id", "table_path",
    "typed_rules", "write_batch", "write_rules",
]
