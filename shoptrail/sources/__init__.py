"""Sources and sinks: topics, stored tables, the raw log and the warehouse."""
