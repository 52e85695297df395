"""Sources and sinks: input tables, report CSV files, API payloads and snapshot tables."""
