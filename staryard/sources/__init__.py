"""Sources and sinks: log scans, landed daily files, raw tables, storage and publishing."""
