"""Sources and sinks: declared-schema scans of the service's tables, CSV and text files, logs."""
