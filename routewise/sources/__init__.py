"""Sources and sinks: declared table schemas, the archive listing, CSV and layer files."""
