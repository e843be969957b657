"""Sources and sinks: the landing folder, the lake zones, HTML and CSV exports, JSON/CSV sinks."""
