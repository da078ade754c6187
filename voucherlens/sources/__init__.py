"""Sources and sinks: Parquet exports, the CSV hand-off and warehouse tables."""
