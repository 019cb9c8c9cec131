"""Sources and sinks: warehouse tables, CSV files and lines, JDBC."""
