"""Sources and sinks: raw archives and CSV files in, typed tables and audits out."""
