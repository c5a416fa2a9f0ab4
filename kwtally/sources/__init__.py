"""Table schemas, corpus readers and the report and profile writers."""
