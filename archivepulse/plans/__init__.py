"""End-to-end jobs composed from the operators: the report and the dashboard tables."""
