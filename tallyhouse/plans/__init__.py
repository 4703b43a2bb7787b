"""Multi-step jobs that write to a table store: loads, warehouse refreshes and the report."""
