"""The star schema that the dashboards read: one fact table, three dimensions and two aggregates."""
