"""Domain queries: analytics, the trip view, listings, integrity rules,
reports and validated changes, each composed from DataFrame operations."""
