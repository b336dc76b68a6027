"""Reading, loading and writing the booking tables."""
