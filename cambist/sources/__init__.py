"""Data sources and sinks: the rate feed, storage zones, stored tables and databases."""
