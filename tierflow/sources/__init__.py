"""Readers and writers: Parquet tiers, landing CSV lines, topics and JDBC databases."""
