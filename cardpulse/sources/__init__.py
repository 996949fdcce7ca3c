"""Readers: topics (Kafka or archived folders), CSV files by header, transaction logs, JDBC tables."""
