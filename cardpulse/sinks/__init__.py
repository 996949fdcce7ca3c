"""Writers: topics, CSV snapshots and logs, JDBC tables and the time-series point store."""
