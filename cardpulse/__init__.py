"""cardpulse: Spark jobs for payment-card transaction data.

The same DataFrame operators run over tables and over streams: they decode
JSON transaction messages, derive gender and card-tier indicators, total spend
per tier and state over event-time windows, audit card and message quality,
publish feed messages and time-series points, and synthesize seeded card and
transaction data at any scale.

Modules:
  functions  Column -> Column building blocks (schemas, JSON codec, flags, Luhn, draws).
  operators  DataFrame -> DataFrame operators (decode, enrich, reports, checks, synthesis).
  sources    Readers for topics, CSV files, transaction logs and JDBC tables.
  sinks      Writers for topics, CSV snapshots and logs, JDBC tables and time series.
  streaming  Structured Streaming jobs built from the same operators.
  plans      Ready-made jobs that read a folder of tables and return a DataFrame.
"""

__version__ = "0.1.0"
