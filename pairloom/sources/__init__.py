"""Data sources and sinks: tables, topics, logs and state stores."""
