"""Traffic models for dead-letter causes, daily seasonality and producer anomaly detection."""
