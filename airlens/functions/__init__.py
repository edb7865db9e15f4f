"""Column expressions shared by the operators: AQI bands, UTC time buckets, name keys."""
