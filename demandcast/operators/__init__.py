"""DataFrame -> DataFrame steps of the forecasting workload. Each operator declares its
plan with the DataFrame API and leaves the physical strategy to Catalyst and AQE."""
