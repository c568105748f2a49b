"""Table-backed registry of model versions, metrics and deployments."""
