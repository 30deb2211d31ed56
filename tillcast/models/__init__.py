"""Training, comparison, persistence and inference for the forecast models."""
