"""Training, scoring and evaluating demand models."""
