"""Column expressions for timestamps, model features, error metrics, severity bands and histograms."""
