"""Models trained across all locations: forecasting, curve clustering and similarity search."""
