"""The beverage-sales model assembled from the generic operators."""
