"""Whole load flows assembled from the operators."""
