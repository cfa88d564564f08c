"""Analyses beyond the four marts: rankings, trends, weather effects, workload and estimates."""
