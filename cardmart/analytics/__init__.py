"""Analyses beyond the standard reports: trends, cards, merchants, samples and estimates."""
