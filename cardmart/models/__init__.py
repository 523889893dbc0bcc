"""Models trained on warehouse data.

Predictive models use a holdout set and return the ground truth alongside their predictions.
"""
