"""The fifteen standard reports."""
