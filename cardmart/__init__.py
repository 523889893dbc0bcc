"""A credit-card statement warehouse on Apache Spark."""
