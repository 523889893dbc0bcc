"""Data quality audits of the warehouse, its source files and load results."""
