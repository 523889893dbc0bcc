"""Column expressions for text, dates, money and statement names, using only Spark built-ins."""
