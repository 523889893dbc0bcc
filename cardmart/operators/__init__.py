"""DataFrame building blocks: cleaning, key assignment, running totals, joins and graphs."""
