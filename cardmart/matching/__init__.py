"""Entity resolution for merchant name variants, household accounts and related cards."""
