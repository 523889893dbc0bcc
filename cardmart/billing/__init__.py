"""Account-level billing: bills, payments, installments, refunds and exchange rates."""
