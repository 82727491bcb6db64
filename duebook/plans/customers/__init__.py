"""Customer reports: repayment totals, risk profiles, and risk by segment and organization."""
