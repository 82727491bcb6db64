"""Account manager reports: customer portfolios, overdue accounts and peer comparisons."""
