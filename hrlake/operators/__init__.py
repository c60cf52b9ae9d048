"""DataFrame operators: quality rules, silver cleaning, reports, audits, feed parsing, history."""
