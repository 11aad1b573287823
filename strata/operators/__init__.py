"""DataFrame operators: latest-per-key, histories, checks, changes, numbering, sampling, aggregates."""
