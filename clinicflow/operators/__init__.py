"""Domain-neutral DataFrame operators: dedupe, ranking, nearest/as-of lookups, chains."""
