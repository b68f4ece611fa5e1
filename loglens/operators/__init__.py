"""DataFrame operators: range join, counts, ordering, row positions."""
