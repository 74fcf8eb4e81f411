"""DataFrame operators of the indexing engine."""
