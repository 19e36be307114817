"""DataFrame operators: de-duplication, folded aggregation, graphs, sessions and sampling."""
