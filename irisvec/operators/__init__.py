"""DataFrame-to-DataFrame operators: collections, search, indexes, text and images."""
