"""DataFrame transformations for preprocessing, weighting, indexing and search."""
