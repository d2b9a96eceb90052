"""DataFrame transformations that build the governed dimension and fact tables."""
