"""DataFrame transformations, keyed by zone or series so that a single run processes an entire market."""
