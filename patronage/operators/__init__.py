"""DataFrame transformations from point-of-sale transactions to model inputs and metrics."""
