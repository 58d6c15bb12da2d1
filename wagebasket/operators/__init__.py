"""DataFrame transformations. Monetary values and percentages are kept as exact decimals."""
