"""Column-level helpers: tokenization, version parsing and word normalization."""
