"""Table-level operators of presence analytics, each a ``DataFrame -> DataFrame`` function."""
