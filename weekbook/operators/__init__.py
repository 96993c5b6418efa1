"""DataFrame transformations on typed rows. They keep amounts exact and reference no file paths."""
