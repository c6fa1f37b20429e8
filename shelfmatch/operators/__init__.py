"""DataFrame transformations that are independent of file formats."""
