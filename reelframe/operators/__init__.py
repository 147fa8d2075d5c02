"""DataFrame transformations. They write no data other than temporary intermediate results."""
