"""Table-building operators: parsing, flattening, ids, checks, deletions."""
