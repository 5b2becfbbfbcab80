"""DataFrame operators of the warehouse: extracts, keys, dimensions, facts, data sets, checks."""
