"""DataFrame -> DataFrame operators of the three analytics areas."""
