"""Jobs: the operators chained with their reads and writes."""
