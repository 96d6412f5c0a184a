"""Generic DataFrame operators: reshaping, dense numbering, paging, graphs."""
