"""DataFrame operators: wide-column cells, statistics, hierarchy, range join,
warehouse loading and a salary model."""
