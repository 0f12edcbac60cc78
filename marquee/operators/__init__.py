"""Generic table operators: keyed refresh, dense ids, ranges and per-group top-k."""
