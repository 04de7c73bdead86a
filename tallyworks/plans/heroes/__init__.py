"""Analysis of the hero co-appearance graph, read from adjacency lists."""
