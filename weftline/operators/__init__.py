"""DataFrame-to-DataFrame operators on text, graphs, sets and ratings."""
