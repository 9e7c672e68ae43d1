"""Table definitions for the source extracts and the star schema built from them."""
