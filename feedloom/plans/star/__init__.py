"""Gold layer: the star schema shared by both sources."""
