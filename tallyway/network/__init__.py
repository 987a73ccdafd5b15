"""Graph and spatial analysis of the road network derived from counted links and count points."""
