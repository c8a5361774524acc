"""Spatial analysis of sites: grid maps, location matching, neighbour search and clustering."""
