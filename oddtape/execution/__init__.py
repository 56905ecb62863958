"""Cluster execution utilities: shared scratch space and size-checked broadcasts."""
