"""Training for the neighbour-averaging layers that ``footfall.models.propagation`` applies."""
