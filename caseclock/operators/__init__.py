"""DataFrame -> DataFrame operators of the case workflow."""
