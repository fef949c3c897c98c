"""DataFrame -> DataFrame operators of the transit reliability engine."""
