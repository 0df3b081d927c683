"""DataFrame -> DataFrame operators of the monitor; the same functions serve batch and streams."""
