"""Named jobs: each reads the monitor's tables from a folder and returns its result DataFrame."""
