"""Current states, change histories, versions and star time series derived from snapshots."""
