"""DataFrame transformations for loading, refreshing and auditing the four warehouse tables."""
