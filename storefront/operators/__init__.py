"""DataFrame operators of the store, grouped by the area of the shop they serve."""
