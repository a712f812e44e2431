"""DataFrame transformations. They never modify tables; writes are handled by ``jobs``."""
