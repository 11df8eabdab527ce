"""Cache for large objects that a Python worker reuses across tasks.

Spark reuses the same workers for all steps of a session. Without eviction, an executor would need
enough memory for the lookup tables of every step at once.
"""

from collections.abc import Callable, Hashable

import pyarrow as pa

_cache_by_namespace: dict[str, dict] = {}


def get_or_create[T](namespace: str, factory: Callable[..., T], *args: Hashable) -> T:
    """Return ``factory(*args)``, caching the result until a different namespace is requested.

    Switching namespaces also releases unused memory from the Arrow pools back to the OS.
    """
    cache = _cache_by_namespace.get(namespace)
    if cache is None:
        _cache_by_namespace.clear()
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()
        cache = _cache_by_namespace[namespace] = {}
    key = factory, args
    if (result := cache.get(key)) is None:
        result = cache[key] = factory(*args)
    return result
