"""Discovery of predefined queries by name."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

from skyledger import plans


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in each subpackage's `queries` module, keyed by name."""
    subpackages = [
        info.name for info in pkgutil.iter_modules(plans.__path__) if info.ispkg
    ]
    modules = [
        import_module(f"{plans.__name__}.{package}.queries") for package in subpackages
    ]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }
