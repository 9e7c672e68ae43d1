"""Starloom: build, check, maintain and query a retail star schema with PySpark."""

from starloom.sources.extracts import Extracts
from starloom.sources.warehouse import Warehouse

__all__ = ["Extracts", "Warehouse"]
