"""Showloom uses Spark to turn a messy catalogue of films and series into a validated warehouse.

The general building blocks are ``functions`` (column expressions), ``operators`` (DataFrame
transformations) and ``sources`` (readers, writers and the table store). The other packages hold
the catalogue's jobs. Each of them has a ``queries`` module whose functions take a session and a
folder of Parquet tables, run one job and return its result.
"""

from showloom.sources.folder import TableFolder
from showloom.sources.store import Store

__all__ = ["Store", "TableFolder"]
__version__ = "0.1.0"
