"""Retail data ingestion, validation, reporting and incremental updates on PySpark."""

from tillhouse.database import Database
from tillhouse.session import build_session
from tillhouse.sources.extract import open_extract
from tillhouse.warehouse import Warehouse

__all__ = ["Database", "Warehouse", "build_session", "open_extract"]
