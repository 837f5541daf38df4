"""Site reports and relation maps from workbooks and CSV files, on Apache Spark."""

from siteatlas.errors import InputError
from siteatlas.session import get_session

__all__ = ["InputError", "get_session"]
