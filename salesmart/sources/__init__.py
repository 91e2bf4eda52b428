"""Raw source tables: declared schemas and a reader that applies them."""

from salesmart.sources.reader import read_source, source_path
from salesmart.sources.schemas import SOURCE_SCHEMAS

__all__ = ["read_source", "source_path", "SOURCE_SCHEMAS"]
