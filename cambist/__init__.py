"""Euro exchange rates and multi-currency order revenue on Apache Spark."""

from cambist.session import build_session
from cambist.sources.root import StorageRoot

__version__ = "0.1.0"
__all__ = ["StorageRoot", "build_session"]
