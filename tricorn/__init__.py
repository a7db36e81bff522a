"""Triangle analytics for large, skewed graphs, built on Spark DataFrames."""

from tricorn.graph import Graph
from tricorn.session import build_session

__all__ = ["Graph", "build_session"]
