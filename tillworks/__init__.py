"""Point-of-sale analytics for a supermarket chain, written as Spark jobs."""

__version__ = "0.1.0"
