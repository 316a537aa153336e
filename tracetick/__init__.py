"""tracetick: resource-usage time series and catalogs from cluster usage traces, on Spark."""

__version__ = "0.1.0"
