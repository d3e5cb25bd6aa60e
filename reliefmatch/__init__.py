"""Match requests for help with offers of help, over stored tables or live streams, on Spark."""

__version__ = "0.1.0"
