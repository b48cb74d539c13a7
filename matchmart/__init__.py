"""Football match analytics on Spark: from landed JSON documents to marts, features and predictions."""

__version__ = "0.1.0"
