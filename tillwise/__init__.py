"""Customer segmentation and mixture modelling for restaurant till data, on Apache Spark."""

__version__ = "0.1.0"
