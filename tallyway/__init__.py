"""A PySpark warehouse for road-traffic counts and roadside weather reports."""

__version__ = "0.1.0"
