"""brandpulse: multi-brand website reporting on Spark.

Raw collector hits and a few lookup tables go in; sessions, traffic and
engagement metrics, cleaned traffic channels, page catalog matches and a
warehouse-ready website feed come out. Every step is a DataFrame to
DataFrame function, so one lazy plan serves all brands at once.
"""

__version__ = "0.1.0"
