"""DuckDB statement stating the final session table of the stream."""

from brandpulse.operators.sessions import session_attributes_sql
from brandpulse.sources.ingest import VALID_HITS_SQL

STREAM_SESSIONS_SQL = session_attributes_sql(f"({VALID_HITS_SQL})")
