"""Sources (declared-schema table reads) and sinks (report writers)."""

from clinicflow.sources.schemas import SCHEMAS, TABLE_NAMES
from clinicflow.sources.tables import MissingColumnsError, Tables, check_columns, job, read_table

__all__ = ["SCHEMAS", "TABLE_NAMES", "Tables", "read_table", "check_columns", "MissingColumnsError", "job"]
