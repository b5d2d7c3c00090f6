"""Column expressions shared by the operators and jobs."""
from hirespark.functions.datetimes import HIRE_TIME_PATTERN, hire_time_parts, with_hire_time
from hirespark.functions.json_types import json_type, with_type_names

__all__ = [
    "HIRE_TIME_PATTERN", "hire_time_parts", "with_hire_time",
    "json_type", "with_type_names",
    
]
