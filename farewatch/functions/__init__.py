"""Column expressions and schemas used by every job (all JVM built-ins)."""

from farewatch.functions.clock import parse_clock, window_start
from farewatch.functions.schemas import (
    FARE_COLUMNS,
    KEY,
    MESSAGE_SCHEMA,
    MINIMUM_COLUMNS,
    PROVIDER_SCHEMA,
    TOPIC_SCHEMA,
)

__all__ = [
    "parse_clock",
    "window_start",
    "FARE_COLUMNS",
    "KEY",
    "MESSAGE_SCHEMA",
    "MINIMUM_COLUMNS",
    "PROVIDER_SCHEMA",
    "TOPIC_SCHEMA",
]
