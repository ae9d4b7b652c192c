"""Column expressions shared by the operators (all built-in, JVM-side)."""

from archivepulse.functions.columns import (
    ADDRESS_PATTERN,
    WEEK_MS,
    address_domain,
    epoch_ms,
    gmt_text,
    is_valid_address,
    pocket_of,
    release_of,
    strip_outer_space,
    week_start_ms,
)

__all__ = [
    "ADDRESS_PATTERN",
    "WEEK_MS",
    "address_domain",
    "epoch_ms",
    "gmt_text",
    "is_valid_address",
    "pocket_of",
    "release_of",
    "strip_outer_space",
    "week_start_ms",
]
