"""Column expressions shared by the batch and streaming jobs."""

from tidewater.functions.columns import (
    event_kind, json_int, known_user, money, money_sum, parse_props, props_valid,
    utc_day, utc_hour, utc_trunc, with_payload,
)
