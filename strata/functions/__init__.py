"""Column expressions used across the library."""
from strata.functions.ordering import order_key
from strata.functions.timestamps import parse_ts_text, ts_text, ts_literal

__all__ = [ "order_key", "parse_ts_text", "ts_text", "ts_literal"]
