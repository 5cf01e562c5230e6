"""Column builders: native Spark expressions for the cleaning and mart rules."""

from dealerlake.functions.address import format_address
from dealerlake.functions.audit import audit_timestamp
from dealerlake.functions.bands import price_class, service_priority
from dealerlake.functions.dates import (month_period, parse_date_multi,
                                        parse_status, whole_days,
                                        within_date_range, year_period)
from dealerlake.functions.names import customer_type
from dealerlake.functions.numbers import parse_grouped_number, parse_integer_key
from dealerlake.functions.text import is_blank, split_words, strip_ws, trim_upper

__all__ = [
    "audit_timestamp", "customer_type", "format_address", "is_blank",
    "month_period", "parse_date_multi", "parse_grouped_number",
    "parse_integer_key", "parse_status", "price_class", "service_priority",
    "split_words", "strip_ws", "trim_upper", "whole_days",
    "within_date_range", "year_period",
]
