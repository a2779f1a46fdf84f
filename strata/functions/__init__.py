"""Column expressions: lenient parsing, code mappings, dates and flags."""

from strata.functions.codes import (currency_code, gender_code, id_type_code, map_codes,
                                    status_code)
from strata.functions.dates import (as_of_literal, calendar_day_diff, calendar_year_diff,
                                    exact_age)
from strata.functions.flags import (flag_future_date, flag_invalid_email, flag_missing_id,
                                    flag_underage, is_blank, normalize_email)
from strata.functions.parsing import parse_bool_text, parse_date_text, parse_timestamp_text

__all__ = [
    "as_of_literal", "calendar_day_diff", "calendar_year_diff", "currency_code", "exact_age",
    "flag_future_date", "flag_invalid_email", "flag_missing_id", "flag_underage",
    "gender_code", "id_type_code", "is_blank", "map_codes", "normalize_email",
    "parse_bool_text", "parse_date_text", "parse_timestamp_text", "status_code",
]
