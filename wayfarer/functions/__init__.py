"""Column-level functions: date conversion, code parsing and value cleaning."""

from wayfarer.functions.cleaning import (
    nan_to_null,
    null_invalid_age,
    null_invalid_gender,
    fill_sentinel,
    VALID_GENDERS,
    MISSING_SENTINEL,
)
from wayfarer.functions.codes import code_to_text, text_to_code, to_int_code
from wayfarer.functions.dates import sas_to_date, stay_days, SAS_EPOCH

__all__ = [
    "nan_to_null",
    "null_invalid_age",
    "null_invalid_gender",
    "fill_sentinel",
    "VALID_GENDERS",
    "MISSING_SENTINEL",
    "code_to_text",
    "text_to_code",
    "to_int_code",
    "sas_to_date",
    "stay_days",
    "SAS_EPOCH",
]
