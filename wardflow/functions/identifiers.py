"""Column expressions that normalize patient identifiers and names. Invalid values become null."""

from pyspark.sql import Column
from pyspark.sql.functions import regexp_extract, regexp_replace, translate, upper, when

from wardflow.functions import ColumnOrName, as_column
from wardflow.functions.text import extract_digits, null_if_empty

# Uppercase accented Portuguese letters and their ASCII equivalents, for accent-insensitive matching.
ACCENTED_LETTERS = "ÁÀÂÃÉÊÍÓÔÕÚÜÇ"
UNACCENTED_LETTERS = "AAAAEEIOOOUUC"


def clean_health_card(card_number: ColumnOrName) -> Column:
    """Return the health card number (CNS), or null if it is a placeholder (zero or negative)."""
    card_number = as_column(card_number)
    return when(card_number > 0, card_number)


def clean_tax_number(tax_number: ColumnOrName) -> Column:
    """Extract the 11 digits of a tax number (CPF). Return null if the digit count is wrong or all digits are zero."""
    return _extract_matching_digits(tax_number, "(?!0{11})(.{11})")


def build_document_keys(
    card_number: ColumnOrName = "nr_cns", tax_number: ColumnOrName = "cpf"
) -> tuple[Column, Column]:
    """Build integer CNS and CPF keys. The CPF is negated so both can share a column without collisions."""
    return clean_health_card(card_number), -clean_tax_number(tax_number).cast("bigint")


def extract_digits_of_length(
    text: ColumnOrName, min_length: int, max_length: int
) -> Column:
    """Extract a string's digits if their count is between `min_length` and `max_length` inclusive, else return null."""
    return _extract_matching_digits(text, f"(.{{{min_length},{max_length}}})")


def normalize_phone(phone: ColumnOrName) -> Column:
    """Normalize a phone number to 10 or 11 digits (area code and number), removing the country code 55."""
    return _extract_matching_digits(phone, "(?:55)?(.{10,11})")


def normalize_name(name: ColumnOrName) -> Column:
    """Normalize a name for matching: convert to uppercase, strip accents and keep only A-Z."""
    unaccented = translate(upper(name), ACCENTED_LETTERS, UNACCENTED_LETTERS)
    return null_if_empty(regexp_replace(unaccented, "[^A-Z]+", ""))


def _extract_matching_digits(text: ColumnOrName, pattern: str) -> Column:
    return null_if_empty(regexp_extract(extract_digits(text), f"^{pattern}$", 1))
