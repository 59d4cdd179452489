"""Normalise passenger names, passenger IDs, airport codes and weather conditions."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F


def _normalise_upper(text: Column) -> Column:
    """Normalise to Unicode NFC, then uppercase using the root locale rather than the system locale."""
    # Spark has no normalisation function, but it ships ICU for its collations.
    nfc_text = F.reflect(
        F.lit("com.ibm.icu.text.Normalizer"), F.lit("compose"), text, F.lit(False)
    )
    upper_text = F.collate(F.upper(F.collate(nfc_text, "UNICODE")), "UTF8_BINARY")
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, F.upper(text)).when(~is_ascii, upper_text)


def _words(text: Column, separator: str) -> Column:
    return F.array_remove(F.split(text, separator), "")


def name_without_formatting(name: Column) -> Column:
    """Normalise a name's case, spacing and Unicode form."""
    return F.array_join(_words(_normalise_upper(name), " "), " ")


def name_without_order(name: Column) -> Column:
    """Normalise like ``name_without_formatting`` and sort the words, so "Ruiz, Ana" matches "Ana Ruiz"."""
    return F.array_join(F.sort_array(_words(_normalise_upper(name), "[ ,]")), " ")


def repaired_id(passenger_id: Column) -> Column:
    """Strip the padding and ``.0`` suffix that spreadsheets add to an ID. Non-numeric IDs become null."""
    digits = F.regexp_extract(passenger_id, r"\A *+([0-9]++)(?:\.0)? *+\z", 1)
    return F.when(digits != "", F.regexp_replace(digits, r"\A0+(?=[0-9])", ""))


def canonical_id(passenger_id: Column) -> Column:
    """Return ``repaired_id``, falling back to the raw ID. Only padded or ``.0`` IDs incur the regex cost."""
    is_padded = (
        passenger_id.startswith("0")
        | passenger_id.startswith(" ")
        | passenger_id.endswith(" ")
    )
    return F.coalesce(
        F.when(is_padded | passenger_id.endswith(".0"), repaired_id(passenger_id)),
        passenger_id,
    )


def plain_word(text: Column) -> Column:
    """Trim a string and lowercase its ASCII letters."""
    return F.translate(F.trim(text), ascii_uppercase, ascii_lowercase)


def normalise_airport_code(text: Column) -> Column:
    """Trim an airport code and uppercase its ASCII letters."""
    return F.translate(F.trim(text), ascii_lowercase, ascii_uppercase)
