"""Personal data in free text: emails, card numbers and phone numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EMAIL = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}"
CARD = r"(?<![A-Za-z0-9])[0-9]{4}(?:[ -]?[0-9]{4}){3}(?![A-Za-z0-9])"
PHONE = r"\+[0-9]{8,15}(?![0-9])"


def hash_emails(text: Column) -> Column:
    """Replace each email by its SHA-256, so that equal addresses can still be matched."""
    between, found = F.split(text, EMAIL, -1), F.regexp_extract_all(text, F.lit(EMAIL), F.lit(0))
    hashed = F.zip_with(between, found, lambda gap, email: F.concat(gap, F.coalesce(F.sha2(email, 256), F.lit(""))))
    return F.when(F.contains(text, F.lit("@")), F.array_join(hashed, "")).otherwise(text)


def mask_text(text: Column, emails: Column, cards: Column, phones: Column) -> Column:
    """Hide the kinds of personal data whose flags are set."""
    text = F.when(emails, hash_emails(text)).otherwise(text)
    text = F.when(cards, F.regexp_replace(text, CARD, "[card]")).otherwise(text)
    return F.when(phones, F.regexp_replace(text, PHONE, "[phone]")).otherwise(text)
