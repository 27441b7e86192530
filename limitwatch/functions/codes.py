"""Codes from the issuer's source systems. Comparisons are case- and whitespace-sensitive."""

# Decision statuses.
APPROVED = "AP"
DECLINED = "DL"

# Operation types for offer list corrections.
UPSERT = "upsert"
DELETE = "delete"

# Cardholder languages.
ENGLISH = "English"
FRENCH = "French"
LANGUAGES = (ENGLISH, FRENCH)

# Letter templates, grouped by decision outcome and by language.
APPROVAL_TEMPLATES = ("AE001", "AE002")
DECLINE_TEMPLATES = ("RE001", "RE002")
ENGLISH_TEMPLATES = ("AE001", "RE001")
FRENCH_TEMPLATES = ("AE002", "RE002")
TEMPLATES = APPROVAL_TEMPLATES + DECLINE_TEMPLATES

# Template code suffix for each language.
TEMPLATE_SUFFIXES = {ENGLISH: "001", FRENCH: "002"}
