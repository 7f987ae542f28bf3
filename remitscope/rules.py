"""Business rules and lookup tables used to label, classify and rank source values.

The rules are plain data passed to the operators in :mod:`remitscope.operators.cleaning`. Matching
is always case-insensitive.
"""

from __future__ import annotations

from remitscope.operators.cleaning import TextRule

# Labels for the provider entity code and the procedure drug flag.
ENTITY_TYPES = {"I": "Individual", "O": "Organization"}
DEFAULT_ENTITY_TYPE = "Unknown"
PROCEDURE_CATEGORIES = {"Y": "Drug/Medication", "N": "Procedure/Service"}
DEFAULT_PROCEDURE_CATEGORY = "Other"

# Default state filter for the hospital dimension.
HOME_STATE = "IL"

# Recognised enforcement outcomes in ascending rank (case-insensitive alphabetical order).
ENFORCEMENT_OUTCOMES = (
    "Administrative Closure",
    "CAP Request",
    "Closure Notice",
    "CMP Notice",
    "Met Requirements",
    "Warning Notice",
)
# Lowercase action names, grouped by their stage in the case lifecycle.
WARNING_ACTION = "warning notice"
ESCALATING_ACTIONS = ("cap request", "cmp notice")
CLOSING_ACTIONS = ("administrative closure", "closure notice", "met requirements")

# Fixed-width diagnosis fields as (1-based start, length); None reads to the end of the line.
DIAGNOSIS_LAYOUT = {"icd10_code": (1, 7), "description": (9, None)}

# ICD-10 chapters by the first letter of the code.
DIAGNOSIS_CHAPTERS = {
    "A": "Infectious diseases",
    "B": "Infectious diseases",
    "C": "Neoplasms/Cancer",
    "D": "Blood disorders",
    "E": "Endocrine/Metabolic",
    "F": "Mental health",
    "G": "Nervous system",
    "H": "Eye and ear",
    "I": "Circulatory system",
    "J": "Respiratory system",
    "K": "Digestive system",
    "L": "Skin conditions",
    "M": "Musculoskeletal",
    "N": "Genitourinary",
    "O": "Pregnancy/Childbirth",
    "P": "Perinatal conditions",
    "Q": "Congenital abnormalities",
    "R": "Symptoms/Signs",
    "S": "Injury/Trauma",
    "T": "Injury/Poisoning",
    "U": "Special codes",
    "V": "External causes",
    "W": "External causes",
    "X": "External causes",
    "Y": "External causes",
    "Z": "Health status factors",
}
DEFAULT_DIAGNOSIS_CHAPTER = "Other"

# Rules that map specialty terms to department buckets. The first matching rule wins.
DEPARTMENT_RULES = (
    TextRule(
        "Surgery",
        contains=("surgery",),
        equals=("urology", "otolaryngology", "ophthalmology", "podiatry"),
    ),
    TextRule("Cardiology", contains=("cardiac", "cardiology", "heart")),
    TextRule(
        "Diagnostics",
        contains=(
            "radiology",
            "pathology",
            "laboratory",
            "diagnostic",
            "x-ray",
            "nuclear",
            "slide",
        ),
    ),
    TextRule(
        "Oncology", contains=("oncology", "hematology", "radiation", "transplant")
    ),
    TextRule(
        "Primary Care",
        equals=(
            "family practice",
            "internal medicine",
            "general practice",
            "nurse practitioner",
            "physician assistant",
            "geriatric medicine",
            "preventive medicine",
            "pediatric medicine",
        ),
    ),
    TextRule(
        "Mental Health",
        contains=("psych", "counselor", "social worker", "marriage", "addiction"),
    ),
    TextRule(
        "Therapy & Rehab",
        contains=(
            "therap",
            "rehabilitation",
            "audiologist",
            "dietitian",
            "chiropractic",
        ),
    ),
    TextRule(
        "Emergency & Acute",
        contains=("emergency", "critical care", "hospitalist", "anesthesi", "crna"),
    ),
    TextRule(
        "Support Services",
        contains=(
            "ambulance",
            "ambulatory",
            "supplier",
            "pharmacy",
            "infusion",
            "immunizer",
            "flu",
            "idtf",
        ),
    ),
)
DEFAULT_DEPARTMENT = "Specialty Medicine"
