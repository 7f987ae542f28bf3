"""Tests that hard-code every label, match term and column width to catch accidental changes."""

from string import ascii_uppercase

from remitscope.plans import dimensions
from remitscope.queries import staging
from tests.building import make_df, write_tables
from tests.comparing import collect_rows

CHAPTER_LETTERS = {
    "Infectious diseases": "AB",
    "Neoplasms/Cancer": "C",
    "Blood disorders": "D",
    "Endocrine/Metabolic": "E",
    "Mental health": "F",
    "Nervous system": "G",
    "Eye and ear": "H",
    "Circulatory system": "I",
    "Respiratory system": "J",
    "Digestive system": "K",
    "Skin conditions": "L",
    "Musculoskeletal": "M",
    "Genitourinary": "N",
    "Pregnancy/Childbirth": "O",
    "Perinatal conditions": "P",
    "Congenital abnormalities": "Q",
    "Symptoms/Signs": "R",
    "Injury/Trauma": "S",
    "Injury/Poisoning": "T",
    "Special codes": "U",
    "External causes": "VWXY",
    "Health status factors": "Zz",
    "Other": "9É",
}
# Substrings that map a specialty to a bucket, in order of precedence.
BUCKET_TERMS = {
    "Surgery": "Surgery",
    "Cardiology": "Cardiac, Cardiology, Heart",
    "Diagnostics": "Radiology, Pathology, Laboratory, Diagnostic, X-Ray, Nuclear, Slide",
    "Oncology": "Oncology, Hematology, Radiation, Transplant",
    "Mental Health": "Psych, Counselor, Social Worker, Marriage, Addiction",
    "Therapy & Rehab": "Therap, Rehabilitation, Audiologist, Dietitian, Chiropractic",
    "Emergency & Acute": "Emergency, Critical Care, Hospitalist, Anesthesi, CRNA",
    "Support Services": "Ambulance, Ambulatory, Supplier, Pharmacy, Infusion, Immunizer, Flu, IDTF",
}
# Specialty names that require an exact match.
BUCKET_NAMES = {
    "Surgery": "Urology, Otolaryngology, Ophthalmology, Podiatry",
    "Primary Care": (
        "Family Practice, Internal Medicine, General Practice, Nurse Practitioner, "
        "Physician Assistant, Geriatric Medicine, Preventive Medicine, Pediatric Medicine"
    ),
}
COLUMN_WIDTHS = {
    "staging_medicare": [20, 100, 100, 10, 50, 5, 200, 200, 100, 10, 10, 20, 10, 300]
    + [10, 150, 5, 10, 500, 5, 5, 20, 20, 20, 30, 30, 30, 30],
    "staging_hospitals": [20, 255, 255, 100, 10, 100, 20],
    "staging_icd10": [600],
}


def test_maps_icd10_first_letter_to_chapter(spark):
    expected = {
        f"{c}00": name for name, letters in CHAPTER_LETTERS.items() for c in letters
    }
    assert {code[0] for code in expected} > set(ascii_uppercase)
    lines_df = make_df(
        spark, "staging_icd10", [{"raw_line": code} for code in expected]
    )
    assert dict(collect_rows(dimensions.add_chapter(lines_df))) == expected


def test_maps_specialty_terms_to_buckets(spark):
    expected, lower_priority_terms = {}, ""
    for bucket, terms in reversed(BUCKET_TERMS.items()):
        expected |= {
            f"x{term}x{lower_priority_terms}": bucket for term in terms.split(", ")
        }
        expected |= {term[:-1]: "Specialty Medicine" for term in terms.split(", ")}
        lower_priority_terms += terms
    for bucket, names in BUCKET_NAMES.items():
        expected |= dict.fromkeys(names.split(", "), bucket)
        expected |= {f"{name}x": "Specialty Medicine" for name in names.split(", ")}
    specialties_df = spark.createDataFrame(
        [(name,) for name in expected], "name string"
    )
    assert (
        dict(collect_rows(dimensions.add_department_type(specialties_df, "name")))
        == expected
    )


def test_width_audit_reports_column_limits_and_overflows(spark, tmp_path):
    zip_rows = [{"zip": "é" * 20}, {"zip": "1" * 21}, {"zip": "1" * 21}]
    folder = write_tables(tmp_path, staging_medicare=zip_rows)
    audit_rows = collect_rows(staging.staging_width_audit(spark, folder))
    assert {
        t: [row[2] for row in audit_rows if row[0] == t] for t in COLUMN_WIDTHS
    } == COLUMN_WIDTHS
    assert ("staging_medicare", "zip", 20, 21, 40, 2) in audit_rows
    assert ("staging_icd10", "raw_line", 600, None, None, 0) in audit_rows
