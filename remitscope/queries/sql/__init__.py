"""Reference implementations of the queries in DuckDB SQL over the input tables.

The statements are not designed to scale and share no logic with the Spark plans, so the tests can
compare the two. The placeholder ``{{ name(a, b) }}`` expands to ``shared/name.sql`` with ``$1`` and
``$2`` substituted, or to an inline lookup table.
"""

from __future__ import annotations

import re
from importlib.resources import files

from remitscope import rules, schemas

# Surrogate keys may be assigned in any order, so the reference statements omit them.
SURROGATE_KEYS = {
    "assign_surrogate_key": "doctor_id",
    "build_dim_departments": "department_id",
    "build_dim_diagnoses": "diagnosis_id",
    "build_dim_doctors": "doctor_id",
    "build_dim_hospitals": "hospital_id",
    "build_dim_procedures": "procedure_id",
    "build_fact_claims": "claim_id",
    "upsert_dim_doctors": "doctor_id",
    "upsert_dim_procedures": "procedure_id",
}

_FRAGMENT_PATTERN = re.compile(r"\{\{ (\w+)(?:\((.*?)\))? \}\}")


def statement_names() -> list[str]:
    """Return the sorted names of the queries that have a reference SQL statement."""
    names = (entry.name for entry in files(__name__).iterdir())
    return sorted(name.removesuffix(".sql") for name in names if name.endswith(".sql"))


def statement(name: str) -> str:
    """Load a query's SQL template and expand its placeholders."""
    template = files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return _FRAGMENT_PATTERN.sub(_render_fragment, template).strip()


def _render_fragment(mention: re.Match) -> str:
    if mention[1] in (lookup_tables := _build_lookup_tables()):
        columns, rows = lookup_tables[mention[1]]
        return f"(VALUES {', '.join(map(repr, rows))}) {mention[1]}({columns})"
    fragment = statement(f"shared/{mention[1]}")
    for position, argument in enumerate(
        mention[2].split(", ") if mention[2] else [], start=1
    ):
        fragment = fragment.replace(f"${position}", argument)
    return fragment


def _build_lookup_tables() -> dict[str, tuple[str, list[tuple]]]:
    def build_label_table(labels: dict[str, str]) -> tuple[str, list[tuple]]:
        return "code, label", [(code.lower(), label) for code, label in labels.items()]

    term_rows = [
        (priority, rule.label, term, term in rule.contains)
        for priority, rule in enumerate(rules.DEPARTMENT_RULES)
        for term in rule.contains + rule.equals
    ]
    width_rows = [
        (table, column, width)
        for table, columns in schemas.STAGING_WIDTHS.items()
        for column, width in columns.items()
    ]
    return {
        "entity_types": build_label_table(rules.ENTITY_TYPES),
        "procedure_categories": build_label_table(rules.PROCEDURE_CATEGORIES),
        "diagnosis_chapters": build_label_table(rules.DIAGNOSIS_CHAPTERS),
        "enforcement_outcomes": (
            "place, label",
            list(enumerate(rules.ENFORCEMENT_OUTCOMES)),
        ),
        "department_terms": ("place, label, term, anywhere", term_rows),
        "declared_widths": ("table_name, column_name, declared_width", width_rows),
    }
