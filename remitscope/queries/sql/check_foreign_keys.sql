{{ orphans(doctor_id, stored_doctors) }}
UNION ALL
{{ orphans(procedure_id, stored_procedures) }}
UNION ALL
{{ orphans(department_id, stored_departments) }}
