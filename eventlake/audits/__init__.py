"""Data quality audits for missing, duplicate, late and misrouted messages, and schema drift."""
