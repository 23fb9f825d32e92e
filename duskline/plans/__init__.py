"""End-to-end jobs built from the operators: loads, reports and audits."""
