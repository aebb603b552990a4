"""Inpatient stays: discharge blockers, ward occupancy and readmissions."""
