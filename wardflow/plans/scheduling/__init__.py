"""Appointment scheduling jobs: occupancy, conflicts, attendance, patient guidance and forecasts."""
