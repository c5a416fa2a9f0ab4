"""Restartable streams that keep counts, reports, the profile sink and hourly hits current."""
