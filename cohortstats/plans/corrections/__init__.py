"""Apply corrections, enrolments and withdrawals, and report their impact."""
