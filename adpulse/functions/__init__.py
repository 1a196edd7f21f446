"""Column expressions shared by the jobs: ratio rules and exact rounding, strict
ISO-8601 event-time parsing, white-space clean-up and display text."""
